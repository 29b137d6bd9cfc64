"""Helpers for building and inspecting small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.tokens import Vocabulary

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st".split(),
    "de": "ung keit sch ein ber lich ge ver ä ö ü ß pf tz".split(),
    "fr": "eau oi é è ment que aux ier ç elle ou tre".split(),
}

# Names that collide with the operators' own columns or require quoting.
CONFLICTING_COLUMN_NAMES = "key row node count copies rate kept score start length ids spans label size word windows report a.b x`y".split()

Row = tuple[int | None, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Return null, empty, blank, short and very long texts, unusual characters, duplicate rows and ids, and null ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Two  words\n"),
        (6, "two WORDS"),
        (
            7,
            "Ünï\u00a0cöde\u2003é e\u0301 \u0301x İΣ 日本語 😀\x1c\x85 a\x00b \ufeffit's 12 <|endoftext|> #*$%&|<>",
        ),
        (8, generate_text(8, 40_000)),
        (9, "x" * 3_000 + " " + "x" * 2_999 + "y " + "x" * 33),
        (10, generate_text(10)),
        (10, generate_text(10)),
        (11, generate_text(11)),
        (11, generate_text(12)),
        (None, generate_text(10)),
        (None, None),
        (-(2**62), generate_text(13)),
        (2**62, generate_text(13)),
    ]


def table(spark: SparkSession, rows: Iterable[Row], n_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with extra columns that exercise name collisions."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        n_partitions
    )
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str | None, vocabulary: Vocabulary) -> list[int]:
    """Return reference token ids by encoding the whole text in one call and appending the end-of-text id."""
    return [
        *_tokenizer(vocabulary.path).encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
