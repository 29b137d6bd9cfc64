"""Generate synthetic PII training examples for an unlabelled corpus by inserting random values between its phrases.

In a template, ``#`` stands for a digit, ``%`` for a hexadecimal digit, ``~`` for a lowercase letter, ``^`` for an
uppercase letter or digit, and ``*`` for any of these. Some templates are always PII, some never are, and some are PII
only after a context keyword.
"""

from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import nested_literal
from skyledger.llm.span_candidates import CONTEXT_KEYWORDS, KEY_PREFIXES

_ALPHABETS = {
    "#": digits,
    "%": digits + "abcdef",
    "~": ascii_lowercase,
    "^": ascii_uppercase + digits,
    "*": ascii_letters + digits,
}
_PII_TEMPLATES = {
    "email": (
        "~~~~~~ [at] ~~~~~ [dot] com",
        "~~~~.~~~(at)~~~~~.org",
        "~~~~~## at ~~~~~~ dot net",
    ),
    "ip": (
        "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2###:%%%::%%%%:%%",
        "fe80::%%%%:%%%:%%%%",
    ),
    "card": (
        "################",
        "3##############",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "+## ### ######",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "FR## #### #### #### #### #### ###",
    ),
    "secret": tuple(
        prefix + ("^" * 16 if prefix.isupper() else "*" * 36) for prefix in KEY_PREFIXES
    ),
}
_CONTEXTUAL_PII_TEMPLATES = {
    "phone": ("##########", "###-####", "### ### ###"),
    "national_id": ("#########",),
    "secret": (
        "%" * 40,
        "%" * 32,
        "%" * 16,
        "%" * 20,
        "*" * 8,
        "*" * 12,
        "*" * 24,
        "~~~~~~~##",
    ),
}
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.20##",
    "19##-20##",
    "20##-0#-2# 1#:3#:4#",
    "## ### ###",
    "#.###.###,##",
    "## ## # ## ## # ## ## ##",
    "0.##############",
    "#.##.#.#####",
    "978-#-##-######-#",
    "978##########",
    "1############",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~~~~~~~~_~~~~~~~~#",
    "~~~~~~~~~",
    "~~~~ at ~~~~~~~.com",
    "https://~~~~~~.org/~~~~/##########",
)
_NEUTRAL_PREFIXES = ("name", "value", "note", "width", "id")
_SEPARATORS = (" ", ": ", "=", ' = "', " number ", " is ")
_SUFFIXES = (" ", " ", ". ", ", ", '" ', ") ", "! ", "\n")


def _iter_template_groups() -> Iterator[dict]:
    """Yield template groups with their possible prefixes and their PII kind (``None`` for negative examples)."""
    for kind, templates in _PII_TEMPLATES.items():
        yield {"kind": kind, "shapes": templates, "leads": [""]}
        yield {
            "kind": kind,
            "shapes": templates,
            "leads": CONTEXT_KEYWORDS.get(kind, ()) + _NEUTRAL_PREFIXES,
        }
    for kind, templates in _CONTEXTUAL_PII_TEMPLATES.items():
        yield {"kind": kind, "shapes": templates, "leads": CONTEXT_KEYWORDS[kind]}
        yield {
            "kind": None,
            "shapes": templates,
            "leads": ("", "", "", *_NEUTRAL_PREFIXES, *CONTEXT_KEYWORDS["harmless"]),
        }
    yield {
        "kind": None,
        "shapes": _PII_TEMPLATES["card"] + _PII_TEMPLATES["national_id"],
        "leads": CONTEXT_KEYWORDS["harmless"],
    }
    for prefixes in ([""], [""], _NEUTRAL_PREFIXES, CONTEXT_KEYWORDS["harmless"]):
        yield {"kind": None, "shapes": _NON_PII_TEMPLATES, "leads": prefixes}


def _choose_by_hash(options: Column, *salts: Column) -> Column:
    return options[F.pmod(F.xxhash64("id", *salts), F.size(options)).cast("int")]


def _fill_template(template: Column) -> Column:
    alphabets = nested_literal(
        {placeholder: list(alphabet) for placeholder, alphabet in _ALPHABETS.items()},
        "map<string, array<string>>",
    )
    chars = F.split(template, "")
    return F.array_join(
        F.transform(
            chars, lambda char, i: F.coalesce(_choose_by_hash(alphabets[char], i), char)
        ),
        "",
    )


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 6_000, max_phrases: int = 500
) -> DataFrame:
    """Generate ``num_examples`` rows of ``text`` and ground-truth ``spans``.

    Each text is a synthetic value between two phrases, drawn from a sample of at most ``max_phrases``. A phrase is
    the first run of 20 to 48 letters and spaces in a document, so it contains no PII of the supported kinds. The
    output is deterministic. If the corpus has no phrases, values are generated without them.
    """
    phrase = F.regexp_substr("text", F.lit(r"[\p{L} ]{20,48}")).alias("phrase")
    sampled_phrases = (
        docs.select(phrase)
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("phrase"))
        .limit(max_phrases)
    )
    phrases = nested_literal(
        ["", *(row.phrase for row in sampled_phrases.collect())], "array<string>"
    )
    template_groups = nested_literal(
        list(_iter_template_groups()),
        "array<struct<kind: string, shapes: array<string>, leads: array<string>>>",
    )

    prefix = _choose_by_hash(F.col("leads"), F.lit("lead"))
    separator = _choose_by_hash(F.lit(list(_SEPARATORS)), F.lit("joint"))
    left_context = F.concat(
        _choose_by_hash(phrases, F.lit("before")),
        F.lit(" "),
        prefix,
        F.when(prefix != "", separator).otherwise(""),
    )
    right_context = F.concat(
        _choose_by_hash(F.lit(list(_SUFFIXES)), F.lit("ending")),
        _choose_by_hash(phrases, F.lit("after")),
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return (
        docs.sparkSession.range(num_examples)
        .select(
            "id", F.inline(F.array(_choose_by_hash(template_groups, F.lit("recipe"))))
        )
        .withColumns(
            {
                "before": left_context,
                "value": _fill_template(
                    _choose_by_hash(F.col("shapes"), F.lit("shape"))
                ),
                "after": right_context,
            }
        )
        .select(
            F.concat("before", "value", "after").alias("text"),
            F.filter(F.array(span), lambda x: x["kind"].isNotNull()).alias("spans"),
        )
    )
