"""End-to-end tests for every CLI command. The texts and the email address are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from skyledger.llm.cli import main
from skyledger.llm.token_files import read_token_files
from tests.llm.corpora import collect_row_counts, generate_text, table, token_ids

ROWS = [
    (1, generate_text(1)),
    (2, generate_text(1)),
    (3, f"{generate_text(3)} jo@example.com"),
    (4, generate_text(4, lang="de")),
    (5, "spam " * 60),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    path = f"{tmp_path_factory.mktemp('corpus')}/docs"
    columns = {
        "lang": F.expr("if(doc_id = 4, 'de', 'en')"),
        "quality": F.expr("int(doc_id != 5)"),
    }
    table(spark, ROWS).withColumns(columns).write.parquet(path)
    return path


@pytest.fixture
def run(spark, corpus, tmp_path):
    def run_command(command: str, *options: str, source: str = corpus):
        main(
            [command, "--input", source, "--output", f"{tmp_path}/{command}", *options]
        )
        return spark.read.parquet(f"{tmp_path}/{command}")

    return run_command


def test_cleaning_commands_filter_and_update_expected_rows(run):
    assert collect_row_counts(run("screen"), "doc_id") == Counter(
        [(1,), (2,), (3,), (4,)]
    )
    assert collect_row_counts(run("deduplicate"), "doc_id") == Counter(
        [(1,), (3,), (4,), (5,)]
    )
    assert collect_row_counts(
        run("trim").filter("n_removed > 0"), "doc_id", "text"
    ) == {(2, ""): 1}
    assert collect_row_counts(run("redact"), "doc_id", "text") - Counter(ROWS) == {
        (3, f"{generate_text(3)} [EMAIL]"): 1
    }
    with pytest.raises(AnalysisException, match="already exists"):
        run("screen")


def test_scoring_commands_score_every_row(run, corpus):
    scores = dict(run("grade", "--labels", corpus).select("doc_id", "score").collect())
    assert len(scores) == len(ROWS) and min(scores, key=scores.get) == 5
    assert run("score", "--train", corpus).filter(
        "score < 0 AND n_known = n_tokens"
    ).count() == len(ROWS)


def test_mix_upsamples_rare_domain_and_rejects_unknown_domain(run):
    with pytest.raises(SystemExit, match="lang xx"):
        run("mix", "--domain", "lang", "--weights", "en=1", "xx=1")
    assert (
        collect_row_counts(
            run("mix", "--domain", "lang", "--weights", "en=1", "de=3"), "doc_id"
        )[(4,)]
        >= 3
    )


def test_pack_and_encode_preserve_token_counts(
    spark, run, corpus, vocabulary, tmp_path
):
    token_counts = {doc_id: len(token_ids(text, vocabulary)) for doc_id, text in ROWS}
    sequences = run(
        "pack", "--vocabulary", vocabulary.path, "--window", "100"
    ).collect()
    assert sum(row.n_tokens for row in sequences) == sum(token_counts.values())
    assert {len(row.ids) for row in sequences} == {400}
    main(
        [
            "encode",
            "--input",
            corpus,
            "--output",
            f"{tmp_path}/tokens",
            "--vocabulary",
            vocabulary.path,
        ]
    )
    assert (
        dict(
            read_token_files(spark, f"{tmp_path}/tokens")
            .select("doc_id", "n_tokens")
            .collect()
        )
        == token_counts
    )


def test_search_returns_nearest_neighbour_excluding_self(spark, run, tmp_path):
    path = f"{tmp_path}/vectors"
    vectors = [(1, [1.0, 0.0]), (2, [0.75, 0.25]), (3, [0.0, 1.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(
        path
    )
    neighbours = run("search", "--queries", path, "--top", "1", source=path)
    assert collect_row_counts(neighbours, "query_id", "vec_id") == Counter(
        [(1, 2), (2, 1), (3, 2)]
    )
