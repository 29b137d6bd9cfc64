"""CLI for the corpus operators. Each command reads one Parquet table and writes to a new directory."""

import argparse
from argparse import Namespace as Arguments
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.compression_rules import filter_documents
from skyledger.llm.language_model import score_documents, train_language_model
from skyledger.llm.mixing import sample_mixture, fit_sampling_rates, train_domain_model
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.packing import assemble_sequences, pack_documents
from skyledger.llm.personal_data import redact_pii, train_detector
from skyledger.llm.planted_spans import generate_synthetic_examples
from skyledger.llm.quality_classifier import score_quality, train_quality_model
from skyledger.llm.repeated_passages import remove_repeated_passages
from skyledger.llm.threshold_search import quantize, top_inner_products
from skyledger.llm.token_files import write_token_files
from skyledger.llm.tokens import Vocabulary
from skyledger.session import build_session, materialize_as_parquet
from skyledger.sources.folders import literal_path


def named_weight(text: str) -> tuple[str, float]:
    name, weight = text.rsplit("=", 1)
    return name, float(weight)


_OPTIONS = {
    "--input": {
        "required": True,
        "help": "Parquet table of doc_id and text; for search, of vec_id and embedding",
    },
    "--output": {"required": True, "help": "new folder for the result"},
    "--percent": {
        "type": int,
        "default": 80,
        "help": "least similarity of near copies (default: %(default)s)",
    },
    "--words": {
        "type": int,
        "default": 50,
        "help": "shortest passage that is cut (default: %(default)s)",
    },
    "--examples": {
        "help": "Parquet table of text and true spans; without it, made-up values are learnt from"
    },
    "--labels": {
        "required": True,
        "help": "Parquet table of doc_id and quality, 0 or 1",
    },
    "--train": {
        "help": "Parquet table of the documents to learn from (default: the input)"
    },
    "--domain": {
        "required": True,
        "help": "column that names the domain of some of the rows",
    },
    "--weights": {
        "required": True,
        "nargs": "+",
        "type": named_weight,
        "metavar": "DOMAIN=WEIGHT",
    },
    "--epochs": {
        "type": float,
        "default": 1.0,
        "help": "size of the mixture over that of the input",
    },
    "--vocabulary": {
        "required": True,
        "help": "tokenizer file that every executor can open",
    },
    "--end-id": {
        "type": int,
        "default": Vocabulary.end_id,
        "help": "id after each document (default: %(default)s)",
    },
    "--window": {
        "type": int,
        "default": 2048,
        "help": "tokens in a sequence (default: %(default)s)",
    },
    "--queries": {"required": True, "help": "Parquet table of vec_id and embedding"},
    "--top": {
        "type": int,
        "default": 5,
        "help": "results for each query (default: %(default)s)",
    },
}


def _read_side_input(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(literal_path(path))


def screen(docs: DataFrame, _: Arguments) -> DataFrame:
    """Drop texts that are too short, repetitive or incompressible."""
    return filter_documents(docs)


def deduplicate(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    return drop_near_duplicates(docs, args.percent)


def trim(docs: DataFrame, args: Arguments) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id."""
    return remove_repeated_passages(docs, args.words)


def redact(docs: DataFrame, args: Arguments) -> DataFrame:
    """Replace PII and secrets with their entity type."""
    examples = (
        _read_side_input(docs, args.examples)
        if args.examples
        else generate_synthetic_examples(docs)
    )
    return redact_pii(docs, train_detector(examples))


def grade(docs: DataFrame, args: Arguments) -> DataFrame:
    """Train a quality classifier on labeled documents and score every document."""
    labels = _read_side_input(docs, args.labels).select(
        "doc_id", F.col("quality").alias("label")
    )
    return score_quality(docs, train_quality_model(docs, labels))


def score(docs: DataFrame, args: Arguments) -> DataFrame:
    """Train a language model and compute each document's log probability."""
    return score_documents(
        docs,
        train_language_model(
            _read_side_input(docs, args.train) if args.train else docs
        ),
    )


def mix(docs: DataFrame, args: Arguments) -> DataFrame:
    """Downsample or upsample documents so each domain has its target share of words."""
    weights = dict(args.weights)
    labels = docs.select("doc_id", F.col(args.domain).cast("string").alias("label"))
    model = train_domain_model(docs, labels, list(weights))
    if unknown_domains := sorted(weights.keys() - model.domains):
        raise SystemExit(
            f"No sampled text has the {args.domain} {', '.join(unknown_domains)}."
        )
    return sample_mixture(docs, fit_sampling_rates(docs, model, weights, args.epochs))


def pack(docs: DataFrame, args: Arguments) -> DataFrame:
    """Pack the documents' token ids into padded sequences."""
    return assemble_sequences(
        pack_documents(docs, Vocabulary(args.vocabulary, args.end_id), args.window),
        args.window,
    )


def encode(docs: DataFrame, args: Arguments) -> None:
    """Write the documents' token ids to seekable files."""
    write_token_files(docs, args.output, Vocabulary(args.vocabulary, args.end_id))


def search(embeddings: DataFrame, args: Arguments) -> DataFrame:
    """Find the top-k vectors by inner product for each query."""
    inputs = _read_side_input(embeddings, args.queries), embeddings
    return top_inner_products(
        *(materialize_as_parquet(quantize(df)) for df in inputs), args.top
    )


_JOBS = {
    screen: (),
    deduplicate: ("--percent",),
    trim: ("--words",),
    redact: ("--examples",),
    grade: ("--labels",),
    score: ("--train",),
    mix: ("--domain", "--weights", "--epochs"),
    pack: ("--vocabulary", "--end-id", "--window"),
    encode: ("--vocabulary", "--end-id"),
    search: ("--queries", "--top"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m skyledger.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _JOBS.items():
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        for option in ("--input", "--output", *options):
            job_parser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Existing output is never overwritten."""
    args = _parser().parse_args(argv)
    result = args.job(build_session().read.parquet(literal_path(args.input)), args)
    if result is not None:
        result.write.parquet(args.output)
