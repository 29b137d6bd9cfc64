"""Batch and streaming readers for the input directory, which holds one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from skyledger.schemas import INPUT_TABLES, to_ddl
from skyledger.session import spread
from skyledger.sources.folders import literal_path

_JSON_COLUMNS = {"body", "payload"}


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    """Create a stream reader limited to ``max_files`` per micro-batch, oldest first, or unlimited if ``None``."""
    reader = spark.readStream
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    schema = INPUT_TABLES[table]
    df = spark.read.schema(to_ddl(schema)).parquet(
        f"{literal_path(data_dir)}/{table}.parquet"
    )
    return spread(df) if _JSON_COLUMNS.intersection(schema) else df


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, data_dir, table) for table in tables]


def stream_input(
    spark: SparkSession, data_dir: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
    pattern = f"{literal_path(data_dir)}/{{{table}.parquet}}"
    return (
        create_file_stream_reader(spark, max_files)
        .schema(to_ddl(INPUT_TABLES[table]))
        .parquet(pattern)
    )
