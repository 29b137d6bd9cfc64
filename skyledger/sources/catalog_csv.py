"""Read and write the location catalog as a manually edited CSV file."""

import secrets

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.errors import DataQualityError, MissingInputError
from skyledger.schemas import LOCATION

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog CSV, matching columns by header name. Raise if the file or a required column is missing.

    Empty fields and unparseable numbers become null, while ``""`` is an empty string. ``line_id`` and
    ``batch_id`` are optional: by default, rows are numbered in file order and assigned to batch 1.
    """
    # Spark reads empty strings as null unless nullValue is overridden, so use a random sentinel that matches no field.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        nullValue=secrets.token_hex(16),
    )
    try:
        df = reader.csv(str(path))
    except AnalysisException as error:
        raise MissingInputError(f"There is no location catalogue at {path}.") from error
    if missing_columns := [name for name in LOCATION if name not in df.columns]:
        raise DataQualityError(
            "The location catalogue",
            [f"missing column {name}" for name in missing_columns],
        )

    defaults = {"line_id": F.monotonically_increasing_id() + 1, "batch_id": F.lit(1)}
    df = df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )
    schema = {"line_id": "bigint", **LOCATION, "batch_id": "bigint"}
    return df.select(
        *(
            F.col(name).try_cast(sql_type).alias(name)
            for name, sql_type in schema.items()
        )
    )


def write_catalog_csv(catalog: DataFrame, path: str) -> None:
    """Export a catalog to a new directory for editing, in the format that ``read_catalog_csv`` expects."""
    catalog.write.options(**_CSV_OPTIONS).csv(str(path))
