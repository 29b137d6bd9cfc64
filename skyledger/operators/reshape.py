"""DataFrame reshaping operations that do not require a shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import Columns


def with_computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns, such as parsed JSON, evaluating each once per row.

    With a plain ``withColumns``, predicate pushdown copies the expression into every downstream filter.
    Wrapping it in a single-row generator acts as an optimization barrier.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed_struct = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*passthrough_cols, F.inline(F.array(computed_struct)))


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select the given columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in columns.items()
        )
    )


def unpivot_groups(
    label_col: str, groups: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression that emits one row per group: its name in ``label_col``, then its columns."""
    structs = (
        F.struct(
            F.lit(group).alias(label_col),
            *(value.alias(name) for name, value in columns.items()),
        )
        for group, columns in groups.items()
    )
    return F.inline(F.array(*structs))


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literals or constant expressions without using a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
