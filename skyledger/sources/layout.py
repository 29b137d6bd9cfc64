"""Table definitions: schema, key, partitioning and file layout."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import month_key, utc_date
from skyledger.operators.reshape import conform_to_schema
from skyledger.schemas import Columns, to_ddl

_WRITERS_PER_HOT_PARTITION = 32


@dataclass(frozen=True)
class Partition:
    """A partition column derived from the ``sources`` columns. Its value must be a non-null date or number."""

    name: str
    sql_type: str
    sources: Sequence[str]
    derive: Callable[..., Column] = F.col

    def value(self) -> Column:
        return self.derive(*self.sources).cast(self.sql_type)


def partition_by_value(name: str, sql_type: str = "int") -> Partition:
    """Partition by an existing table column."""
    return Partition(name, sql_type, [name])


def partition_by_utc_date(name: str, timestamp_col: str) -> Partition:
    return Partition(name, "date", [timestamp_col], utc_date)


def partition_by_utc_month(name: str, timestamp_col: str) -> Partition:
    return Partition(
        name, "int", [timestamp_col], lambda source: month_key(utc_date(source))
    )


# Lets a small table be fully rewritten with the same safety guarantees as any partition overwrite.
SINGLE_PARTITION = (Partition("part", "int", [], lambda: F.lit(0)),)


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a SQL literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and physical layout.

    Files are sorted by ``sort_by``, falling back to ``key``. For writes skewed towards one partition,
    ``split_by`` names a high-cardinality column used to distribute that partition across tasks. Writes to a
    ``tiny`` table are bounded by the date range rather than data volume, and use one task without a shuffle.
    ``behind_view`` exposes the table to SQL users through a view that hides the derived partition columns.

    If partitioning depends on ``settings``, ``partitions_for`` builds the partition definitions from them.
    Settings are fixed at table creation. Tables populated before a setting existed use ``former_settings``.
    """

    layer: str
    name: str
    comment: str
    columns: Columns
    key: Sequence[str] = ()
    partitions: Sequence[Partition] = ()
    sort_by: Sequence[str] = ()
    split_by: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    row_group_mb: int = 128
    bloom_filter: str | None = None
    tiny: bool = False
    behind_view: bool = False
    settings: Mapping[str, str] = field(default_factory=dict)
    former_settings: Mapping[str, str] = field(default_factory=dict)
    partitions_for: Callable[..., Sequence[Partition]] | None = None

    @property
    def partition_names(self) -> list[str]:
        return [part.name for part in self.partitions]

    @property
    def key_decides_partition(self) -> bool:
        """Whether rows with the same key always belong to the same partition."""
        return bool(self.partitions) and all(
            set(part.sources) <= set(self.key) for part in self.partitions
        )

    def partition_folder(self) -> Column:
        """Return each row's partition path, such as ``data_year=2026/location_block=3``."""
        return F.concat_ws(
            "/",
            *(
                F.concat_ws("=", F.lit(part.name), part.value())
                for part in self.partitions
            ),
        )

    def folder_of_values(self) -> Column:
        """Return the same path as ``partition_folder``, using partition columns that are already derived."""
        return F.concat_ws(
            "/", *(F.concat_ws("=", F.lit(name), name) for name in self.partition_names)
        )

    def partition_values(self) -> list[Column]:
        return [part.value().alias(part.name) for part in self.partitions]

    def column_definition(self, name: str) -> str:
        default = (
            f" DEFAULT {to_sql_literal(self.defaults[name])}"
            if name in self.defaults
            else ""
        )
        return to_ddl({name: self.columns[name]}) + default

    def create_statement(self, table_name: str, location: str) -> str:
        columns = [self.column_definition(name) for name in self.columns]
        columns += [
            to_ddl({part.name: part.sql_type})
            for part in self.partitions
            if part.name not in self.columns
        ]
        partitioning = (
            f"PARTITIONED BY ({', '.join(self.partition_names)})"
            if self.partitions
            else ""
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            "parquet.block.size": str(self.row_group_mb * 2**20),
        }
        if self.bloom_filter:
            options[f"parquet.bloom.filter.enabled#{self.bloom_filter}"] = "true"
            options[f"parquet.bloom.filter.fpp#{self.bloom_filter}"] = "0.00001"
            options["parquet.bloom.filter.adaptive.enabled"] = "true"
        return (
            f"CREATE TABLE IF NOT EXISTS {table_name} ({', '.join(columns)}) USING parquet "
            f"OPTIONS ({', '.join(f'{to_sql_literal(name)} {to_sql_literal(value)}' for name, value in options.items())}) "
            f"{partitioning} COMMENT {to_sql_literal(self.comment)} LOCATION {to_sql_literal(location)}"
        )

    def with_partition_columns(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and append the derived partition columns."""
        return conform_to_schema(df, self.columns).withColumns(
            {part.name: part.value() for part in self.partitions}
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort for writing, avoiding small files while splitting large partitions across tasks."""
        df = self.with_partition_columns(df)
        rebalance_cols = self.partition_names
        if self.split_by:
            df = df.withColumn(
                "_writer",
                F.pmod(F.xxhash64(self.split_by), F.lit(_WRITERS_PER_HOT_PARTITION)),
            )
            rebalance_cols = [*rebalance_cols, "_writer"]
        partitioned_df = (
            df.coalesce(1)
            if self.tiny
            else df.hint("rebalance", *rebalance_cols).drop("_writer")
        )
        sort_cols = [*self.partition_names, *(self.sort_by or self.key)]
        return (
            partitioned_df.sortWithinPartitions(*sort_cols)
            if sort_cols
            else partitioned_df
        )
