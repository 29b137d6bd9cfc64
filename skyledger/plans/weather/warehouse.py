"""The weather star schema in a relational database, with enforced key constraints and upsert-based loads."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.dedup import first_per_key
from skyledger.operators.merge import with_surrogate_keys
from skyledger.operators.reshape import conform_to_schema
from skyledger.plans.weather.catalog import (
    apply_location_edits,
    validate_text_lengths,
    normalize_locations,
)
from skyledger.plans.weather.coverage import load_archive
from skyledger.plans.weather.dimensions import (
    date_dimension,
    time_dimension,
    with_calendar_keys,
)
from skyledger.plans.weather.gold import fact_rows, with_violation
from skyledger.plans.weather.landing import realtime_rows
from skyledger.plans.weather.silver import one_row_per_time, silver_rows
from skyledger.plans.weather.star import STAR_TABLES
from skyledger.plans.weather.tables import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_TIME,
    FACT,
    HISTORICAL,
    REALTIME,
    REJECTED_FACTS,
    MAX_TEXT_LENGTHS,
)
from skyledger.schemas import WEATHER_FACT_MEASURES
from skyledger.session import cached
from skyledger.sources.database import Database, quoted
from skyledger.sources.inputs import read_input
from skyledger.sources.lake import Lake
from skyledger.sources.layout import TableSpec

WAREHOUSE_URL_KEY = "spark.skyledger.warehouse.url"
REALTIME_BATCH_SIZE = 500

_SQL_TYPES = {"double": "DOUBLE PRECISION", "timestamp_ntz": "TIMESTAMP"}
_LABEL_LENGTH = 20
# Derby's maximum VARCHAR length.
_MAX_VARCHAR_LENGTH = 32_672


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.skyledger.warehouse.url``, or an embedded one if unset (local mode only)."""
    url = spark.conf.get(WAREHOUSE_URL_KEY, None)
    return Database(url) if url else Database.embedded(spark)


def _build_table_ddl(spec: TableSpec, strict: bool) -> str:
    def build_column_ddl(name: str, spark_type: str) -> str:
        length = (
            (MAX_TEXT_LENGTHS[name] if strict else _MAX_VARCHAR_LENGTH)
            if name in MAX_TEXT_LENGTHS
            else _LABEL_LENGTH
        )
        sql_type = (
            f"VARCHAR({length})"
            if spark_type == "string"
            else _SQL_TYPES.get(spark_type, spark_type)
        )
        return f'"{name}" {sql_type}' + (
            "" if name in WEATHER_FACT_MEASURES else " NOT NULL"
        )

    clauses = [
        build_column_ddl(name, spark_type) for name, spark_type in spec.columns.items()
    ]
    clauses.append(f'PRIMARY KEY ("{next(iter(spec.columns))}")')
    if spec is FACT:
        clauses.append(f"UNIQUE ({quoted(FACT.key)})")
        clauses += [
            f"FOREIGN KEY ({quoted(dim.key)}) REFERENCES {dim.name}"
            for dim in STAR_TABLES[:-1]
            if strict
        ]
    return f"CREATE TABLE {spec.name} ({', '.join(clauses)})"


def create_star_tables(
    spark: SparkSession, database: Database, strict: bool = True
) -> None:
    """Create missing tables with their keys. If ``strict``, also enforce foreign keys and string length limits."""
    for spec in STAR_TABLES:
        if not database.has_table(spark, spec.name):
            database.execute(spark, _build_table_ddl(spec, strict))


@dataclass(frozen=True)
class Warehouse:
    """A star schema database. Facts for locations missing from ``catalog`` are quarantined in ``lake``."""

    database: Database
    lake: Lake
    catalog: DataFrame

    def set_up(self) -> None:
        """Create missing tables, then upsert the time dimension and the normalized location dimension."""
        validate_text_lengths(self.catalog)
        create_star_tables(self.lake.spark, self.database)
        self.upsert_dimension(DIM_TIME, time_dimension(self.lake.spark))
        self.upsert_dimension(DIM_LOCATION, normalize_locations(self.catalog))

    def upsert_dimension(self, spec: TableSpec, df: DataFrame) -> None:
        self.database.merge(conform_to_schema(df, spec.columns), spec.name, spec.key)

    def import_facts(self, observations: DataFrame) -> None:
        """Import facts from another warehouse, preserving their IDs and granularity labels."""
        self._merge_facts(
            with_calendar_keys(observations), ["weather_id"], self.database
        )

    def upsert_facts(self, observations: DataFrame, granularity: str) -> None:
        """Upsert observations, one per location and time, using the same rules as the lake's fact table."""
        max_id_sql = f'SELECT MAX("weather_id") AS last_id FROM {FACT.name}'
        (max_id,) = self.database.query(self.lake.spark, max_id_sql).first()
        facts = with_surrogate_keys(
            fact_rows(observations, granularity),
            "weather_id",
            FACT.key,
            after=max_id or 0,
        )
        if granularity == REALTIME:
            self._merge_facts(
                facts,
                ["weather_id"],
                replace(self.database, batch_size=REALTIME_BATCH_SIZE),
            )
        else:
            self._merge_facts(facts, ["weather_id", "data_granularity"], self.database)

    def _merge_facts(
        self, facts: DataFrame, preserved_columns: list[str], database: Database
    ) -> None:
        with cached(with_violation(facts, self.catalog)) as checked_facts:
            valid_facts = checked_facts.filter(F.isnull("reason"))
            self.lake.table(REJECTED_FACTS).insert_new(
                checked_facts.filter(F.isnotnull("reason"))
            )
            self.upsert_dimension(DIM_DATE, date_dimension(valid_facts))
            database.merge(
                conform_to_schema(valid_facts, FACT.columns),
                FACT.name,
                FACT.key,
                preserved_columns,
            )

    def read(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Read the given columns of a table over parallel connections."""
        return self.database.scan(
            self.lake.spark, spec.name, split_by=spec.key[0]
        ).select(*columns)

    def daily_summary(self, previous_facts: DataFrame) -> DataFrame:
        """Aggregate facts by location and date, including a count of IDs unchanged from ``previous_facts``."""
        join_keys = ["weather_id", *FACT.key]
        daily_metrics = (
            self.read(
                FACT, *join_keys, "date_key", "data_granularity", "temperature_2m"
            )
            .join(
                previous_facts.select(*join_keys, F.lit(True).alias("is_kept")),
                join_keys,
                "left",
            )
            .groupBy("location_id", "date_key")
            .agg(
                F.count("*").alias("fact_rows"),
                F.count_if(F.col("data_granularity") == REALTIME).alias(
                    "realtime_rows"
                ),
                F.count("is_kept").alias("kept_ids"),
                F.max("local_time").alias("latest_time"),
                F.avg("temperature_2m").alias("avg_temperature"),
            )
        )
        return (
            daily_metrics.join(
                self.read(DIM_LOCATION, "location_id", "city"), "location_id"
            )
            .join(self.read(DIM_DATE, "date_key", "day_name"), "date_key")
            .select(
                *daily_metrics.columns[:2],
                "city",
                "day_name",
                *daily_metrics.columns[2:],
            )
        )


def weather_warehouse_upsert(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load a warehouse from ``data_dir``, upsert location edits, archive and snapshots, and return a daily summary."""
    catalog = read_input(spark, data_dir, "locations")
    facts = read_input(spark, data_dir, "weather_facts")
    warehouse = Warehouse(
        database or get_configured_database(spark), Lake.scratch(spark), catalog
    )
    warehouse.set_up()
    warehouse.import_facts(facts)

    edits = apply_location_edits(
        warehouse.lake, read_input(spark, data_dir, "location_edits")
    )
    warehouse.upsert_dimension(DIM_LOCATION, edits)
    warehouse.upsert_facts(
        one_row_per_time(silver_rows(load_archive(spark, data_dir))), HISTORICAL
    )
    realtime_observations = realtime_rows(
        read_input(spark, data_dir, "weather_snapshots"), catalog
    )
    warehouse.upsert_facts(
        first_per_key(realtime_observations, FACT.key, F.desc("snapshot_id")), REALTIME
    )
    return warehouse.daily_summary(facts)
