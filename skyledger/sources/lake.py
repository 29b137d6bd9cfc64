"""Data lake storage: partitioned Parquet tables in the Spark catalog and their read and write operations.

Parquet has no ``MERGE``, so a merge reads only the partitions affected by the incoming rows, joins the existing
and incoming data, and replaces those partitions using dynamic partition overwrite. Spark stages the new files
and commits them once all tasks have succeeded, so a lost executor or a failed job leaves the table unchanged.
If the application crashes during the commit, the next writer completes it. Concurrent writes to the same table
are not supported.
"""

import hashlib
import time
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.merge import replace_groups, find_new_rows, upsert_rows
from skyledger.operators.reshape import conform_to_schema
from skyledger.session import cached, create_scratch_path
from skyledger.sources.folders import Folder, literal_path
from skyledger.sources.inputs import create_file_stream_reader
from skyledger.sources.layout import SINGLE_PARTITION, TableSpec, to_sql_literal

_COMMIT_ATTEMPT_KEY = "mapreduce.job.application.attempt.id"


class Table:
    """A Parquet table in the lake. All write operations except ``append`` are idempotent.

    Reads go directly to the table directory because the catalog's partition metadata may be stale, either
    because another application wrote last or because a writer was killed before registering its partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        spec: TableSpec,
        settings: Mapping[str, str],
    ):
        self.spark = spark
        self.public_name = name
        self.name = f"{name}_stored" if spec.behind_view else name
        self.path = path
        self._folder = Folder(spark, path)
        if spec.partitions_for:
            spec = replace(
                spec,
                partitions=spec.partitions_for(**self._fixed_settings(spec, settings)),
            )
        self.spec = spec

    def _fixed_settings(
        self, spec: TableSpec, wanted: Mapping[str, str]
    ) -> dict[str, str]:
        """Return the table's immutable settings, persisting them as marker file names on first access."""
        self._folder.create()
        persisted = dict(
            entry.split(".", 2)[1:] for entry in self._folder.entries("_setting.*")
        )
        for name, default in spec.settings.items():
            if name not in persisted:
                is_legacy = name in spec.former_settings and not self.is_empty()
                persisted[name] = (
                    spec.former_settings[name]
                    if is_legacy
                    else wanted.get(name, default)
                )
                self._folder.mark(f"_setting.{name}.{persisted[name]}")
            if wanted.get(name, persisted[name]) != persisted[name]:
                raise ValueError(
                    f"{self.name} is laid out for {name} {persisted[name]}, not {wanted[name]}."
                )
        return persisted

    def create(self) -> None:
        """Register the table in the catalog if it is missing, recovering any existing partitions."""
        self._folder.create()
        if not self.spark.catalog.tableExists(self.public_name):
            for column in self.spec.partition_names[:1]:
                if not all(
                    name.startswith(f"{column}=") for name in self.top_folders()
                ):
                    raise ValueError(
                        f"{self.path} is not partitioned by {column}. Load it into a new lake."
                    )
            self.spark.sql(self.spec.create_statement(self.name, self._folder.location))
            if self.spec.partitions and not self.is_empty():
                self.spark.catalog.recoverPartitions(self.name)
            if self.spec.behind_view:
                view_query = f"SELECT {', '.join(self.spec.columns)} FROM {self.name}"
                comment = to_sql_literal(self.spec.comment)
                self.spark.sql(
                    f"CREATE VIEW IF NOT EXISTS {self.public_name} COMMENT {comment} AS {view_query}"
                )

    def add_column_if_absent(self, name: str) -> bool:
        """Add a column from the spec if it is missing, and return whether it was added.

        No files are rewritten: existing rows return the column's default value.
        """
        is_missing = name not in self.spark.table(self.name).columns
        if is_missing:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({self.spec.column_definition(name)})"
            )
        return is_missing

    # Reads

    def read(self, condition: Column | None = None) -> DataFrame:
        """Read the table. ``condition`` may reference partition columns to enable partition pruning."""
        df = self._scan(self.path)
        return (df if condition is None else df.filter(condition)).selectExpr(
            *self.spec.columns
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that ``df`` would be written to."""
        if self.spec.partitions == SINGLE_PARTITION:
            return self.read()
        return self.read_partitions(self._partitions_of(df))

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given full or partial partition paths without listing unrelated directories."""
        partitions = set(partitions)
        existing = self._existing(partitions) if partitions else ()
        df = (
            self._scan(self.path, *(f"{self.path}/{name}" for name in existing))
            if existing
            else self._no_rows()
        )
        return df.selectExpr(*self.spec.columns)

    def read_range(self, start: date | int | None, end: date | int | None) -> DataFrame:
        """Read an inclusive range of the first partition column. A bound of ``None`` means unbounded."""
        parse = (
            date.fromisoformat if self.spec.partitions[0].sql_type == "date" else int
        )

        def is_in_range(name: str) -> bool:
            value = parse(name.partition("=")[2])
            return (start is None or start <= value) and (end is None or value <= end)

        return self.read_partitions(filter(is_in_range, self.top_folders()))

    def read_last_partition(self) -> DataFrame:
        """Read the lexicographically last partition, which is the latest day in a date-partitioned table."""
        return self.read_partitions(self.top_folders()[-1:])

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Read the table as a stream. Only valid for append-only tables."""
        return (
            create_file_stream_reader(self.spark, max_files)
            .table(self.name)
            .selectExpr(*self.spec.columns)
        )

    def is_empty(self) -> bool:
        return not any(self._folder.entries())

    def top_folders(self) -> list[str]:
        """Return the sorted names of the top-level partition directories."""
        return sorted(self._folder.entries())

    def count_files(self, partition: str) -> int:
        """Count the data files in a partition directory."""
        folder = Folder(self.spark, f"{self.path}/{partition}")
        return len(list(folder.entries())) if self._folder.holds(partition) else 0

    # Inserts

    def append(self, df: DataFrame) -> None:
        self._write(df, overwrite=False)

    def insert_new(
        self, df: DataFrame, row_count: int | None = None, among: Column | None = None
    ) -> None:
        """Append rows with new keys. ``df`` must be unique by key and have at most ``row_count`` rows.

        If the key determines the partition, only the affected partitions are checked for existing keys.
        Otherwise the whole table is scanned. ``among`` optionally filters the existing rows to check, for
        callers that know where duplicates can occur.
        """
        spec = self.spec
        if self.is_empty():
            self._append_if_any(df)
            return
        with cached(df):
            existing_df = (
                self.read_partitions_of(df)
                if spec.key_decides_partition
                else self.read()
            )
            existing_df = existing_df if among is None else existing_df.filter(among)
            self._append_if_any(find_new_rows(df, existing_df, spec.key, row_count))

    def _append_if_any(self, df: DataFrame) -> None:
        """Append ``df`` without creating empty files.

        For unpartitioned tables Spark writes a file even with no rows, and these would accumulate in a stream.
        """
        if self.spec.partitions:
            self.append(df)
            return
        with cached(df):
            if not df.isEmpty():
                self.append(df)

    # Updates. The table must be partitioned, and an update must not move a row to another partition.
    # ``df`` is evaluated more than once, so callers should cache it if it is expensive to compute.

    def finish_interrupted_swap(self) -> None:
        """Commit partitions that a killed application had fully staged but not yet moved into place.

        Spark deletes a partition just before moving in its replacement, so the staged rows may be the only copy.
        """
        for staging in self._folder.entries(".spark-staging-*"):
            if self._folder.holds(f"{staging}/_SUCCESS") and not self._folder.holds(
                f"{staging}/_SWAPPED"
            ):
                self._write(self._scan(f"{self.path}/{staging}"), overwrite=True)
                self._folder.mark(f"{staging}/_SWAPPED")

    def upsert(self, df: DataFrame, preserved_cols: Collection[str] = ()) -> None:
        """Insert new rows and update existing rows by key, leaving their ``preserved_cols`` unchanged."""
        self.finish_interrupted_swap()
        df = conform_to_schema(df, self.spec.columns)
        if not self.is_empty():
            df = upsert_rows(
                self.read_partitions_of(df), df, self.spec.key, preserved_cols
            )
        self._write(df, overwrite=True)

    def replace(self, df: DataFrame, group_cols: Sequence[str]) -> None:
        """Replace all existing rows of each group present in ``df``."""
        self.finish_interrupted_swap()
        df = conform_to_schema(df, self.spec.columns)
        if not self.is_empty():
            df = replace_groups(self.read_partitions_of(df), df, group_cols)
        self._write(df, overwrite=True)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        self._write(df, overwrite=True)

    def clear_partition(self, value: date | int) -> None:
        """Truncate a partition, which dynamic overwrite cannot do. Requires a single partition column."""
        (column,) = self.spec.partition_names
        empty_query = f"SELECT {', '.join('NULL' for name in self.spec.columns if name != column)} WHERE false"
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({column} = {to_sql_literal(str(value))}) {empty_query}"
        )

    def accumulate(
        self, df: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge a micro-batch's partial aggregates into the stored aggregates exactly once.

        ``combine`` aggregates the union of both. Each rewritten partition records the batch in its
        ``batch_id`` column, so a replay skips the partitions that were already committed.
        """
        self.finish_interrupted_swap()
        if not self.is_empty():
            partition = self.spec.partition_folder()
            affected = self._partitions_of(df)
            committed_ids = dict(
                self.read_partitions(affected)
                .groupBy(partition)
                .agg(F.max("batch_id"))
                .collect()
            )
            if any(committed_id > batch_id for committed_id in committed_ids.values()):
                raise ValueError(
                    f"{self.name} is ahead of batch {batch_id}, so another checkpoint wrote it."
                )
            pending = {name for name in affected if committed_ids.get(name) != batch_id}
            df = (
                self.read_partitions(pending)
                .drop("batch_id")
                .unionByName(df.filter(partition.isin(pending)))
            )
        self._write(combine(df).withColumn("batch_id", F.lit(batch_id)), overwrite=True)

    def _write(self, df: DataFrame, overwrite: bool) -> None:
        if overwrite and not self.spec.partitions:
            raise ValueError(
                f"{self.name} has no partitions to swap, so it only takes inserts."
            )
        output_df = self.spec.arrange(df).selectExpr(
            *self.spark.table(self.name).columns
        )
        output_df.write.insertInto(self.name, overwrite)
        # Streaming writes use a cloned session, so refresh to avoid a stale file listing in the original session.
        self.spark.catalog.refreshTable(self.name)

    def _partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the partition paths for ``df``. The result size depends on dates and blocks, not row count."""
        values_df = df.select(*self.spec.partition_values()).distinct()
        return {
            name for (name,) in values_df.select(self.spec.folder_of_values()).collect()
        }

    def _existing(self, partitions: Collection[str]) -> list[str]:
        """Return the partition paths that exist, listing each parent once instead of checking every path."""
        parents = {name.rpartition("/")[0] for name in partitions}
        found = set(self._folder.entries()) if "" in parents else set()
        for parent in self._existing(parents - {""}) if parents - {""} else ():
            found.update(
                f"{parent}/{entry}"
                for entry in Folder(self.spark, f"{self.path}/{parent}").entries()
            )
        return sorted(found.intersection(partitions))

    def _no_rows(self) -> DataFrame:
        return self.spark.table(self.name).limit(0)

    def _scan(self, base_path: str, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.spark.table(self.name).schema).option(
            "basePath", base_path
        )
        return reader.parquet(*map(literal_path, paths or [base_path]))


class Lake:
    """A collection of tables and streaming checkpoints under one root directory.

    Each layer maps to the namespace ``<name>_<layer>`` in the Spark catalog. The files are the source of
    truth: tables missing from a session's catalog are registered again on first access.
    ``settings`` determine the layout of configurable tables at creation time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        **settings: object,
    ):
        self.spark = spark
        self._settings = {
            name: str(value) for name, value in settings.items() if value is not None
        }
        self.root = str(root).rstrip("/")
        self._location = Folder(spark, self.root).location
        self.name = (
            name or f"lake_{hashlib.sha256(self._location.encode()).hexdigest()[:12]}"
        )
        if not self.name.isidentifier():
            raise ValueError(
                f"A lake's name must be a plain identifier, not {self.name!r}."
            )
        self._created: set[str] = set()
        # By default, all applications stage appends in the same directory. The next commit would then pick up
        # files left by a killed application and duplicate their rows.
        if spark.conf.get(_COMMIT_ATTEMPT_KEY, None) is None:
            spark.conf.set(_COMMIT_ATTEMPT_KEY, int(time.time()) % 2**31)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared checkpoint directory for a one-off run."""
        return cls(spark, create_scratch_path(spark, "lake"))

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it and its layer's namespace if they do not exist."""
        namespace = f"{self.name}_{spec.layer}"
        path = f"{self.root}/{spec.layer}/{spec.name}"
        table = Table(
            self.spark, f"{namespace}.{spec.name}", path, spec, self._settings
        )
        if namespace not in self._created:
            self._create_namespace(namespace, f"{self._location}/{spec.layer}")
        if table.name not in self._created:
            table.create()
        self._created |= {namespace, table.name}
        return table

    def _create_namespace(self, namespace: str, location: str) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {to_sql_literal(location)}"
        )
        actual_location = self.spark.catalog.getDatabase(namespace).locationUri
        if unquote(actual_location) != location:
            raise ValueError(
                f"The namespace {namespace} belongs to another lake, at {actual_location}."
            )

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report to a new ``reports/<name>/<time>`` directory and read it back."""
        path = f"{self.root}/reports/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
