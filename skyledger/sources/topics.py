"""Message topics backed by Kafka, or by a directory when no broker is available.

Both implementations publish rows with ``key``, ``payload``, ``headers`` (a string map) and ``sequence``, which
orders messages within a key. Both stream rows with ``message_id``, ``enqueued_at`` and ``payload``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.merge import with_surrogate_keys
from skyledger.schemas import MESSAGE
from skyledger.sources.lake import Lake, Table
from skyledger.sources.layout import TableSpec, partition_by_utc_date

_MAX_KAFKA_PARTITIONS = 65_536

_FOLDER_TOPIC_SPEC = TableSpec(
    "topics",
    "messages",
    "Published messages",
    {**MESSAGE, "key": "string", "headers": "map<string, string>"},
    key=("message_id",),
    partitions=(partition_by_utc_date("enqueued_date", "enqueued_at"),),
    split_by="key",
)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as an append-only table in the lake's ``topics`` directory."""

    lake: Lake
    name: str

    @property
    def table(self) -> Table:
        return self.lake.table(replace(_FOLDER_TOPIC_SPEC, name=self.name))

    def publish(self, messages_df: DataFrame) -> None:
        table = self.table
        last_id = table.read_last_partition().agg(F.max("message_id")).first()[0] or 0
        with_ids_df = with_surrogate_keys(
            messages_df, "message_id", ["key"], after=last_id, then_by=["sequence"]
        )
        table.append(with_ids_df.withColumn("enqueued_at", F.current_timestamp()))

    def stream(self) -> DataFrame:
        return self.table.stream().select(*MESSAGE)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs are unique and increase within a partition, and thus within a key."""
    message_id = F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")
    return records_df.select(message_id, "timestamp", "value").toDF(*MESSAGE)


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, partitioned and sorted so one task sends each key's messages in order."""
    headers = F.map_entries(F.col("headers").cast("map<string, binary>"))
    sorted_df = messages_df.repartition("key").sortWithinPartitions("sequence")
    return sorted_df.select(
        "key", F.col("payload").alias("value"), headers.alias("headers")
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires the Spark Kafka connector; pass credentials in ``options``."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka_records(messages_df).write.format("kafka").options(**options).save()

    def stream(self) -> DataFrame:
        subscription = {
            "subscribe": self.name,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
        }
        options = {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            **self.options,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


Topic = FolderTopic | KafkaTopic
