"""The message topic of the event stream.

A :class:`Topic` reads and writes Kafka records through Spark's Kafka
connector when it has ``bootstrap_servers``. Without a broker it is backed
by a folder of Parquet files with the same record columns (key, value,
topic, partition, offset, timestamp, timestampType), which Spark reads and
writes as a file stream with exactly-once file-sink commits. The same jobs
run unchanged on either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlake.streaming.files import check_sink_matches_checkpoint

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


@dataclass(frozen=True)
class Topic:
    name: str
    bootstrap_servers: str | None = None
    path: str | None = None
    options: dict = field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        if not self.bootstrap_servers and not self.path:
            raise ValueError("a topic needs bootstrap_servers (Kafka) or a path (file-backed)")

    @property
    def is_kafka(self) -> bool:
        return bool(self.bootstrap_servers)

    def read_stream(self, spark: SparkSession, starting_offsets: str = "earliest",
                    fail_on_data_loss: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
        """Subscribe to the topic: one row per record with the seven record columns."""
        if self.is_kafka:
            reader = (spark.readStream.format("kafka")
                      .option("kafka.bootstrap.servers", self.bootstrap_servers)
                      .option("subscribe", self.name)
                      .option("startingOffsets", starting_offsets)
                      .option("failOnDataLoss", str(fail_on_data_loss).lower()))
            return reader.options(**self.options).load()
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.options(**self.options).parquet(self.path).where(F.col("topic") == self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every record of the topic from the earliest, as a batch."""
        if self.is_kafka:
            return (spark.read.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
                    .option("subscribe", self.name).option("startingOffsets", "earliest").load())
        return spark.read.schema(RECORD_SCHEMA).parquet(self.path).where(F.col("topic") == self.name)

    def write_stream(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None,
                     query_name: str | None = None) -> StreamingQuery:
        """Publish a stream of ``value`` (text or bytes) and optional ``key`` columns to the topic.

        A topic kept in a folder takes one publisher: a second one, with a
        checkpoint of its own, is refused, since its batches would be skipped.
        """
        key = F.col("key").cast("binary") if "key" in messages.columns else F.lit(None).cast("binary")
        value = F.col("value").cast("binary")
        if self.is_kafka:
            out = messages.select(key.alias("key"), value.alias("value"))
            writer = (out.writeStream.format("kafka")
                      .option("kafka.bootstrap.servers", self.bootstrap_servers)
                      .option("topic", self.name))
        else:
            out = messages.select(
                key.alias("key"), value.alias("value"), F.lit(self.name).alias("topic"),
                F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
                F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
            )
            check_sink_matches_checkpoint(self.path, checkpoint)
            writer = out.writeStream.format("parquet").option("path", self.path)
        writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
        if query_name:
            writer = writer.queryName(query_name)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
