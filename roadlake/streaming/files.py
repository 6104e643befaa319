"""File-based streams: a watched folder of event CSV files and append-only file sinks.

Every query keeps its own checkpoint. Source, sink and checkpoint folders
must be distinct and must not nest, and a fresh checkpoint is never paired
with a sink that already holds committed batches: the sink would silently
skip batch numbers it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlake.operators.feed import FEED_FIELDS
from roadlake.session import folder_entries

FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_FIELDS])
FEED_CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"'}


def _norm(path: str) -> str:
    return path.removeprefix("file:").rstrip("/") + "/"


def check_separate_paths(*paths: str) -> None:
    """Refuse equal or nested source, sink and checkpoint folders."""
    norm = [_norm(p) for p in paths if p]
    for i, a in enumerate(norm):
        for b in norm[i + 1:]:
            if a.startswith(b) or b.startswith(a):
                raise ValueError(f"stream folders must be separate: {a!r} and {b!r}")


def check_sink_matches_checkpoint(sink: str, checkpoint: str) -> None:
    """Refuse a new checkpoint on a sink that already has committed batches."""
    spark = SparkSession.active()
    if folder_entries(spark, f"{sink}/_spark_metadata") and not folder_entries(spark, f"{checkpoint}/commits"):
        raise ValueError(f"sink {sink!r} has committed batches but checkpoint {checkpoint!r} is new")


def event_csv_stream(spark: SparkSession, folder: str, drop_malformed: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving event CSV files as a stream of ten text columns.

    Each file's first line is its header; other lines map by position, blank
    lines are skipped, empty fields are null. With ``drop_malformed`` a line
    whose field count is not ten gives no row, whatever columns a later step
    selects (column pruning is turned off for this reader so the parser always
    sees the full line).
    """
    reader = spark.readStream.schema(FEED_SCHEMA).options(**FEED_CSV_OPTIONS)
    if drop_malformed:
        reader = reader.options(mode="DROPMALFORMED", columnPruning="false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet`` (file or folder) read as a stream."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if folder_entries(spark, path) is not None:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def start_file_sink(df: DataFrame, fmt: str, sink: str, checkpoint: str, source: str | None = None,
                    trigger: dict | None = None, partition_by: list[str] | None = None,
                    options: dict | None = None) -> StreamingQuery:
    """Append a stream to files in ``sink`` with exactly-once commits recorded in ``checkpoint``."""
    check_separate_paths(source, sink, checkpoint)
    check_sink_matches_checkpoint(sink, checkpoint)
    writer = (df.writeStream.format(fmt).option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append").options(**(options or {})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded (available-now) run to finish, or process what is available and stop."""
    if query.isActive:
        query.processAllAvailable()
        query.stop()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query
