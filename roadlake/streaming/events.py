"""Streams that act on arriving event lines: a keyed table kept current, and alerts on uncertified drivers.

Lines have an order of their own: when their file arrived, its name, and the
line number. Results follow that order, so they don't depend on how files are
grouped into micro-batches, and a micro-batch that is repeated after a failure
replaces its own output.
"""

from __future__ import annotations

import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlake.operators.feed import parse_feed_lines
from roadlake.plans.keyed_jobs import prepare_delivery
from roadlake.sources import keyed
from roadlake.streaming.files import check_separate_paths
from roadlake.streaming.stateful import feed_line_stream, number_lines

ALERT_SCHEMA = ("driverId bigint, eventId bigint, name string, eventTime timestamp, eventType string, routeName string, "
                "arrived_at timestamp, line_order string, batch_id int")
QUARANTINE_SCHEMA = "file_name string, line_no int, status string, raw string, batch_id int"


def line_order() -> Column:
    """Text that sorts event lines by arrival, file name and line number."""
    micros = F.lpad(F.unix_micros("arrived_at").cast("string"), 20, "0")
    return F.concat_ws("\t", micros, "file_name", F.lpad(F.col("line_no").cast("string"), 12, "0"))


def _replace_part(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={int(batch_id)}")


def _first_delivery(spark: SparkSession, table: keyed.KeyedTable, checkpoint: str) -> int:
    """The delivery number of the stream's first micro-batch, recorded with the table when the stream first starts.

    A new stream goes on after the deliveries that the table already has.
    """
    name = f"stream_{zlib.crc32(checkpoint.rstrip('/').encode())}_starts_at"
    known = keyed.table_properties(spark, table).get(name)
    if known is None:
        known = max(keyed.held_deliveries(spark, table) | set(keyed.deliveries(spark, table)), default=-1) + 1
        spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES ('{name}' = '{known}')")
    return int(known)


def start_keyed_upsert(spark: SparkSession, folder: str, table: keyed.KeyedTable, quarantine: str, checkpoint: str,
                       files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Upsert the lines of arriving event files into ``table``, which must have a ``version`` column.

    Each micro-batch is a delivery of its own. A cell takes the value of the last
    line that has one, also if that line came in an earlier micro-batch. Lines
    that can't be parsed go to ``quarantine`` with their status. Fold old
    micro-batches together with ``keyed.compact`` now and then; from then on
    their lines count as older than all that follow.
    """
    if not table.version:
        raise ValueError(f"{table.name} has no version column to order lines by")
    check_separate_paths(folder, quarantine, checkpoint, table.location)
    keyed.create_keyed_table(spark, table)
    first = _first_delivery(spark, table, checkpoint)

    def handle(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_feed_lines(number_lines(lines), keep=("arrived_at",)).persist()
        try:
            counted = parsed.where("status = 'ok'").withColumn(table.version, line_order())
            keyed.upsert(lines.sparkSession, table, prepare_delivery(counted, keep=(table.version,)), first + batch_id)
            _replace_part(parsed.where("status <> 'ok'").select("file_name", "line_no", "status", "raw"), quarantine, batch_id)
        finally:
            parsed.unpersist()

    return (feed_line_stream(spark, folder, files_per_trigger).writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def quarantined_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    """The lines that a stream could not parse."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).drop("batch_id")


def start_driver_alerts(spark: SparkSession, folder: str, drivers: DataFrame, alerts: str, checkpoint: str,
                        files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Write an alert for each event of a driver who is listed as not certified, when its first line arrives.

    An event is told once, however often it is delivered and however long after:
    the ids of all earlier alerts are the stream's memory, and only they are read
    back. Should a file come late, with a line older than the one told, the
    alert is corrected. ``drivers`` is read anew for each micro-batch.
    """
    check_separate_paths(folder, alerts, checkpoint)
    uncertified = drivers.where("certified = 'N'").groupBy("driverId").agg(F.min("name").alias("name"))

    def handle(lines: DataFrame, batch_id: int) -> None:
        events = parse_feed_lines(number_lines(lines), keep=("arrived_at",)).where("status = 'ok'")
        told = F.struct("eventTime", "eventType", "routeName", "arrived_at", line_order().alias("line_order"))
        first = events.groupBy("driverId", "eventId").agg(F.min_by(told, line_order()).alias("told")).join(uncertified, "driverId")
        new = first.select("driverId", "eventId", "name", "told.*")
        try:
            earlier = lines.sparkSession.read.schema(ALERT_SCHEMA).parquet(alerts).where(F.col("batch_id") < batch_id)
            known = earlier.select("driverId", "eventId", F.col("line_order").alias("told_order"))
            same = ["driverId", "eventId"]
            new = new.join(known, [*(new[c] == known[c] for c in same), known["told_order"] <= new["line_order"]], "left_anti")
        except AnalysisException:  # no alerts yet
            pass
        _replace_part(new, alerts, batch_id)

    return (feed_line_stream(spark, folder, files_per_trigger).writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def driver_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts so far, one for each event."""
    told = spark.read.schema(ALERT_SCHEMA).parquet(alerts)
    columns = ["name", "eventTime", "eventType", "routeName", "arrived_at"]
    return (told.groupBy("driverId", "eventId").agg(F.min_by(F.struct(*columns), "line_order").alias("alert"))
            .select("driverId", "eventId", "alert.*"))
