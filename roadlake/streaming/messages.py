"""The topic's messages as a warehouse table of events, divided by the day they were first sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlake.operators.feed import parse_payloads
from roadlake.session import partition_overwrite
from roadlake.sources.topic import Topic
from roadlake.streaming.files import check_separate_paths

_COLUMNS = ["driverId", "eventId", "sent_at", "day"]


def merge_sent_events(spark: SparkSession, table: str, sent: DataFrame) -> None:
    """Take ``sent`` (driverId, eventId, sent_at) into ``table``, which keeps each event once, at its earliest time.

    Only days that get, lose or change a row are written. Repeating a merge,
    also one that broke off between two days, leads to the same table.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("sent_at") / F.lit(86_400_000_000)).cast("int"))
    new = sent.groupBy("driverId", "eventId").agg(F.min("sent_at").alias("sent_at")).withColumn("day", utc_day)
    stored = spark.table(table).select(_COLUMNS)
    # Events can come again at any distance, so their keys are looked up in all days.
    known = stored.join(new.select("driverId", "eventId"), ["driverId", "eventId"], "left_semi")
    both = new.withColumn("new", F.lit(True)).unionByName(known.withColumn("new", F.lit(False)))
    events = both.groupBy("driverId", "eventId").agg(
        F.min("sent_at").alias("sent_at"), F.min("day").alias("day"), F.collect_list(F.when(~F.col("new"), F.struct("day", "sent_at"))).alias("rows"))
    # An event has one stored row, or two if an earlier merge broke off.
    changed = events.where((F.size("rows") != 1) | (F.col("rows")[0]["sent_at"] != F.col("sent_at"))).persist()
    try:
        touched = changed.select(F.explode(F.array_union(F.array("day"), F.col("rows.day"))).alias("day")).distinct()
        days = [row.day for row in touched.collect()]
        if not days:
            return
        others = stored.where(F.col("day").isin(days)).join(changed.select("driverId", "eventId"), ["driverId", "eventId"], "left_anti")
        rows = others.unionByName(changed.select(_COLUMNS)).select(_COLUMNS).persist()
        left = {row.day for row in rows.select("day").distinct().collect()}
        with partition_overwrite(spark):
            rows.repartition("day").write.insertInto(table, overwrite=True)
        rows.unpersist()
        for day in set(days) - left:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (day = DATE '{day}')")
    finally:
        changed.unpersist()


def start_event_load(spark: SparkSession, topic: Topic, table: str, quarantine: str, checkpoint: str,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load the topic into ``table`` (day, driverId, eventId, sent_at), one row for each event.

    Records that can't be parsed go to ``quarantine`` with their status. The
    result doesn't depend on the order of records, on their grouping or on restarts.
    """
    check_separate_paths(topic.path, quarantine, checkpoint)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (driverId BIGINT, eventId BIGINT, sent_at TIMESTAMP, day DATE) USING PARQUET PARTITIONED BY (day)")

    def handle(records: DataFrame, batch_id: int) -> None:
        parsed = parse_payloads(records, keep=("timestamp",)).persist()
        try:
            bad = parsed.where("status <> 'ok'").select("partition", "offset", "status", "raw")
            bad.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch_id={int(batch_id)}")
            merge_sent_events(records.sparkSession, table, parsed.where("status = 'ok'").select("driverId", "eventId", F.col("timestamp").alias("sent_at")))
        finally:
            parsed.unpersist()

    return (topic.read_stream(spark, max_files_per_trigger=max_files_per_trigger).writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
