"""The event relay: arriving CSV rows are published as JSON messages, and the topic is archived.

The publisher watches a folder of event CSV files, keeps every well-formed
line (exactly ten fields), packs its eventId and driverId into
``{"eventId":"…","driverId":"…"}`` and publishes it without a key. The
archiver subscribes to the topic and writes each record's value, decoded as
text and not parsed, as one JSON line ``{"value": …}``. Both are separate
queries with their own checkpoints, so either can stop and resume without
losing or repeating a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlake.functions.columns import json_payload, payload_text
from roadlake.sources.topic import Topic
from roadlake.streaming.files import check_separate_paths, event_csv_stream, start_file_sink

PAYLOAD_FIELDS = ("eventId", "driverId")


def event_messages(rows: DataFrame, fields=PAYLOAD_FIELDS) -> DataFrame:
    """One JSON message per row, members in ``fields`` order, null members omitted."""
    return rows.select(json_payload(fields).alias("value"))


def start_publisher(spark: SparkSession, watch_folder: str, topic: Topic, checkpoint: str,
                    trigger: dict | None = None, fields=PAYLOAD_FIELDS,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish every well-formed line of the arriving CSV files as a message on ``topic``.

    ``max_files_per_trigger`` bounds a micro-batch when a large backlog of files
    is waiting, so the first batch after a long stop stays a normal size.
    """
    check_separate_paths(watch_folder, checkpoint, topic.path)
    rows = event_csv_stream(spark, watch_folder, drop_malformed=True, max_files_per_trigger=max_files_per_trigger)
    return topic.write_stream(event_messages(rows, fields), checkpoint, trigger)


def start_archiver(spark: SparkSession, topic: Topic, archive: str, checkpoint: str,
                   starting_offsets: str = "earliest", fail_on_data_loss: bool = True,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None,
                   watched_folder: str | None = None) -> StreamingQuery:
    """Archive every topic record's value, decoded as text, as JSON lines in ``archive``.

    Pass the publisher's ``watched_folder`` to refuse an archive (or checkpoint)
    inside it, where the archive would be read back as arriving files.
    """
    check_separate_paths(watched_folder, archive, checkpoint)
    records = topic.read_stream(spark, starting_offsets, fail_on_data_loss, max_files_per_trigger)
    values = records.select(payload_text("value").alias("value"))
    return start_file_sink(values, "json", archive, checkpoint, source=topic.path, trigger=trigger)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.schema("value string").json(archive)


def start_reconciliation(published: DataFrame, archived: DataFrame, report: str, checkpoint: str, within: str = "1 hour",
                         disorder: str = "12 hours", trigger: dict | None = None) -> StreamingQuery:
    """Report each published message that doesn't have exactly one archived copy ``within`` the given time.

    ``published`` (partition, offset, timestamp) and ``archived`` (partition,
    offset, archived_at) are streams. Rows may come out of time order by up to
    ``disorder``. A message is judged, and forgotten, when both streams have
    moved on by that much, so the state holds only the latest hours however long
    the relay runs. While a topic is silent, a message sent now and then as a
    sign of life, and archived like any other, lets the last ones be judged.
    """
    sent = (published.select("partition", "offset", F.col("timestamp").alias("time")).withWatermark("time", disorder)
            .withColumns({"is_copy": F.lit(False), "lasts": F.lit(f"{within} 1 microsecond")}))
    copies = (archived.where("partition is not null and offset is not null").select("partition", "offset", F.col("archived_at").alias("time"))
              .withWatermark("time", disorder).withColumns({"is_copy": F.lit(True), "lasts": F.lit("1 microsecond")}))
    # A message is open for its copies from when it was sent; a copy is a moment, so it joins just the messages open then.
    together = (sent.unionByName(copies).groupBy("partition", "offset", F.session_window("time", F.col("lasts")))
                .agg(F.collect_list(F.when(~F.col("is_copy"), F.col("time"))).alias("sent"), F.collect_list(F.when(F.col("is_copy"), F.col("time"))).alias("archived")))
    each = together.select("partition", "offset", "sent", "archived", F.explode(F.array_distinct("sent")).alias("published_at"))
    in_time = F.filter("archived", lambda t: (t >= F.col("published_at")) & (t <= F.col("published_at") + F.expr(f"INTERVAL {within}")))
    # A message published again at the same time counts its copies again.
    times = F.size(F.filter("sent", lambda t: t == F.col("published_at")))
    found = each.select("partition", "offset", "published_at", (F.size(in_time) * times).cast("bigint").alias("copies"))
    wrong = found.where("copies <> 1").select("partition", "offset", "published_at",
                                              F.when(F.col("copies") == 0, "missing").otherwise("repeated").alias("status"), "copies")
    return start_file_sink(wrong, "parquet", report, checkpoint, trigger=trigger)
