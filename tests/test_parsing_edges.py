"""Long fields, strict payloads, times in a repeated hour and other edges, on made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadlake.functions.columns import utc_text
from roadlake.functions.parsing import is_json_object
from roadlake.operators import approx


def test_payload_must_be_one_object(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,2]}} ', "{}"]
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", '{"a":1}] x', '{"a":1}} x', "[1]", "1", "", '{"a":', None]
    rows = spark.createDataFrame([(text,) for text in [*good, *bad]], "t string").select("t", is_json_object(F.col("t")).alias("ok")).collect()
    assert [r.t for r in rows if r.ok] == good


def test_utc_text_in_a_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.range(1).select(F.explode(F.array(*[F.timestamp_seconds(F.lit(
        int(dt.datetime(2026, 11, 1, hour, 30, tzinfo=dt.timezone.utc).timestamp()))) for hour in (8, 9)])).alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [r[0] for r in times.select(utc_text("t")).collect()] == ["2026-11-01 08:30:00", "2026-11-01 09:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_sample_does_not_depend_on_partitions(spark):
    events = spark.range(20_000).select("id", (F.col("id") % 5).alias("eventType"))
    one, many = (sorted(r.id for r in approx.sampled_events_per_type(events.repartition(n), 0.05, 3).collect()) for n in (1, 7))
    assert one == many and 850 < len(one) < 1150


def test_equal_rows_are_sampled_apart(spark, tmp):
    spark.range(20_000).selectExpr("id % 5 AS kind").write.parquet(f"{tmp}/rows")
    rows = spark.read.parquet(f"{tmp}/rows")
    one, two = (approx.sampled_events_per_type(rows, 0.05, 3, ("_metadata.file_name", "_metadata.row_index")) for _ in range(2))
    kept = sorted(one.groupBy("kind").count().collect())
    assert one.columns == ["kind"] and all(140 < r["count"] < 260 for r in kept) and kept == sorted(two.groupBy("kind").count().collect())


@pytest.mark.parametrize("text, whole", [
    ('{"a":1,"a":2}', True), (' {"a":{"b":[1,{}]}} ', True), ("{}", True), ('{"a":1}]', False), ('{"a":1}}', False), ('{"a":1},{"b":2}', False),
    ('{"a":1},"b":2', False), ('{"a":1}],[1', False), ('{"a":1} x', False), ("[1]", False), ('{"a":1', False), ('{"a":"\\q"}', False), ('{"a":[1}', False), ("", False),
    ('{"it\'s":"a \\"b\\" \\\\"}', True), ('{"a":"b\tc"}', False), ('{"a":\'b\'}', False)])
def test_one_whole_json_object(spark, text, whole):
    assert spark.createDataFrame([(text,)], "t string").select(is_json_object(F.col("t"))).first()[0] == whole
