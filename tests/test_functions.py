"""Scalar column functions, including their null cases."""

import pytest
from pyspark.sql import functions as F

from roadlake.functions import columns as C
from roadlake.functions.names import dataset_name_py, table_name_py
from roadlake.functions.parsing import parse_utc_time, split_csv_line
from roadlake.functions.routes import route_destination, route_origin


def test_composite_key_null_part_gives_null(spark):
    df = spark.createDataFrame([(78, 1), (None, 2), (-3, None)], "d bigint, e bigint")
    got = [r.k for r in df.select(C.composite_key("d", "e").alias("k")).collect()]
    assert got == ["78|1", None, None]


def test_utc_text_trims_fraction(spark):
    df = spark.sql("select timestamp'2026-03-01 08:00:05.25' t union all select timestamp'2026-03-01 08:00:05' "
                   "union all select cast(null as timestamp)")
    got = [r.t for r in df.select(C.utc_text("t").alias("t")).collect()]
    assert got == ["2026-03-01 08:00:05.25", "2026-03-01 08:00:05", None]


def test_utc_text_ignores_session_zone(spark):
    df = spark.sql("select timestamp'2026-03-01 08:00:05' t")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = spark.sql("select timestamp_micros(unix_micros(timestamp'2026-03-01 08:00:05+00:00')) t")
        got = shifted.select(C.utc_text("t").alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2026-03-01 08:00:05"
    assert df.select(C.utc_text("t").alias("t")).first().t == "2026-03-01 08:00:05"


def test_replace_value_keeps_or_nulls_others(spark):
    df = spark.createDataFrame([("SANTA CLARA TO SAN DIEGO",), ("Santa Clara  to San Diego",), (None,), ("Reno",)],
                               "r string")
    keep = [r.x for r in df.select(C.replace_value("r", "Santa Clara to San Diego", "LA").alias("x")).collect()]
    drop = [r.x for r in df.select(C.replace_value("r", "Santa Clara to San Diego", "LA", False).alias("x")).collect()]
    assert keep == ["LA", "Santa Clara  to San Diego", None, "Reno"]
    assert drop == ["LA", None, None, None]


def test_json_payload_omits_null_members(spark):
    df = spark.createDataFrame([(1, 78), (None, 5), (None, None)], "eventId bigint, driverId bigint")
    got = [r.v for r in df.select(C.json_payload(["eventId", "driverId"]).alias("v")).collect()]
    assert got == ['{"eventId":"1","driverId":"78"}', '{"driverId":"5"}', "{}"]


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`hours-logged` int, `Miles-Logged` int")
    assert C.normalize_column_names(df).columns == ["hours_logged", "Miles_Logged"]
    with pytest.raises(ValueError):
        C.normalize_column_names(spark.createDataFrame([(1, 2)], "`a-b` int, a_b int"))


def test_dataset_and_table_names():
    assert dataset_name_py("a.csv") == "a"
    assert dataset_name_py("x.y.csv") == "x.y"
    assert dataset_name_py("noext") == "noext"
    assert dataset_name_py('we<i>rd:na"me.csv') == "weirdname"
    assert table_name_py("x.y") == "x_y"
    assert table_name_py("dangerous-driver") == "dangerous_driver"


def test_route_endpoints_normalise(spark):
    df = spark.createDataFrame([("  Reno   TO  los  Angeles ",), ("East Los Angeles to Reno",), ("Nowhere",)], "r string")
    got = [tuple(r) for r in df.select(route_origin("r"), route_destination("r")).collect()]
    assert got == [("reno", "los angeles"), ("east los angeles", "reno"), (None, None)]


def test_split_csv_line_quotes(spark):
    # Made-up feed lines for the test.
    df = spark.createDataFrame([('a,"b,c","d""e",',), ("x",)], "line string")
    got = [r.f for r in df.select(split_csv_line(F.col("line")).alias("f")).collect()]
    assert got == [["a", "b,c", 'd"e', None], ["x"]]


def test_parse_utc_time_forms(spark):
    df = spark.createDataFrame([("2026-02-01 07:29:28",), ("2026-02-01T07:29:28Z",), ("2026-13-01 00:00:00",),
                                ("N/A",)], "t string")
    got = [r.p for r in df.select(parse_utc_time(F.col("t")).alias("p")).collect()]
    assert got[0] == got[1] and got[0] is not None and got[2] is None and got[3] is None
