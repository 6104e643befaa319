"""Landing folders, warehouse tables and streams on small made-up files."""

import os
import time

import pytest

from roadlake.plans import warehouse_jobs
from roadlake.sources import warehouse
from roadlake.sources.topic import Topic
from roadlake.streaming import relay
from roadlake.streaming.files import event_csv_stream, run_until_caught_up, start_file_sink

HEADER = "eventId,driverId,driverName,eventTime,eventType,latitudeColumn,longitudeColumn,routeId,routeName,truckId"


def write(path, text, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def test_warehouse_ingest_appends_on_rerun(spark, tmp):
    write(f"{tmp}/land/drivers.csv", "driverId,name,location,certified,wage-plan\n1,Ana,Reno,Y,hours\n"
          "2,Bo,Fresno,N,miles\n3,Cy,,Y,miles\n")
    write(f"{tmp}/land/timesheet.csv", "driverId,week,hours-logged,miles-logged\n1,1,40,100\n1,1,40,100\n"
          "1,2,30,50\n2,1,,10\n9,1,5,5\n,1,1,1\n")
    db = "wh_rerun_test"
    for expected in ({1: (110, 250), 2: (None, 10)}, {1: (440, 1000), 2: (None, 40)}):
        warehouse_jobs.ingest_landing_folder(spark, f"{tmp}/land", f"{tmp}/raw", db, f"{tmp}/wh")
        got = {r.driverId: (r.hours_logged, r.miles_logged)
               for r in warehouse_jobs.warehouse_driver_report(spark, db).collect()}
        assert got == expected
    assert "wage_plan" in spark.table(f"{db}.drivers").columns
    warehouse_jobs.ingest_landing_folder(spark, f"{tmp}/land", f"{tmp}/raw", db, f"{tmp}/wh", mode="overwrite")
    got = {r.driverId: r.hours_logged for r in warehouse_jobs.warehouse_driver_report(spark, db).collect()}
    assert got == {1: 110, 2: None}


def test_append_refuses_other_column_count(spark, tmp):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    warehouse.ensure_database(spark, "wh_cols_test", f"{tmp}/db")
    warehouse.create_table_if_absent(spark, "wh_cols_test", "t", df)
    with pytest.raises(Exception):
        warehouse.append_to_table(spark.createDataFrame([(1,)], "id int"), "wh_cols_test", "t")


def test_drop_malformed_survives_projection(spark, tmp):
    # Made-up arriving files for the test.
    write(f"{tmp}/watch/f1.csv", "a,b,c\n1,2,3\n4,5\n6,7,8,9\nx,y,z\n")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])
    for cols in (["a", "b", "c"], ["a", "b"]):
        rows = (spark.readStream.schema(schema).options(header=True, mode="DROPMALFORMED", columnPruning="false")
                .csv(f"{tmp}/watch").select(*cols))
        q = rows.writeStream.format("memory").queryName(f"mal_{len(cols)}").trigger(availableNow=True).start()
        run_until_caught_up(q)
        assert sorted(r.a for r in spark.table(f"mal_{len(cols)}").collect()) == ["1", "x"]


def feed_file(lines):
    return HEADER + "\n" + "\n".join(lines) + "\n"


def test_restart_lands_every_line_once(spark, tmp):
    watch, sink, ckpt = f"{tmp}/watch", f"{tmp}/sink", f"{tmp}/ckpt"
    write(f"{watch}/a.csv", feed_file(["1,7,Ana,2026-01-05 10:00:00,Overspeed,1,2,3,A to B,9", "2,7,Ana"]))
    run_until_caught_up(start_file_sink(event_csv_stream(spark, watch, True), "parquet", sink, ckpt, source=watch))
    write(f"{watch}/b.csv", feed_file(['3,8,"Bo, Jr",2026-01-05 11:00:00,Overspeed,1,2,3,A to B,9']))
    run_until_caught_up(start_file_sink(event_csv_stream(spark, watch, True), "parquet", sink, ckpt, source=watch))
    got = sorted((r.eventId, r.driverName) for r in spark.read.parquet(sink).collect())
    assert got == [("1", "Ana"), ("3", "Bo, Jr")]
    with pytest.raises(ValueError):
        start_file_sink(event_csv_stream(spark, watch, True), "parquet", sink, f"{tmp}/new-ckpt", source=watch)
    with pytest.raises(ValueError):
        start_file_sink(event_csv_stream(spark, watch, True), "parquet", f"{watch}/out", ckpt, source=watch)


def test_relay_publishes_and_archives(spark, tmp):
    watch = f"{tmp}/watch"
    write(f"{watch}/a.csv", feed_file(["1,7,Ana,,,,,,,9", ",,x,,,,,,,9", "bad line"]))
    topic = Topic("fleet.test", path=f"{tmp}/topic")
    run_until_caught_up(relay.start_publisher(spark, watch, topic, f"{tmp}/ckpt-p"))
    run_until_caught_up(relay.start_archiver(spark, topic, f"{tmp}/archive", f"{tmp}/ckpt-a"))
    got = sorted(r.value for r in relay.read_archive(spark, f"{tmp}/archive").collect())
    assert got == ['{"eventId":"1","driverId":"7"}', "{}"]
    assert all(r.key is None for r in topic.read(spark).collect())


def test_external_table_drop_keeps_files(spark, tmp):
    df = spark.createDataFrame([(1, 2), (1, 2)], "driverId bigint, week int")
    warehouse.ensure_database(spark, "wh_ext_test", f"{tmp}/db")
    assert warehouse.create_table_if_absent(spark, "wh_ext_test", "t", df, location=f"{tmp}/ext/t")
    assert not warehouse.create_table_if_absent(spark, "wh_ext_test", "t", df, location=f"{tmp}/ext/t")
    warehouse.append_to_table(df, "wh_ext_test", "t")
    assert warehouse.scan_table(spark, "wh_ext_test", "t").count() == 2
    spark.sql("DROP TABLE wh_ext_test.t")
    assert spark.read.orc(f"{tmp}/ext/t").count() == 2


def test_archiver_refuses_watched_folder(spark, tmp):
    topic = Topic("fleet.test", path=f"{tmp}/topic")
    with pytest.raises(ValueError):
        relay.start_archiver(spark, topic, f"{tmp}/watch/archive", f"{tmp}/ckpt", watched_folder=f"{tmp}/watch")


def test_second_publisher_of_a_folder_topic_is_refused(spark, tmp):
    write(f"{tmp}/in/part.txt", "one\n")
    topic = Topic(name="t", path=f"{tmp}/topic")
    lines = spark.readStream.text(f"{tmp}/in")
    run_until_caught_up(topic.write_stream(lines, f"{tmp}/first"))
    run_until_caught_up(topic.write_stream(lines, f"{tmp}/first"))
    with pytest.raises(ValueError):
        topic.write_stream(lines, f"{tmp}/second")
    assert topic.read(spark).count() == 1
