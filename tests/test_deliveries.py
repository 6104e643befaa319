"""Keyed table: record of deliveries, changes they made, history, CSV deliveries. Rows and files are made up."""

import pytest
from pyspark.sql import functions as F

from frames import diff_rows, duck_connection, duck_rows, spark_rows
from roadlake.plans import keyed_jobs
from roadlake.plans.keyed_jobs import new_event_table, prepare_delivery
from roadlake.sources import keyed
from test_keyed import rows


def test_resumed_deliveries_match_sql(spark, small, tmp):
    got = spark_rows(keyed_jobs.keyed_resume_deliveries(spark, small, warehouse_dir=tmp))
    want = duck_rows(duck_connection(small), keyed_jobs.KEYED_RESUME_DELIVERIES_SQL)
    assert got == want, diff_rows(got, want)


def test_a_further_run_skips_everything(spark, tmp):
    table = new_event_table(spark, tmp, buckets=2)
    keyed.create_keyed_table(spark, table)
    offered = {0: rows(spark, [(1, 1, "a", "r"), (2, 1, "b", None)]), 3: rows(spark, [(1, 1, None, "r"), (2, 1, "b", "new"), (3, 1, "c", "r")])}
    report = sorted(map(tuple, keyed_jobs.take_in(spark, table, offered).collect()))
    assert report == [(0, "applied", 2, 0, 0), (3, "applied", 1, 1, 1)]
    assert keyed.held_deliveries(spark, table) == {0, 3}
    broken = {b: df.withColumn("driverName", F.raise_error(F.lit("read again"))) for b, df in offered.items()}
    assert {r.status for r in keyed_jobs.take_in(spark, keyed_jobs.open_event_table(spark, table.name), broken).collect()} == {"skipped"}


@pytest.mark.parametrize("version", [None, "seen_at"])
def test_changes_of_several_deliveries_take_one_read(spark, tmp, version):
    table = new_event_table(spark, tmp, buckets=2, version=version)
    keyed.create_keyed_table(spark, table)
    keyed.upsert(spark, table, prepare_delivery(rows(spark, [(1, 1, "a", "r"), (2, 1, None, None)])), 0)
    keyed_jobs.correct_route(spark, table, "1|1", "r", "corrected")
    late = {2: [(1, 1, None, "corrected"), (2, 1, "b", None)], 3: [], 4: [(1, 1, "a", "r"), (2, 1, "b", None), (3, 1, None, None)] * 2}
    report = keyed_jobs.take_in(spark, table, {b: rows(spark, data) for b, data in {0: [], **late}.items()}).collect()
    assert sorted(map(tuple, report)) == [(0, "skipped", None, None, None), (2, "applied", 0, 1, 1), (3, "applied", 0, 0, 0), (4, "applied", 1, 1, 1)]
    plan = keyed.delivery_changes(spark, table, [2, 3, 4])._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_a_delivery_older_than_the_snapshot_stops_the_run_before_it_writes(spark, tmp):
    table = new_event_table(spark, tmp, buckets=2)
    keyed.create_keyed_table(spark, table)
    keyed.upsert(spark, table, prepare_delivery(rows(spark, [(1, 1, "a", "r")])), 2)
    keyed.compact(spark, table)
    with pytest.raises(ValueError):
        keyed_jobs.take_in(spark, table, {b: rows(spark, [(1, 1, "b", "r")]) for b in (1, 3)})
    assert keyed.deliveries(spark, table) == [2]


def test_periods_agree_with_the_table_at_every_delivery(spark, small, tmp):
    periods = keyed_jobs.keyed_validity_periods(spark, small, warehouse_dir=tmp)
    table = keyed_jobs._loaded_table(spark, small, warehouse_dir=f"{tmp}/again")
    arrivals = {r.batch: r.delivered_at for r in spark.read.parquet(f"{small}/event_deliveries.parquet").collect()}
    for batch in (0, 5, 12):
        then = keyed.scan(spark, table, as_of=batch)
        wanted = then.select("rowkeyid").withColumn("time", F.lit(arrivals[batch]))
        found = keyed.rows_at(periods, wanted).select(*then.columns)
        assert spark_rows(found) == spark_rows(then)
    assert periods.where("valid_to is null").count() == keyed.scan(spark, table).count()
    assert periods.groupBy("rowkeyid", "valid_from").count().where("count > 1").isEmpty()


def test_each_route_gets_one_spelling(spark, small, tmp):
    table = keyed_jobs._loaded_table(spark, small, warehouse_dir=tmp)
    before = {r.rowkeyid: r.asDict() for r in keyed.scan(spark, table).collect()}
    changed = keyed_jobs.keyed_route_cleanup(spark, small, table=table)
    got, want = spark_rows(changed), duck_rows(duck_connection(small), keyed_jobs.KEYED_ROUTE_CLEANUP_SQL)
    assert got == want and got, diff_rows(got, want)
    for key, _, name in got:
        before[key]["routeName"] = name
    assert {r.rowkeyid: r.asDict() for r in keyed.scan(spark, table).collect()} == before
    assert keyed_jobs.one_spelling_per_route(spark, table).isEmpty()


def test_ties_between_spellings_go_to_the_smallest(spark, tmp):
    table = new_event_table(spark, tmp, buckets=2)
    keyed.create_keyed_table(spark, table)
    names = ["a to b", "A to b", " a  to\tB", None, "", " ", "other"]
    keyed.upsert(spark, table, prepare_delivery(rows(spark, [(k, 1, "n", name) for k, name in enumerate(names)])), 0)
    changed = sorted(map(tuple, keyed_jobs.one_spelling_per_route(spark, table).collect()))
    assert changed == [("1|0", "a to b", " a  to\tB"), ("1|1", "A to b", " a  to\tB"), ("1|5", " ", "")]


def test_old_versions_are_refused_after_compaction(spark, tmp):
    table = new_event_table(spark, tmp, buckets=2)
    keyed.create_keyed_table(spark, table)
    for batch, route in enumerate("abc"):
        keyed.upsert(spark, table, prepare_delivery(rows(spark, [(1, 1, "n", route)])), batch)
    keyed.update_key(spark, table, "1|1", "routeName", lambda c: F.lit("d"))
    changes = [(r.batch, r.old_value, r.new_value) for r in keyed.changed_cells(spark, table).collect()]
    assert sorted(changes) == [(1, "a", "b"), (2, "b", "d")]  # a correction counts with its delivery
    keyed.compact(spark, table, through=1)
    assert keyed.scan(spark, table, as_of=1).first().routeName == "b"
    for refused in (lambda: keyed.scan(spark, table, as_of=0), lambda: keyed.changed_cells(spark, table),
                    lambda: keyed.validity_periods(spark, table, spark.createDataFrame([], "batch int, delivered_at timestamp"))):
        with pytest.raises(ValueError, match="no longer"):
            refused()
    assert [(r.batch, r.new_value) for r in keyed.changed_cells(spark, table, first_batch=2).collect()] == [(2, "d")]


def test_event_files_load_in_number_order(spark, tmp_path):
    header = "eventId,driverId,driverName,eventTime,eventType,latitudeColumn,longitudeColumn,routeId,routeName,truckId\n"
    for name, time, route in (("dangerous-driver", "2026-05-14 03:18:29.816", "2026-05-14"), ("extra-driver-10", "", "007"), ("extra-driver-9", "2026-05-14 03:18:30", '"  Old, name "')):
        (tmp_path / f"{name}.csv").write_text(header + f'1,78,"",{time},Overspeed,1.5,,7,{route},900\n')
    table = new_event_table(spark, f"{tmp_path}/wh", buckets=2)
    keyed_jobs.load_event_files(spark, str(tmp_path), table)
    row = keyed.scan(spark, table).first()
    assert (row.eventTime, row.routeName, row.driverName) == ("2026-05-14 03:18:30", "007", None)
    assert keyed.scan(spark, table, as_of=0).first().eventTime == "2026-05-14 03:18:29.816"
    assert keyed.scan(spark, table, as_of=9).first().routeName == "  Old, name "
    (tmp_path / "extra-driver-11.csv").write_text("eventId,driverName\n1,x\n")
    with pytest.raises(Exception):
        keyed_jobs.load_event_files(spark, str(tmp_path), table)
    assert spark_rows(keyed.scan(spark, table)) == [tuple(row)]


def test_the_table_at_a_time_holds_what_had_arrived(spark, small, tmp):
    arrivals = dict(sorted((r.batch, r.delivered_at) for r in spark.read.parquet(f"{small}/event_deliveries.parquet").collect()))
    table = keyed_jobs._loaded_table(spark, small, warehouse_dir=tmp)
    time = arrivals[7].strftime("%Y-%m-%d %H:%M:%S.%f+00:00")
    got = keyed_jobs.keyed_scan_at_time(spark, small, time=time, warehouse_dir=f"{tmp}/then")
    assert spark_rows(got) == spark_rows(keyed.scan(spark, table, as_of=7)) != spark_rows(keyed.scan(spark, table, as_of=6))
