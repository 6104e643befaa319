"""Keyed event table: the four-row case, refusals, retries and a property test against a dict model."""

import os
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlake.plans import keyed_jobs
from roadlake.plans.keyed_jobs import correct_route, new_event_table, prepare_delivery
from roadlake.sources import keyed

SCHEMA = ("eventId bigint, driverId bigint, driverName string, eventTime timestamp, eventType string, "
          "latitudeColumn double, longitudeColumn double, routeId bigint, routeName string, truckId bigint")


def rows(spark, data):
    return spark.createDataFrame(
        [(e, d, n, None, "Overspeed", 30.0 + e, -120.0 - e, 7, r, 900) for e, d, n, r in data], SCHEMA)


@pytest.fixture()
def table(spark, tmp):
    return new_event_table(spark, tmp, buckets=4)


def current(spark, table):
    return {r.rowkeyid: r for r in keyed.scan(spark, table).collect()}


def test_four_row_job(spark, table):
    base = rows(spark, [(1, 11, "Ana", "Fresno to Reno"), (2, 12, "Bo", "Reno to LOS ANGELES"),
                        (3, 13, "Cy", "Santa Clara to San Diego")])
    extra = rows(spark, [(1, 78, "Di", "Santa Clara to San Diego")])
    assert keyed.create_keyed_table(spark, table)
    assert not keyed.create_keyed_table(spark, table)
    keyed.upsert(spark, table, prepare_delivery(base), 0)
    keyed.upsert(spark, table, prepare_delivery(extra), 1)
    keyed.upsert(spark, table, prepare_delivery(extra), 1)
    assert len(current(spark, table)) == 4
    assert correct_route(spark, table, "78|1") == 1
    assert correct_route(spark, table, "78|1") == 0
    now = current(spark, table)
    assert now["78|1"].routeName == "Los Angeles to Santa Clara"
    assert now["13|3"].routeName == "Santa Clara to San Diego"
    assert now["78|1"].latitudeColumn != now["78|1"].longitudeColumn
    hits = sorted(r.driverName for r in now.values() if "los angeles" in (r.routeName or "").lower())
    assert hits == ["Bo", "Di"]


def test_refusals(spark, table):
    keyed.create_keyed_table(spark, table)
    with pytest.raises(ValueError):
        keyed.upsert(spark, table, rows(spark, [(1, 1, "a", "r")]), 0)
    clash = prepare_delivery(rows(spark, [(1, 1, "a", "r"), (1, 1, "b", "r")]))
    with pytest.raises(Exception, match="differing rows"):
        keyed.upsert(spark, table, clash, 0)
    nullkey = prepare_delivery(rows(spark, [(1, None, "a", "r")]))
    with pytest.raises(Exception, match="null rowkeyid"):
        keyed.upsert(spark, table, nullkey, 0)
    assert keyed.scan(spark, table).count() == 0


def test_mapping_rejects_shared_cell():
    cols = (keyed.MappedColumn("a", "cf", "x", "double"), keyed.MappedColumn("b", "cf", "x", "double"))
    with pytest.raises(ValueError):
        keyed.KeyedTable("db.t", cols)


def test_mapping_from_json():
    text = ('{"table":{"namespace":"default","name":"t"},"rowkey":"key","columns":{'
            '"rowkeyid":{"cf":"rowkey","col":"key","type":"string"},'
            '"eventId":{"cf":"cf","col":"eventId","type":"int"}}}')
    t = keyed.KeyedTable.from_json(text)
    assert t.name == "default.t" and t.key == "rowkeyid" and t.columns[0].stored == "cf:eventId"


def test_lookup_prunes_buckets_and_pushes_key(spark, table):
    keyed.create_keyed_table(spark, table)
    keyed.upsert(spark, table, prepare_delivery(rows(spark, [(1, 78, "Di", "x")])), 0)
    plan = keyed.lookup(spark, table, "78|1")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(rowkeyid,78|1)" in plan
    assert "SelectedBucketsCount: 1 out of 4" in plan
    assert "Exchange" not in plan


cell = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
delivery = st.dictionaries(st.integers(0, 5), st.tuples(cell, cell), max_size=6)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(delivery, min_size=1, max_size=4))
def test_upserts_match_dict_model(spark, tmp, deliveries):
    table = new_event_table(spark, f"{tmp}/{uuid.uuid4().hex}", buckets=2)
    keyed.create_keyed_table(spark, table)
    model: dict = {}
    for b, dl in enumerate(deliveries):
        data = [(k, 1, name, route) for k, (name, route) in dl.items()]
        keyed.upsert(spark, table, prepare_delivery(rows(spark, data)) if data else
                     prepare_delivery(rows(spark, [])), b)
        for k, (name, route) in dl.items():
            old = model.get(f"1|{k}", (None, None))
            model[f"1|{k}"] = (name if name is not None else old[0], route if route is not None else old[1])
    got = {r.rowkeyid: (r.driverName, r.routeName) for r in keyed.scan(spark, table).collect()}
    assert got == model


def test_as_of_and_changed_cells(spark, table):
    keyed.create_keyed_table(spark, table)
    keyed.upsert(spark, table, prepare_delivery(rows(spark, [(1, 1, "a", "r1")])), 0)
    keyed.upsert(spark, table, prepare_delivery(rows(spark, [(1, 1, None, "r2"), (2, 1, "b", None)])), 1)
    keyed.upsert(spark, table, prepare_delivery(rows(spark, [(1, 1, None, "r2")])), 2)
    assert keyed.scan(spark, table, as_of=0).first().routeName == "r1"
    changes = {(r.rowkeyid, r.batch, r.column_name): (r.old_value, r.new_value)
               for r in keyed.changed_cells(spark, table).collect()}
    assert changes[("1|1", 1, "routeName")] == ("r1", "r2")
    assert ("1|1", 2, "routeName") not in changes
    assert changes[("1|2", 1, "driverName")] == (None, "b")
    assert ("1|1", 1, "driverName") not in changes


def test_compact_keeps_rows_and_drops_old_deliveries(spark, table):
    keyed.create_keyed_table(spark, table)
    keyed.upsert(spark, table, prepare_delivery(rows(spark, [(1, 1, "a", "r1"), (2, 1, "b", "r9")])), 0)
    keyed.upsert(spark, table, prepare_delivery(rows(spark, [(1, 1, None, "r2")])), 1)
    before = sorted(map(tuple, keyed.scan(spark, table).collect()))
    assert keyed.compact(spark, table) == 1
    assert keyed.deliveries(spark, table) == [1]
    assert sorted(map(tuple, keyed.scan(spark, table).collect())) == before
    keyed.compact(spark, table)
    assert sorted(map(tuple, keyed.scan(spark, table).collect())) == before


def test_bulk_deliveries_equal_one_by_one(spark, tmp):
    data = rows(spark, [(1, 1, "a", "r1"), (2, 1, "b", None), (1, 1, "a", "r1")])
    later = rows(spark, [(1, 1, None, "r2"), (3, 1, "c", "r3")])
    one = new_event_table(spark, f"{tmp}/one", buckets=2)
    keyed.create_keyed_table(spark, one)
    keyed.upsert(spark, one, prepare_delivery(data), 0)
    keyed.upsert(spark, one, prepare_delivery(later), 1)
    bulk = new_event_table(spark, f"{tmp}/bulk", buckets=2)
    keyed.create_keyed_table(spark, bulk)
    both = prepare_delivery(data).withColumn("batch", F.lit(0)).unionByName(
        prepare_delivery(later).withColumn("batch", F.lit(1)))
    keyed.upsert_many(spark, bulk, both)
    keyed.upsert_many(spark, bulk, both)
    assert keyed.deliveries(spark, bulk) == [0, 1]
    assert sorted(map(tuple, keyed.scan(spark, bulk).collect())) == sorted(map(tuple, keyed.scan(spark, one).collect()))


def test_retries_after_compaction_change_nothing(spark, table, tmp):
    keyed.create_keyed_table(spark, table)
    data = [rows(spark, [(1, 1, "a", "r1"), (2, 1, "b", "r9")]), rows(spark, [(1, 1, None, "r2"), (3, 1, "c", None)])]
    for batch, part in enumerate(data):
        keyed.upsert(spark, table, prepare_delivery(part), batch)
    before = sorted(map(tuple, keyed.scan(spark, table).collect()))
    keyed.compact(spark, table)
    for batch, part in enumerate(data):
        keyed.upsert(spark, table, prepare_delivery(part), batch)
        keyed.upsert_many(spark, table, prepare_delivery(part).withColumn("batch", F.lit(batch)))
        assert sorted(map(tuple, keyed.scan(spark, table).collect())) == before
    left = [f for top, _, names in os.walk(tmp) for f in names if f.endswith(".parquet") and "batch=0" in top]
    assert left == []


def test_correction_outlives_retries_and_later_deliveries(spark, table):
    keyed.create_keyed_table(spark, table)
    first = prepare_delivery(rows(spark, [(1, 78, "a", "old"), (2, 78, "b", "x")]))
    keyed.upsert(spark, table, first, 0)
    assert keyed.update_key(spark, table, "78|1", "routeName", lambda c: F.lit("new")) == 1
    keyed.upsert(spark, table, first, 0)
    keyed.upsert(spark, table, prepare_delivery(rows(spark, [(3, 78, "c", "y")])), 1)
    assert keyed.lookup(spark, table, "78|1").first().routeName == "new"
    keyed.compact(spark, table)
    assert keyed.lookup(spark, table, "78|1").first().routeName == "new"
    keyed.upsert(spark, table, prepare_delivery(rows(spark, [(1, 78, None, "newest")])), 2)
    assert keyed.lookup(spark, table, "78|1").first().routeName == "newest"


def test_bulk_write_keeps_other_deliveries(spark, table):
    keyed.create_keyed_table(spark, table)
    keyed.upsert(spark, table, prepare_delivery(rows(spark, [(1, 1, "a", "r1")])), 0)
    keyed.upsert_many(spark, table, prepare_delivery(rows(spark, [(2, 1, "b", "r2")])).withColumn("batch", F.lit(1)))
    assert {r.rowkeyid for r in keyed.scan(spark, table).collect()} == {"1|1", "1|2"}


def test_jobs_use_an_existing_table(spark, table, small, caplog):
    def report(**where):
        return sorted(map(tuple, keyed_jobs.keyed_events_job(spark, small, **where).collect()), key=str)

    first = report(table=table)
    assert first and "already exists" not in caplog.text
    again = keyed_jobs.open_event_table(spark, table.name)
    assert again.buckets == table.buckets
    assert report(table=again) == first
    assert "already exists" in caplog.text
    # The folder does not exist: a lookup on a loaded table reads nothing but the table.
    assert keyed_jobs.keyed_lookup(spark, "/no/such/folder", table=again).count() == 1
    assert keyed_jobs.keyed_scan(spark, "/no/such/folder", table=again).count() == len(current(spark, table))


def test_deliveries_from_csv_files(spark, table, tmp_path):
    header = "eventId,driverId,driverName,eventTime,eventType,latitudeColumn,longitudeColumn,routeId,routeName,truckId\n"
    good, bad_number, bad_time = (tmp_path / name for name in ("good.csv", "number.csv", "time.csv"))
    # Made-up events; two of the files are spoilt on purpose.
    good.write_text(header + '1,78,"Di, jr",2026-11-01 09:30:00,Overspeed,1.5,-2.5,7,A to B,900\n2,78,,,,,,,,\n')
    bad_number.write_text(header + "x,78,Di,2026-11-01 09:30:00,Overspeed,1.5,-2.5,7,A to B,900\n")
    bad_time.write_text(header + "3,78,Di,yesterday,Overspeed,1.5,-2.5,7,A to B,900\n")
    keyed.create_keyed_table(spark, table)
    keyed.upsert(spark, table, prepare_delivery(keyed_jobs.read_event_files(spark, str(good))), 0)
    for path in (bad_number, bad_time):
        with pytest.raises(Exception):
            keyed.upsert(spark, table, prepare_delivery(keyed_jobs.read_event_files(spark, str(path))), 1)
    stored = current(spark, table)
    assert stored["78|1"].driverName == "Di, jr" and stored["78|1"].eventTime == "2026-11-01 09:30:00"
    assert stored["78|2"].eventTime is None and len(stored) == 2


def test_large_deliveries_are_spread_over_more_tasks(spark, tmp, monkeypatch):
    monkeypatch.setattr(keyed_jobs, "ROWS_PER_BUCKET", 100)
    events = rows(spark, [(e, 11, "Ana", "Fresno to Reno") for e in range(900)]).coalesce(1)
    events.write.parquet(f"{tmp}/driving_events.parquet")
    events.limit(1).withColumn("batch", F.lit(1)).write.parquet(f"{tmp}/event_updates.parquet")
    table = keyed_jobs.new_table_for(spark, tmp, f"{tmp}/wh")
    assert table.buckets == 10 and new_event_table(spark, f"{tmp}/small", rows=150).buckets == 4
    keyed.create_keyed_table(spark, table)
    context, coalesce = spark.sparkContext, "spark.sql.adaptive.coalescePartitions.enabled"
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(coalesce, "false")
    context.setJobGroup(tmp, "one delivery")
    try:
        keyed.upsert(spark, table, prepare_delivery(spark.read.parquet(f"{tmp}/driving_events.parquet")), 0)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(coalesce, "true")
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(tmp) for s in tracker.getJobInfo(job).stageIds]
    assert {s.numTasks for s in stages} == {1, table.buckets}
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
    assert len(current(spark, table)) == 900
