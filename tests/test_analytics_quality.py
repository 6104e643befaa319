"""Analytics and quality checks against their SQL statements, plus hand-built edge cases."""

import os

import pytest
from pyspark.sql import functions as F

from frames import duck_connection, duck_rows, spark_rows
from roadlake.operators import analytics, approx, graph, quality, weeks
from roadlake.operators.ordered import previous_in_key
from roadlake.plans import table_jobs

SQL_CASES = {
    "driver_weekly_totals": analytics.DRIVER_WEEKLY_TOTALS_SQL,
    "driver_event_counts": analytics.DRIVER_EVENT_COUNTS_SQL,
    "events_per_1000_miles": analytics.EVENTS_PER_1000_MILES_SQL,
    "route_endpoints": analytics.ROUTE_ENDPOINTS_SQL,
    "city_event_report": analytics.CITY_EVENT_REPORT_SQL,
    "route_event_counts": analytics.ROUTE_EVENT_COUNTS_SQL,
    "route_name_variants": analytics.ROUTE_NAME_VARIANTS_SQL,
    "driver_event_type_mix": analytics.DRIVER_EVENT_TYPE_MIX_SQL,
    "latest_event_per_driver": analytics.LATEST_EVENT_PER_DRIVER_SQL,
    "top_drivers_by_miles": analytics.TOP_DRIVERS_BY_MILES_SQL,
    "drivers_without_timesheet": analytics.DRIVERS_WITHOUT_TIMESHEET_SQL,
    "driver_event_gaps": analytics.DRIVER_EVENT_GAPS_SQL,
    "timesheet_quarantine": quality.TIMESHEET_QUARANTINE_SQL,
    "event_quarantine": quality.EVENT_QUARANTINE_SQL,
    "duplicate_event_rows": quality.DUPLICATE_EVENT_ROWS_SQL,
    "driver_dedup": quality.DRIVER_DEDUP_SQL,
    "orphan_timesheet_rows": quality.ORPHAN_TIMESHEET_ROWS_SQL,
    "approx_weekly_miles_quantiles": approx.APPROX_WEEKLY_MILES_QUANTILES_SQL,
    "city_reachability": graph.CITY_REACHABILITY_SQL,
    "weekly_fleet_report": weeks.WEEKLY_FLEET_REPORT_SQL,
    "unlogged_driving_weeks": weeks.UNLOGGED_DRIVING_WEEKS_SQL,
    "truck_sharing_groups": graph.TRUCK_SHARING_GROUPS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = spark_rows(getattr(table_jobs, name)(spark, path))
    want = duck_rows(duck_connection(path), SQL_CASES[name])
    assert got == want


def test_previous_in_key_equals_lag_across_buckets(spark):
    # One hot key spread over many buckets, one key with a single row, equal times.
    rows = [(1, t, t) for t in range(0, 100, 3)] + [(2, 5, 50)] + [(1, 40, 200), (1, 40, 201)]
    df = spark.createDataFrame(rows, "k int, t int, id int")
    got = previous_in_key(df, "k", ["t", "id"], F.floor(F.col("t") / 10), ["t", "id"])
    result = {(r.k, r.id): (r.prev_t, r.prev_id) for r in got.collect()}
    for k in (1, 2):
        ordered = sorted((t, i) for kk, t, i in rows if kk == k)
        prev = (None, None)
        for t, i in ordered:
            assert result[(k, i)] == prev
            prev = (t, i)


def test_timesheet_quarantine_first_rule(spark):
    d = spark.createDataFrame([(1, "Ana")], "driverId bigint, name string")
    t = spark.createDataFrame([(None, 1, 1, 1), (9, 0, -1, -1), (1, 53, 10, 10), (1, 5, 169, 1), (1, 5, 10, None),
                               (1, 5, 10, 0)], "driverId bigint, week int, hours_logged int, miles_logged int")
    got = sorted((r.week, r.reason or "") for r in quality.timesheet_quarantine(t, d).collect())
    assert got == [(0, "unknown_driver"), (1, "null_driver"), (5, ""), (5, "bad_hours"), (5, "bad_miles"),
                   (53, "bad_week")]


def test_sampling_is_reproducible_and_close(spark, small):
    events = spark.read.parquet(os.path.join(small, "driving_events.parquet"))
    a = approx.sampled_events_per_type(events, 0.2, seed=3)
    b = approx.sampled_events_per_type(events, 0.2, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = {r.eventType: r["count"] for r in events.groupBy("eventType").count().collect()}
    kept = {r.eventType: r["count"] for r in a.groupBy("eventType").count().collect()}
    for t, n in counts.items():
        k = kept.get(t, 0)
        assert abs(k - 0.2 * n) <= 4 * (n * 0.2 * 0.8) ** 0.5 + 1


def test_approx_distinct_within_five_percent(spark, data_root):
    events = spark.read.parquet(os.path.join(data_root, "sf0.01", "driving_events.parquet"))
    est = {r.routeId: r.drivers_estimate for r in approx.approx_distinct_drivers_per_route(events).collect()}
    exact = {r.routeId: r.n for r in events.where("routeId is not null").groupBy("routeId")
             .agg(F.count_distinct("driverId").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_truck_groups_small_graph(spark):
    rows = [(1, 100), (2, 100), (2, 200), (3, 200), (4, 300), (5, 400), (6, 400), (1, 100)]
    e = spark.createDataFrame(rows, "driverId bigint, truckId bigint")
    got = dict(tuple(r) for r in graph.truck_sharing_groups(spark, e).collect())
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}


def test_reachability_cycle_and_self_leg(spark):
    legs = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "d")], "origin string, dest string")
    got = {(r.from_city, r.to_city): r.hops for r in graph.city_reachability(spark, legs).collect()}
    assert got[("a", "c")] == 2 and got[("a", "a")] == 3 and got[("d", "d")] == 1
    assert ("d", "a") not in got


def test_split_quarantine_one_pass(spark, tmp, small):
    tagged = table_jobs.timesheet_quarantine(spark, small)
    clean, bad = quality.split_quarantine(tagged, f"{tmp}/ts")
    n_ok = tagged.where("reason is null").count()
    assert quality.read_clean(spark, clean).count() == n_ok
    assert "reason" not in quality.read_clean(spark, clean).columns
    quarantined = spark.read.parquet(bad)
    assert quarantined.count() == tagged.count() - n_ok
    assert quarantined.where("reason is null").count() == 0
    feed = table_jobs.feed_parse_typed(spark, small)
    clean, bad = quality.split_quarantine(feed, f"{tmp}/feed", reason="status", ok_value="ok")
    assert spark.read.parquet(bad).where("status = 'ok'").count() == 0


def test_truck_groups_long_chain(spark):
    # Drivers 1..64 in a chain: driver i and i+1 share truck 1000+i.
    rows = [(i, 1000 + i) for i in range(1, 64)] + [(i + 1, 1000 + i) for i in range(1, 64)] + [(99, 5)]
    e = spark.createDataFrame(rows, "driverId bigint, truckId bigint")
    got = dict(tuple(r) for r in graph.truck_sharing_groups(spark, e).collect())
    assert got == {**{i: 1 for i in range(1, 65)}, 99: 99}
