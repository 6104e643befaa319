"""Driver reports: the hand-built join and sum cases, and oracle SQL on the small tables."""

import os

import pytest

from frames import duck_connection, duck_rows, spark_rows
from roadlake.operators import reports
from roadlake.plans import table_jobs

DRIVERS = [(1, "Ana", "Reno", "Y", "hours"), (2, "Bo", "Fresno", "N", "miles"), (3, "Cy", None, "Y", "miles")]
TIMESHEET = [(1, 1, 40, 100), (1, 1, 40, 100), (1, 2, 30, 50), (2, 1, None, 10), (9, 1, 5, 5), (None, 1, 1, 1)]


@pytest.fixture()
def frames(spark):
    d = spark.createDataFrame(DRIVERS, "driverId bigint, name string, location string, certified string, wage_plan string")
    t = spark.createDataFrame(TIMESHEET, "driverId bigint, week int, hours_logged int, miles_logged int")
    return d, t


def test_driver_totals_sums_joined_rows(frames):
    d, t = frames
    got = sorted(tuple(r) for r in reports.driver_totals(d, t).collect())
    assert got == [(1, "Ana", 110, 250), (2, "Bo", None, 10)]


def test_driver_totals_counts_repeated_driver_rows_twice(spark, frames):
    d, t = frames
    doubled = d.unionByName(d.where("driverId = 1"))
    got = dict((r.driverId, (r.hours_logged, r.miles_logged)) for r in reports.driver_totals(doubled, t).collect())
    assert got[1] == (220, 500)


def test_totals_by_measure_multiply_repeats(frames):
    d, t = frames
    got = sorted(tuple(r) for r in reports.driver_totals_by_measure(d, t).collect())
    assert got == [(1, "Ana", 30, 50, 30, 50), (1, "Ana", 40, 100, 80, 200), (2, "Bo", None, 10, None, 10)]


def test_join_keeps_every_pair_and_drops_unmatched(frames):
    d, t = frames
    rows = reports.join_driver_timesheet(d, t).collect()
    assert len(rows) == 4
    assert {r.driverId for r in rows} == {1, 2}


def test_project_qualified_columns(frames):
    d, t = frames
    out = reports.project_qualified(d, t)
    assert out.columns == ["driverId", "name", "hours_logged", "miles_logged"]
    assert out.count() == 4


def test_route_report_substring_ignores_case_keeps_spaces(spark):
    rows = [(1, "East Los Angeles to Reno"), (2, "Reno to los angeles"), (3, "Los  Angeles to Fresno"), (4, None),
            (5, "Fresno to Reno")]
    e = spark.createDataFrame(rows, "eventId bigint, routeName string")
    for c in ("driverId", "truckId", "routeId"):
        e = e.withColumn(c, e.eventId)
    for c in ("driverName", "eventType"):
        e = e.withColumn(c, e.routeName)
    e = e.selectExpr("*", "timestamp'2026-01-05 00:00:00' as eventTime", "1.0d as latitudeColumn",
                     "2.0d as longitudeColumn")
    got = sorted(r.eventId for r in reports.route_report(e).collect())
    assert got == [1, 2]


def test_preview_is_first_twenty_by_event_id(spark, small):
    rows = reports.preview(spark.read.parquet(os.path.join(small, "driving_events.parquet"))).collect()
    ids = [r.eventId for r in rows]
    assert len(ids) == 20 and ids == sorted(ids)


SQL_CASES = {
    "driver_totals": reports.DRIVER_TOTALS_SQL,
    "driver_totals_by_measure": reports.DRIVER_TOTALS_BY_MEASURE_SQL,
    "join_driver_timesheet": reports.JOIN_DRIVER_TIMESHEET_SQL,
    "project_qualified": reports.PROJECT_QUALIFIED_SQL,
    "route_report": reports.ROUTE_REPORT_SQL,
    "project_event_report": reports.PROJECT_EVENT_REPORT_SQL,
    "preview": reports.PREVIEW_SQL,
    "composite_key": table_jobs.COMPOSITE_KEY_SQL,
    "timestamp_to_string": table_jobs.TIMESTAMP_TO_STRING_SQL,
    "replace_value": table_jobs.REPLACE_VALUE_SQL,
    "replace_value_or_null": table_jobs.REPLACE_VALUE_OR_NULL_SQL,
    "json_payload": table_jobs.JSON_PAYLOAD_SQL,
    "dataset_name": table_jobs.DATASET_NAME_SQL,
    "feed_redelivered_files": table_jobs.FEED_REDELIVERED_FILES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = spark_rows(getattr(table_jobs, name)(spark, path))
    want = duck_rows(duck_connection(path), SQL_CASES[name])
    assert got == want
