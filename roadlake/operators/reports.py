"""Driver and event reports: joins, per-driver totals, route search and previews.

The per-driver totals aggregate each side before joining. Summing the
timesheet per driver first (with map-side partial aggregation) and counting
each driver's list rows means the join only sees one row per driver on each
side, so hot drivers and repeated rows never blow up the join. Multiplying
the per-driver sums by the number of matching list rows gives exactly the
sums over the row-level join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.columns import contains_ignore_case, utc_text

EVENT_COLUMNS = (
    "eventId", "driverId", "driverName", "eventTime", "eventType",
    "latitudeColumn", "longitudeColumn", "routeId", "routeName", "truckId",
)


def join_driver_timesheet(drivers: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Every (driver row, timesheet row) pair with equal driverId; repeats multiply."""
    d = drivers.select("driverId", "name", "location", "certified", "wage_plan")
    t = timesheet.select("driverId", "week", "hours_logged", "miles_logged")
    return d.join(t, "driverId", "inner")


def project_qualified(drivers: DataFrame, timesheet: DataFrame) -> DataFrame:
    """The driver-timesheet join reduced to four columns picked through side aliases."""
    dr, ts = drivers.alias("dr"), timesheet.alias("ts")
    joined = dr.join(ts, F.col("dr.driverId") == F.col("ts.driverId"), "inner")
    return joined.select("dr.driverId", "dr.name", "ts.hours_logged", "ts.miles_logged")


def _driver_name_copies(drivers: DataFrame) -> DataFrame:
    return (drivers.where(F.col("driverId").isNotNull())
            .groupBy("driverId", "name").agg(F.count(F.lit(1)).alias("copies")))


def driver_totals(drivers: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Hours and miles per (driverId, name) over the inner driver-timesheet join."""
    per_driver = (timesheet.where(F.col("driverId").isNotNull())
                  .groupBy("driverId")
                  .agg(F.sum("hours_logged").alias("h"), F.sum("miles_logged").alias("m")))
    joined = _driver_name_copies(drivers).join(per_driver, "driverId", "inner")
    return joined.select(
        "driverId", "name",
        (F.col("h") * F.col("copies")).cast("bigint").alias("hours_logged"),
        (F.col("m") * F.col("copies")).cast("bigint").alias("miles_logged"),
    )


def driver_totals_by_measure(drivers: DataFrame, timesheet: DataFrame) -> DataFrame:
    """The report grouped by driver, name and both measures: each sum is value times repeats."""
    per_value = (timesheet.where(F.col("driverId").isNotNull())
                 .groupBy("driverId", "hours_logged", "miles_logged")
                 .agg(F.count(F.lit(1)).alias("n")))
    joined = _driver_name_copies(drivers).join(per_value, "driverId", "inner")
    times = F.col("n") * F.col("copies")
    return joined.select(
        "driverId", "name", "hours_logged", "miles_logged",
        (F.col("hours_logged") * times).cast("bigint").alias("sum_hours_logged"),
        (F.col("miles_logged") * times).cast("bigint").alias("sum_miles_logged"),
    )


def route_report(events: DataFrame, city: str = "Los Angeles") -> DataFrame:
    """Events whose route name contains ``city`` ignoring case (origin-or-destination search)."""
    return events.where(contains_ignore_case("routeName", city)).select(*EVENT_COLUMNS)


def project_event_report(events: DataFrame, city: str = "Los Angeles") -> DataFrame:
    """Driver name, event type and UTC event time of events whose route mentions ``city``."""
    hits = events.where(contains_ignore_case("routeName", city))
    return hits.select("driverName", "eventType", utc_text("eventTime").alias("eventTime"))


def preview(events: DataFrame, n: int = 20, order_by: str = "eventId") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a top-k that each task pre-selects."""
    return events.orderBy(order_by).limit(n).select(*EVENT_COLUMNS)


DRIVER_TOTALS_SQL = """
SELECT d.driverId, d.name, CAST(sum(t.hours_logged) AS BIGINT) AS hours_logged,
       CAST(sum(t.miles_logged) AS BIGINT) AS miles_logged
FROM drivers d JOIN timesheet t ON d.driverId = t.driverId
GROUP BY d.driverId, d.name
"""

DRIVER_TOTALS_BY_MEASURE_SQL = """
SELECT d.driverId, d.name, t.hours_logged, t.miles_logged,
       CAST(sum(t.hours_logged) AS BIGINT) AS sum_hours_logged,
       CAST(sum(t.miles_logged) AS BIGINT) AS sum_miles_logged
FROM drivers d JOIN timesheet t ON d.driverId = t.driverId
GROUP BY d.driverId, d.name, t.hours_logged, t.miles_logged
"""

JOIN_DRIVER_TIMESHEET_SQL = """
SELECT d.driverId, d.name, d.location, d.certified, d.wage_plan,
       t.week, t.hours_logged, t.miles_logged
FROM drivers d JOIN timesheet t ON d.driverId = t.driverId
"""

PROJECT_QUALIFIED_SQL = """
SELECT d.driverId, d.name, t.hours_logged, t.miles_logged
FROM drivers d JOIN timesheet t ON d.driverId = t.driverId
"""

ROUTE_REPORT_SQL = """
SELECT eventId, driverId, driverName, eventTime, eventType, latitudeColumn,
       longitudeColumn, routeId, routeName, truckId
FROM driving_events WHERE contains(lower(routeName), 'los angeles')
"""

PROJECT_EVENT_REPORT_SQL = """
SELECT driverName, eventType,
       regexp_replace(strftime(eventTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '\\.?0*$', '') AS eventTime
FROM driving_events WHERE contains(lower(routeName), 'los angeles')
"""

PREVIEW_SQL = """
SELECT eventId, driverId, driverName, eventTime, eventType, latitudeColumn,
       longitudeColumn, routeId, routeName, truckId
FROM driving_events ORDER BY eventId LIMIT 20
"""
