"""Data-quality checks: validation with a first-broken-rule reason, duplicates and orphans.

Each validator returns every input row with a ``reason`` column (null when the
row is valid), so one pass feeds both the clean table and the quarantine
(:func:`split_quarantine`). Membership tests against the driver list join
with the de-duplicated list of ids; adaptive execution broadcasts it when
small and splits skewed partitions of the big side otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, broken in rules:
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr


def _known_driver_ids(drivers: DataFrame) -> DataFrame:
    return (drivers.where(F.col("driverId").isNotNull()).select("driverId").distinct()
            .withColumn("_known", F.lit(True)))


def timesheet_quarantine(timesheet: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every timesheet row with the first rule it breaks, or null when valid."""
    t = timesheet.select("driverId", "week", "hours_logged", "miles_logged")
    tagged = t.join(_known_driver_ids(drivers), "driverId", "left")
    reason = _first_reason([
        ("null_driver", F.col("driverId").isNull()),
        ("unknown_driver", F.col("_known").isNull()),
        ("bad_week", F.col("week").isNull() | ~F.col("week").between(1, 52)),
        ("bad_hours", F.col("hours_logged").isNull() | ~F.col("hours_logged").between(0, 168)),
        ("bad_miles", F.col("miles_logged").isNull() | (F.col("miles_logged") < 0)),
    ])
    return tagged.select("driverId", "week", "hours_logged", "miles_logged", reason.alias("reason"))


def tag_events(events: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every event row, all columns, with the first rule it breaks as ``reason`` (null when valid)."""
    tagged = events.join(_known_driver_ids(drivers), "driverId", "left")
    lat, lon = F.col("latitudeColumn"), F.col("longitudeColumn")
    reason = _first_reason([
        ("null_time", F.col("eventTime").isNull()),
        ("bad_position", lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0))
         | ~lat.between(-90, 90) | ~lon.between(-180, 180)),
        ("null_route", F.col("routeId").isNull() | F.col("routeName").isNull()),
        ("unknown_driver", F.col("_known").isNull()),
    ])
    return tagged.select(*events.columns, reason.alias("reason"))


def event_quarantine(events: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every event row (eventId, driverId) with the first rule it breaks, or null when valid."""
    return tag_events(events, drivers).select("eventId", "driverId", "reason")


def split_quarantine(tagged: DataFrame, root: str, reason: str = "reason", ok_value: str | None = None,
                     fmt: str = "parquet") -> tuple[str, str]:
    """Write valid rows and quarantined rows in one pass; returns (clean_path, quarantine_path).

    A row is valid when ``reason`` is null (or equals ``ok_value`` for status
    columns such as 'ok'). The single write is partitioned by a
    ``quarantined`` flag, so the validation runs once and each side lands in
    its own folder: ``<root>/quarantined=false`` holds the clean rows (without
    the reason) and ``<root>/quarantined=true`` the bad rows with their reason.
    """
    bad = F.col(reason).isNotNull() if ok_value is None else ~F.col(reason).eqNullSafe(F.lit(ok_value))
    tagged.withColumn("quarantined", bad).write.mode("overwrite").partitionBy("quarantined").format(fmt).save(root)
    return f"{root.rstrip('/')}/quarantined=false", f"{root.rstrip('/')}/quarantined=true"


def read_clean(spark, clean_path: str, reason: str = "reason", fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(clean_path).drop(reason)


def read_both(spark, root: str, schema, fmt: str = "parquet") -> DataFrame:
    """Clean and quarantined rows of a split written by :func:`split_quarantine`, together."""
    flagged = schema.add("quarantined", "boolean")
    return spark.read.format(fmt).schema(flagged).load(root).drop("quarantined")


def duplicate_event_rows(events: DataFrame) -> DataFrame:
    """Event ids delivered in more than one row, with their copy counts."""
    return (events.groupBy("eventId").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def driver_dedup(drivers: DataFrame) -> DataFrame:
    """One row per driverId (rows sharing an id are copies)."""
    return drivers.select("driverId", "name", "location", "certified", "wage_plan").dropDuplicates(["driverId"])


def orphan_timesheet_rows(timesheet: DataFrame, drivers: DataFrame) -> DataFrame:
    """Timesheet rows whose non-null driverId is not in the driver list."""
    ids = drivers.where(F.col("driverId").isNotNull()).select("driverId").distinct()
    t = timesheet.where(F.col("driverId").isNotNull()).select("driverId", "week", "hours_logged", "miles_logged")
    return t.join(ids, "driverId", "left_anti")


TIMESHEET_QUARANTINE_SQL = """
SELECT t.driverId, t.week, t.hours_logged, t.miles_logged,
  CASE WHEN t.driverId IS NULL THEN 'null_driver'
       WHEN NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = t.driverId) THEN 'unknown_driver'
       WHEN t.week IS NULL OR t.week < 1 OR t.week > 52 THEN 'bad_week'
       WHEN t.hours_logged IS NULL OR t.hours_logged < 0 OR t.hours_logged > 168 THEN 'bad_hours'
       WHEN t.miles_logged IS NULL OR t.miles_logged < 0 THEN 'bad_miles' END AS reason
FROM timesheet t
"""

EVENT_QUARANTINE_SQL = """
SELECT e.eventId, e.driverId,
  CASE WHEN e.eventTime IS NULL THEN 'null_time'
       WHEN e.latitudeColumn IS NULL OR e.longitudeColumn IS NULL
         OR (e.latitudeColumn = 0 AND e.longitudeColumn = 0)
         OR e.latitudeColumn < -90 OR e.latitudeColumn > 90
         OR e.longitudeColumn < -180 OR e.longitudeColumn > 180 THEN 'bad_position'
       WHEN e.routeId IS NULL OR e.routeName IS NULL THEN 'null_route'
       WHEN NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = e.driverId) THEN 'unknown_driver' END AS reason
FROM driving_events e
"""

DUPLICATE_EVENT_ROWS_SQL = """
SELECT eventId, count(*) AS copies FROM driving_events GROUP BY eventId HAVING count(*) > 1
"""

DRIVER_DEDUP_SQL = """
SELECT DISTINCT driverId, name, location, certified, wage_plan FROM drivers
"""

ORPHAN_TIMESHEET_ROWS_SQL = """
SELECT t.driverId, t.week, t.hours_logged, t.miles_logged FROM timesheet t
WHERE t.driverId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = t.driverId)
"""
