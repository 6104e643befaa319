"""Fleet analytics over timesheets and dangerous-driving events.

Distinct counts are written as an explicit de-duplication followed by a
count, so both steps get map-side partial aggregation and a hot driver's rows
are reduced before they reach a single reducer. "Latest" and "top" queries
use max-of-struct aggregates and bounded top-k instead of whole-key sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.routes import normalize_city_py, route_destination, route_origin
from roadlake.operators.ordered import previous_in_key


def driver_weekly_totals(timesheet: DataFrame) -> DataFrame:
    """Hours, miles and row count per (driverId, week); null driver ids are left out."""
    return (timesheet.where(F.col("driverId").isNotNull())
            .groupBy("driverId", "week")
            .agg(F.sum("hours_logged").cast("bigint").alias("hours_logged"),
                 F.sum("miles_logged").cast("bigint").alias("miles_logged"),
                 F.count(F.lit(1)).alias("rows")))


def driver_event_counts(events: DataFrame) -> DataFrame:
    """Distinct events per (driverId, eventType); eventType compared exactly, null its own group."""
    distinct = events.select("driverId", "eventType", "eventId").distinct()
    return distinct.groupBy("driverId", "eventType").agg(F.count(F.lit(1)).alias("events"))


def _events_per_driver(events: DataFrame) -> DataFrame:
    distinct = events.select("driverId", "eventId").distinct()
    return distinct.groupBy("driverId").agg(F.count(F.lit(1)).alias("events"))


def _miles_per_driver(timesheet: DataFrame) -> DataFrame:
    return (timesheet.where(F.col("driverId").isNotNull())
            .groupBy("driverId").agg(F.sum("miles_logged").cast("bigint").alias("miles")))


def events_per_1000_miles(events: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Distinct events per thousand miles logged, for drivers with events and miles above zero."""
    joined = _events_per_driver(events).join(_miles_per_driver(timesheet), "driverId", "inner")
    return (joined.where(F.col("miles") > 0)
            .select("driverId", "events", "miles",
                    (F.col("events") * F.lit(1000.0) / F.col("miles")).alias("rate")))


def route_endpoints(events: DataFrame) -> DataFrame:
    """Each distinct route name split at its first ' to ' (any case) into normalised cities."""
    routes = events.where(F.col("routeName").isNotNull()).select("routeName").distinct()
    return routes.select("routeName",
                         route_origin("routeName").alias("origin"),
                         route_destination("routeName").alias("destination"))


def route_name_variants(events: DataFrame) -> DataFrame:
    """Per normalised route (origin, destination): distinct raw spellings and their events.

    Drives clean-up of route names typed in varied case and spacing: one row per
    route with ``variants`` (distinct raw routeName texts), ``events`` (distinct
    eventId) and ``rows``. Routes without ' to ' and null routes are left out.
    """
    named = (events.where(F.col("routeName").isNotNull())
             .select(route_origin("routeName").alias("origin"), route_destination("routeName").alias("destination"),
                     "routeName", "eventId")
             .where(F.col("origin").isNotNull()))
    per_name = named.groupBy("origin", "destination", "routeName").agg(
        F.count(F.lit(1)).alias("rows"))
    spelled = per_name.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"))
    events_per_route = (named.select("origin", "destination", "eventId").distinct()
                        .groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("events")))
    return spelled.join(events_per_route, ["origin", "destination"]).select(
        "origin", "destination", "variants", "events", "rows")


def normalize_event_type(c) -> "Column":
    """Event type with case and spacing folded: trimmed, white space collapsed, lower-cased."""
    from roadlake.functions.routes import normalize_city

    return normalize_city(c)


def driver_event_type_mix(events: DataFrame) -> DataFrame:
    """Per driver and normalised event type: distinct events and their share of the driver's events.

    Event types typed in varied case and spacing ('Lane Departure', 'lane  departure')
    count as one type. Null types form their own group.
    """
    typed = (events.select("driverId", normalize_event_type(F.col("eventType")).alias("event_type"), "eventId")
             .distinct())
    counts = typed.groupBy("driverId", "event_type").agg(F.count(F.lit(1)).alias("events"))
    per_driver = typed.select("driverId", "eventId").distinct().groupBy("driverId").agg(
        F.count(F.lit(1)).alias("driver_events"))
    return counts.join(per_driver, "driverId").select(
        "driverId", "event_type", "events", (F.col("events") / F.col("driver_events")).alias("share"))


def city_event_report(events: DataFrame, city: str = "Los Angeles") -> DataFrame:
    """Events whose route starts or ends exactly in ``city`` (not a neighbouring city)."""
    target = normalize_city_py(city)
    hits = events.where((route_origin("routeName") == target) | (route_destination("routeName") == target))
    return (hits.select("eventId", "driverName", "eventType", "eventTime")
            .dropDuplicates(["eventId"]))


def route_event_counts(events: DataFrame) -> DataFrame:
    """Distinct events and distinct drivers per routeId; null routes are left out."""
    rows = events.where(F.col("routeId").isNotNull()).select("routeId", "eventId", "driverId")
    return rows.groupBy("routeId").agg(
        F.count_distinct("eventId").alias("events"),
        F.count_distinct("driverId").alias("drivers"),
    )


def latest_event_per_driver(events: DataFrame) -> DataFrame:
    """Each driver's event with the greatest eventTime, ties broken by the greatest eventId.

    A max over a struct ordered (eventTime, eventId) is a partial aggregate, so a
    hot driver is reduced map-side instead of being sorted in one task.
    """
    latest = F.max(F.struct("eventTime", "eventId", "eventType", "routeName")).alias("m")
    agg = events.where(F.col("eventTime").isNotNull()).groupBy("driverId").agg(latest)
    return agg.select("driverId", "m.eventId", "m.eventTime", "m.eventType", "m.routeName")


def top_drivers_by_miles(drivers: DataFrame, timesheet: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drivers with the most miles (ties by smaller driverId), with their names.

    The top-k is taken before the join, so the join and the ranking only ever
    see ``k`` rows.
    """
    miles = _miles_per_driver(timesheet).where(F.col("miles").isNotNull())
    top = miles.orderBy(F.col("miles").desc(), F.col("driverId").asc()).limit(k)
    names = (drivers.where(F.col("driverId").isNotNull())
             .groupBy("driverId").agg(F.min("name").alias("name")))
    ranked = top.join(names, "driverId", "left")
    order = Window.orderBy(F.col("miles").desc(), F.col("driverId").asc())
    return ranked.select(F.row_number().over(order).alias("rank"), "driverId", "name", "miles")


def drivers_without_timesheet(drivers: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Listed drivers with no timesheet row at all."""
    logged = timesheet.where(F.col("driverId").isNotNull()).select("driverId").distinct()
    listed = drivers.where(F.col("driverId").isNotNull()).groupBy("driverId").agg(F.min("name").alias("name"))
    return listed.join(logged, "driverId", "left_anti")


def driver_event_gaps(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Seconds between each driver's consecutive events, ordered by (eventTime, eventId).

    Events are first made distinct by eventId (a deterministic aggregate, so the
    plan can share that stage between branches). The previous event is found per
    (driver, time bucket) with a carry-over from the previous bucket, so a hot
    driver is spread over many tasks.
    """
    one = F.min(F.struct("driverId", "eventTime")).alias("e")
    rows = (events.where(F.col("eventTime").isNotNull()).groupBy("eventId").agg(one)
            .select("e.driverId", "eventId", "e.eventTime"))
    bucket = F.floor(F.unix_micros("eventTime") / F.lit(bucket_seconds * 1_000_000))
    with_prev = previous_in_key(rows, "driverId", ["eventTime", "eventId"], bucket, ["eventTime"])
    gap = (F.unix_micros("eventTime") - F.unix_micros("prev_eventTime")) / F.lit(1e6)
    return with_prev.select("driverId", "eventId", "eventTime", gap.cast("double").alias("gap_seconds"))


DRIVER_WEEKLY_TOTALS_SQL = """
SELECT driverId, week, CAST(sum(hours_logged) AS BIGINT) AS hours_logged,
       CAST(sum(miles_logged) AS BIGINT) AS miles_logged, count(*) AS rows
FROM timesheet WHERE driverId IS NOT NULL GROUP BY driverId, week
"""

DRIVER_EVENT_COUNTS_SQL = """
SELECT driverId, eventType, count(DISTINCT eventId) AS events
FROM driving_events GROUP BY driverId, eventType
"""

EVENTS_PER_1000_MILES_SQL = """
WITH e AS (SELECT driverId, count(DISTINCT eventId) AS events FROM driving_events GROUP BY driverId),
     m AS (SELECT driverId, CAST(sum(miles_logged) AS BIGINT) AS miles FROM timesheet
           WHERE driverId IS NOT NULL GROUP BY driverId)
SELECT e.driverId, e.events, m.miles, e.events * 1000.0 / m.miles AS rate
FROM e JOIN m ON e.driverId = m.driverId WHERE m.miles > 0
"""

ROUTE_ENDPOINTS_SQL = r"""
WITH r AS (SELECT DISTINCT routeName FROM driving_events WHERE routeName IS NOT NULL),
     p AS (SELECT routeName, strpos(lower(routeName), ' to ') AS pos FROM r)
SELECT routeName,
       CASE WHEN pos > 0 THEN lower(trim(regexp_replace(substr(routeName, 1, pos - 1), '\s+', ' ', 'g'))) END AS origin,
       CASE WHEN pos > 0 THEN lower(trim(regexp_replace(substr(routeName, pos + 4), '\s+', ' ', 'g'))) END AS destination
FROM p
"""

CITY_EVENT_REPORT_SQL = r"""
WITH p AS (SELECT *, strpos(lower(routeName), ' to ') AS pos FROM driving_events),
     e AS (SELECT *,
             CASE WHEN pos > 0 THEN lower(trim(regexp_replace(substr(routeName, 1, pos - 1), '\s+', ' ', 'g'))) END AS o,
             CASE WHEN pos > 0 THEN lower(trim(regexp_replace(substr(routeName, pos + 4), '\s+', ' ', 'g'))) END AS d
           FROM p)
SELECT DISTINCT eventId, driverName, eventType, eventTime FROM e
WHERE o = 'los angeles' OR d = 'los angeles'
"""

ROUTE_EVENT_COUNTS_SQL = """
SELECT routeId, count(DISTINCT eventId) AS events, count(DISTINCT driverId) AS drivers
FROM driving_events WHERE routeId IS NOT NULL GROUP BY routeId
"""

LATEST_EVENT_PER_DRIVER_SQL = """
SELECT driverId, eventId, eventTime, eventType, routeName FROM (
  SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY eventTime DESC, eventId DESC) AS rn
  FROM driving_events WHERE eventTime IS NOT NULL) WHERE rn = 1
"""

TOP_DRIVERS_BY_MILES_SQL = """
WITH m AS (SELECT driverId, CAST(sum(miles_logged) AS BIGINT) AS miles FROM timesheet
           WHERE driverId IS NOT NULL GROUP BY driverId HAVING sum(miles_logged) IS NOT NULL),
     t AS (SELECT *, row_number() OVER (ORDER BY miles DESC, driverId ASC) AS rank FROM m),
     n AS (SELECT driverId, min(name) AS name FROM drivers GROUP BY driverId)
SELECT CAST(t.rank AS INTEGER) AS rank, t.driverId, n.name, t.miles
FROM t LEFT JOIN n ON t.driverId = n.driverId WHERE t.rank <= 10
"""

DRIVERS_WITHOUT_TIMESHEET_SQL = """
SELECT driverId, min(name) AS name FROM drivers d
WHERE NOT EXISTS (SELECT 1 FROM timesheet t WHERE t.driverId = d.driverId)
GROUP BY driverId
"""

DRIVER_EVENT_GAPS_SQL = """
WITH e AS (SELECT DISTINCT eventId, driverId, eventTime FROM driving_events WHERE eventTime IS NOT NULL)
SELECT driverId, eventId, eventTime,
       CAST(epoch_us(eventTime) - lag(epoch_us(eventTime)) OVER (PARTITION BY driverId ORDER BY eventTime, eventId) AS DOUBLE) / 1e6 AS gap_seconds
FROM e
"""

ROUTE_NAME_VARIANTS_SQL = r"""
WITH p AS (SELECT routeName, eventId, strpos(lower(routeName), ' to ') AS pos FROM driving_events
           WHERE routeName IS NOT NULL),
     n AS (SELECT routeName, eventId,
             lower(trim(regexp_replace(substr(routeName, 1, pos - 1), '\s+', ' ', 'g'))) AS origin,
             lower(trim(regexp_replace(substr(routeName, pos + 4), '\s+', ' ', 'g'))) AS destination
           FROM p WHERE pos > 0)
SELECT origin, destination, count(DISTINCT routeName) AS variants, count(DISTINCT eventId) AS events,
       count(*) AS rows
FROM n GROUP BY origin, destination
"""

DRIVER_EVENT_TYPE_MIX_SQL = r"""
WITH t AS (SELECT DISTINCT driverId, lower(trim(regexp_replace(eventType, '\s+', ' ', 'g'))) AS event_type, eventId
           FROM driving_events),
     c AS (SELECT driverId, event_type, count(*) AS events FROM t GROUP BY driverId, event_type),
     d AS (SELECT driverId, count(DISTINCT eventId) AS n FROM t GROUP BY driverId)
SELECT c.driverId, c.event_type, c.events, c.events / d.n AS share FROM c JOIN d USING (driverId)
"""
