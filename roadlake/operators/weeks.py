"""Reports that place dangerous events in the timesheet's weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WEEK_MICROS = 7 * 86_400_000_000


def events_in_weeks(events: DataFrame, weeks: DataFrame) -> DataFrame:
    """(week, driverId, eventId), once each, of events within seven days from a listed week's start.

    Both sides are joined by the seven-day stretch since 1970 that a time falls
    into; a week touches two of them. So the join is by equality at any size.
    """
    start = F.unix_micros("week_start")
    first = F.floor(start / F.lit(_WEEK_MICROS))
    listed = weeks.select("week", "week_start").distinct().select(
        "week", start.alias("start"), F.explode(F.array(first, first + 1)).alias("stretch"))
    time = F.unix_micros("eventTime")
    timed = events.where(F.col("eventTime").isNotNull()).select(
        "driverId", "eventId", time.alias("time"), F.floor(time / F.lit(_WEEK_MICROS)).alias("stretch"))
    inside = (F.col("time") >= F.col("start")) & (F.col("time") < F.col("start") + _WEEK_MICROS)
    return timed.join(listed, "stretch").where(inside).select("week", "driverId", "eventId").distinct()


def weekly_fleet_report(timesheet: DataFrame, weeks: DataFrame, events: DataFrame) -> DataFrame:
    """Per week: its start, hours and miles logged, distinct events, and events per 1000 miles.

    A week without a start has no event count, and one without miles no rate.
    """
    logged = timesheet.groupBy("week").agg(F.sum("hours_logged").alias("hours_logged"), F.sum("miles_logged").alias("miles_logged"))
    counted = events_in_weeks(events, weeks).select("week", "eventId").distinct().groupBy("week").agg(F.count("*").alias("n"))
    starts = weeks.select("week", "week_start").distinct()
    both = logged.join(starts, "week", "full").join(counted, "week", "left")
    both = both.withColumn("events", F.when(F.col("week_start").isNotNull(), F.coalesce("n", F.lit(0))))
    rate = F.when(F.col("miles_logged") > 0, F.col("events") * 1000 / F.col("miles_logged"))
    return both.select("week", "week_start", "hours_logged", "miles_logged", "events", rate.alias("events_per_1000_miles"))


def unlogged_driving_weeks(events: DataFrame, timesheet: DataFrame, weeks: DataFrame) -> DataFrame:
    """Drivers with events in a week for which they logged no hours, with the timesheet rows they did hand in."""
    driven = events_in_weeks(events, weeks).groupBy("driverId", "week").agg(F.count("*").alias("events"))
    handed_in = timesheet.groupBy("driverId", "week").agg(
        F.count("*").alias("timesheet_rows"), F.max(F.coalesce(F.col("hours_logged") > 0, F.lit(False))).alias("worked"))
    return (driven.join(handed_in, ["driverId", "week"], "left").where(~F.coalesce("worked", F.lit(False)))
            .select("driverId", "week", "events", F.coalesce("timesheet_rows", F.lit(0)).alias("timesheet_rows")))


WEEKLY_FLEET_REPORT_SQL = """
WITH w AS (SELECT DISTINCT week, week_start FROM timesheet_weeks),
     t AS (SELECT week, sum(hours_logged) AS h, sum(miles_logged) AS m FROM timesheet GROUP BY week),
     e AS (SELECT w.week, count(DISTINCT eventId) AS n FROM w JOIN driving_events d
             ON d.eventTime >= w.week_start AND d.eventTime < w.week_start + INTERVAL 7 DAY GROUP BY w.week),
     r AS (SELECT week, week_start, h, m, CASE WHEN week_start IS NOT NULL THEN coalesce(n, 0) END AS events
           FROM t FULL JOIN w USING (week) LEFT JOIN e USING (week))
SELECT week, week_start, CAST(h AS BIGINT) AS hours_logged, CAST(m AS BIGINT) AS miles_logged, events,
       CASE WHEN m > 0 THEN events * 1000.0::DOUBLE / m END AS events_per_1000_miles FROM r
"""

UNLOGGED_DRIVING_WEEKS_SQL = """
WITH w AS (SELECT DISTINCT week, week_start FROM timesheet_weeks),
     e AS (SELECT driverId, w.week, count(DISTINCT eventId) AS events FROM w JOIN driving_events d
             ON d.eventTime >= w.week_start AND d.eventTime < w.week_start + INTERVAL 7 DAY GROUP BY ALL)
SELECT e.driverId, e.week, any_value(events) AS events, count(t.week) AS timesheet_rows
FROM e LEFT JOIN timesheet t ON t.driverId = e.driverId AND t.week = e.week
GROUP BY e.driverId, e.week HAVING NOT coalesce(bool_or(t.hours_logged > 0), false)
"""
