"""One-pass estimates: distinct drivers per route, weekly quantiles, heavy senders, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.operators.feed import parse_payloads


def approx_distinct_drivers_per_route(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers per routeId (relative standard deviation ``rsd``).

    Sketches merge map-side, so the shuffle carries one small sketch per route
    and task whatever the number of events.
    """
    return (events.where(F.col("routeId").isNotNull())
            .groupBy("routeId")
            .agg(F.approx_count_distinct("driverId", rsd=rsd).cast("double").alias("drivers_estimate")))


def approx_weekly_miles_quantiles(timesheet: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of miles per driver-week, per week, from mergeable quantile sketches.

    The rank error is at most n / ``accuracy`` (1% needs 100; the default is far tighter).
    """
    q = F.percentile_approx("miles_logged", [0.5, 0.9], accuracy)
    per_week = timesheet.where(F.col("miles_logged").isNotNull()).groupBy("week").agg(q.alias("q"))
    return per_week.select("week", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def approx_heavy_drivers(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Drivers sending at least ``share`` of all parsed ('ok') topic messages, with their counts.

    Counting per driver combines map-side, so the shuffle holds one partial
    count per driver and task (the key space is the driver list, not the
    message volume). The total is a scalar subquery over those counts, so the
    threshold never needs a join or a trip through the driver program.
    """
    ok = parse_payloads(records).where(F.col("status") == "ok")
    counts = ok.groupBy("driverId").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.select(F.sum("messages")).scalar()
    return (counts.where(F.col("messages") >= F.lit(share) * total)
            .select("driverId", F.col("messages").cast("double").alias("messages_estimate")))


def sampled_events_per_type(events: DataFrame, fraction: float = 0.01, seed: int = 42, position: tuple[str, ...] = ()) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (so every event type uses it).

    A hash of the seed and the row's values decides, so the same seed gives the
    same rows however the table is split into tasks. ``position`` names columns
    or file metadata that tell equal rows apart, such as the file and the place
    in it; without it, equal rows are kept or left together.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), *events.columns, *position), F.lit(1_000_000_000)) / 1_000_000_000
    return events.where(place < fraction)


APPROX_WEEKLY_MILES_QUANTILES_SQL = """
WITH r AS (SELECT week, miles_logged, row_number() OVER (PARTITION BY week ORDER BY miles_logged) AS rn,
                  count(*) OVER (PARTITION BY week) AS n
           FROM timesheet WHERE miles_logged IS NOT NULL)
SELECT week, CAST(max(CASE WHEN rn = greatest(1, CAST(ceil(0.5 * n) AS BIGINT)) THEN miles_logged END) AS INTEGER) AS p50,
             CAST(max(CASE WHEN rn = greatest(1, CAST(ceil(0.9 * n) AS BIGINT)) THEN miles_logged END) AS INTEGER) AS p90
FROM r GROUP BY week
"""
