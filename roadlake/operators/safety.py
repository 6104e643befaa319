"""Where and with whom dangerous events happen: black spots, driver groups, and drivers behind unknown ids."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadlake.functions.routes import normalize_city

EARTH_KM = 6371.0
#: Edits, at most, between a driver's name and a misspelt one.
EDITS = 2


def events_nearby(events: DataFrame, km: float = 1.0) -> DataFrame:
    """(eventId, events_nearby): for each event with a position, how many others are at most ``km`` away.

    Positions are turned into points in space, where the date line and the
    poles are like any other place, and gathered into small cells. A cell that
    lies within reach of a position as a whole is counted at once; only cells
    on the edge of its reach are opened. Events at one position are counted
    together. Repeated rows are one event.
    """
    a, b = F.col("latitudeColumn"), F.col("longitudeColumn")
    placed = (events.where(a.between(-90, 90) & b.between(-180, 180) & ((a != 0) | (b != 0)))
              .select("eventId", a.alias("lat"), b.alias("lon")).dropDuplicates(["eventId"]))
    reach = 2 * EARTH_KM * math.sin(km / EARTH_KM / 2)  # the straight line through the ground
    lat, lon = F.radians("lat"), F.radians("lon")
    places = placed.groupBy("lat", "lon").agg(F.count("*").alias("n")).select(
        "lat", "lon", "n", (F.cos(lat) * F.cos(lon) * EARTH_KM).alias("x"), (F.cos(lat) * F.sin(lon) * EARTH_KM).alias("y"),
        (F.sin(lat) * EARTH_KM).alias("z"))
    axes, tile = ("x", "y", "z"), 4 * reach
    cells = places.groupBy(*[F.floor(F.col(c) / (reach / 4)) for c in axes]).agg(
        F.sum("n").alias("all"), F.collect_list(F.struct(*[F.col(c).alias(f"{c}2") for c in axes], F.col("n").alias("near"))).alias("places"),
        *[F.min(c).alias(f"{c}_low") for c in axes], *[F.max(c).alias(f"{c}_high") for c in axes])
    for c in axes:  # a cell goes to every tile that has places within its reach
        low, high = F.col(f"{c}_low") - reach * 1.001, F.col(f"{c}_high") + reach * 1.001
        cells = cells.withColumn(f"{c}_tile", F.explode(F.sequence(F.floor(low / tile), F.floor(high / tile))))
        places = places.withColumn(f"{c}_tile", F.floor(F.col(c) / tile))

    def square(lengths: list[Column]) -> Column:
        return lengths[0] * lengths[0] + lengths[1] * lengths[1] + lengths[2] * lengths[2]

    nearest = square([F.greatest(F.col(f"{c}_low") - F.col(c), F.col(c) - F.col(f"{c}_high"), F.lit(0.0)) for c in axes])
    farthest = square([F.greatest(F.col(f"{c}_high") - F.col(c), F.col(c) - F.col(f"{c}_low")) for c in axes])
    whole = F.array(F.struct(*[F.col(c).alias(f"{c}2") for c in axes], F.col("all").alias("near")))
    met = places.drop("n").join(cells, [f"{c}_tile" for c in axes]).where(nearest <= reach * reach)
    opened = met.select("lat", "lon", *axes, F.inline(F.when(farthest <= reach * reach, whole).otherwise(F.col("places"))))
    near = (opened.where(square([F.col(c) - F.col(f"{c}2") for c in axes]) <= reach * reach)
            .groupBy("lat", "lon").agg(F.sum("near").alias("near")))
    return placed.join(near, ["lat", "lon"]).select("eventId", (F.col("near") - 1).alias("events_nearby"))


def driver_group_safety(drivers: DataFrame, events: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Events per 1000 miles of all drivers, and by certificate, wage plan and home city.

    Events and miles are added up per driver before drivers are grouped, so a
    driver's rows are read once. Group names are compared without regard to case
    and spacing; drivers without a value form a group of their own.
    """
    listed = drivers.groupBy("driverId").agg(*[F.max(c).alias(c) for c in ("certified", "wage_plan", "location")])
    happened = events.select("driverId", "eventId").distinct().groupBy("driverId").agg(F.count("*").alias("events"))
    driven = timesheet.groupBy("driverId").agg(F.sum("miles_logged").alias("miles"))
    groups = F.array(F.struct(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("value")),
                     *[F.struct(F.lit(c).alias("grouping"), normalize_city(F.col(c)).alias("value")) for c in ("certified", "wage_plan", "location")])
    grouped = (listed.join(happened, "driverId", "left").join(driven, "driverId", "left")
               .select("events", "miles", F.explode(groups).alias("g")).groupBy("g.grouping", "g.value")
               .agg(F.count("*").alias("drivers"), F.coalesce(F.sum("events"), F.lit(0)).alias("events"), F.sum("miles").alias("miles")))
    return grouped.withColumn("events_per_1000_miles", F.when(F.col("miles") > 0, F.col("events") * 1000 / F.col("miles")))


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form, in lower case, with single spaces; null stays null."""
    return names.map(lambda name: None if name is None else " ".join(unicodedata.normalize("NFC", name).split()).lower())


def _pieces(name: Column, length: Column, shifts: range) -> Column:
    """[(length, piece, text)]: where the ``EDITS`` + 1 equal pieces of a name of ``length`` would be in ``name``, moved by ``shifts``.

    Each edit spoils one piece at most, so one piece of a listed name is still whole in a misspelt one.
    """
    count = EDITS + 1
    found = []
    for k in range(count):
        start, end = F.floor(length * k / count).cast("int"), F.floor(length * (k + 1) / count).cast("int")
        for shift in shifts:
            found.append(F.when(start + shift >= 0, F.struct(length.alias("length"), F.lit(k).alias("piece"),
                                                             F.substring(name, start + shift + 1, end - start).alias("text"))))
    return F.array_compact(F.array(*found))


def unknown_driver_names(events: DataFrame, drivers: DataFrame) -> DataFrame:
    """Listed drivers whose name is nearest to that of an event with an unknown driver id, at most EDITS edits away.

    One row for each unknown id, name and driver with the fewest edits, with the
    events behind it. Only names that share a piece in its place are compared.
    """
    unknown = events.join(drivers.select("driverId").distinct(), "driverId", "left_anti").where("driverName is not null")
    named = unknown.select("driverId", "eventId", "driverName").distinct().withColumn("driver_name", plain_name("driverName"))
    seen = named.where("driver_name <> ''").groupBy("driverId", "driver_name").agg(F.count_distinct("eventId").alias("events"))
    listed = (drivers.select(F.col("driverId").alias("listed_driver_id"), "name").where("name is not null").distinct()
              .select("listed_driver_id", plain_name("name").alias("name")).where("name <> ''").distinct())

    lengths = F.sequence(F.greatest(F.length("driver_name") - EDITS, F.lit(1)), F.length("driver_name") + EDITS)
    asked = (seen.select("driver_name").distinct().select("driver_name", F.explode(lengths).alias("length"))
             .select("driver_name", F.explode(_pieces(F.col("driver_name"), F.col("length"), range(-EDITS, EDITS + 1))).alias("key")).distinct())
    held = listed.select("name").distinct().select("name", F.explode(_pieces(F.col("name"), F.length("name"), range(1))).alias("key"))
    near = (asked.join(held, "key").select("driver_name", "name").distinct()
            .withColumn("edits", F.levenshtein("driver_name", "name", EDITS)).where("edits >= 0"))
    fewest = near.groupBy("driver_name").agg(F.min("edits").alias("edits"))
    return (seen.join(near.join(fewest, ["driver_name", "edits"]), "driver_name").join(listed, "name")
            .select("driverId", "driver_name", "listed_driver_id", "edits", "events").distinct())


EVENTS_NEARBY_SQL = """
WITH placed AS (
  SELECT DISTINCT eventId, latitudeColumn AS lat, longitudeColumn AS lon FROM driving_events
  WHERE latitudeColumn BETWEEN -90 AND 90 AND longitudeColumn BETWEEN -180 AND 180 AND (latitudeColumn <> 0 OR longitudeColumn <> 0)
)
SELECT a.eventId, count(*) - 1 AS events_nearby
FROM placed a JOIN placed b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
  AND 2 * 6371 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) <= 1
GROUP BY a.eventId
"""

DRIVER_GROUP_SAFETY_SQL = """
WITH listed AS (SELECT DISTINCT driverId, certified, wage_plan, location FROM drivers),
totals AS (
  SELECT listed.*, (SELECT count(DISTINCT eventId) FROM driving_events e WHERE e.driverId = listed.driverId) AS events,
         (SELECT sum(miles_logged) FROM timesheet t WHERE t.driverId = listed.driverId) AS miles
  FROM listed
),
grouped AS (
  SELECT 'all' AS grouping, NULL AS value, * FROM totals
  UNION ALL SELECT 'certified', certified, * FROM totals
  UNION ALL SELECT 'wage_plan', wage_plan, * FROM totals
  UNION ALL SELECT 'location', location, * FROM totals
)
SELECT grouping, lower(trim(regexp_replace(value, '\\s+', ' ', 'g'))) AS value, count(*) AS drivers, CAST(sum(events) AS BIGINT) AS events,
       CAST(sum(miles) AS BIGINT) AS miles, CASE WHEN sum(miles) > 0 THEN sum(events) * 1000 / sum(miles) END AS events_per_1000_miles
FROM grouped GROUP BY 1, 2
"""
