"""Graph queries over fleet data: city reachability and truck-sharing driver groups.

Both run as iterative DataFrame joins. Each round's result is checkpointed to
the session's shared checkpoint folder, which cuts the lineage so the plan of
round ``n`` does not contain all earlier rounds and a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.routes import route_destination, route_origin
from roadlake.session import ensure_checkpoint_dir


def route_legs(*route_tables: DataFrame) -> DataFrame:
    """Directed legs (origin, destination) of every distinct route name with ' to '."""
    names = None
    for t in route_tables:
        part = t.where(F.col("routeName").isNotNull()).select("routeName")
        names = part if names is None else names.unionByName(part)
    routes = names.distinct()
    legs = routes.select(route_origin("routeName").alias("origin"), route_destination("routeName").alias("dest"))
    return legs.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()).distinct()


def city_reachability(spark: SparkSession, legs: DataFrame) -> DataFrame:
    """(from_city, to_city, hops): every city reachable over legs, with the fewest legs.

    Breadth-first: round ``h`` extends the pairs first reached with ``h`` legs by
    one more leg and keeps only pairs not reached before. It stops when a round
    finds nothing new (at most the number of cities rounds).
    """
    ensure_checkpoint_dir(spark)
    legs = legs.checkpoint()
    reach = legs.select(F.col("origin").alias("from_city"), F.col("dest").alias("to_city"),
                        F.lit(1).alias("hops")).checkpoint()
    frontier = reach
    while True:
        step = (frontier.join(legs, frontier.to_city == legs.origin)
                .select("from_city", F.col("dest").alias("to_city"), (F.col("hops") + 1).alias("hops")))
        new = (step.join(reach, ["from_city", "to_city"], "left_anti")
               .groupBy("from_city", "to_city").agg(F.min("hops").alias("hops"))).checkpoint()
        if new.isEmpty():
            break
        reach = reach.unionByName(new).checkpoint()
        frontier = new
    return reach.select("from_city", "to_city", F.col("hops").cast("int"))


def truck_sharing_groups(spark: SparkSession, events: DataFrame) -> DataFrame:
    """(driverId, group_id): connected components of drivers linked by sharing a truck.

    Min-label propagation on the driver-truck graph: each truck takes the
    smallest label of its drivers, each driver the smallest label of its
    trucks, and then every driver also takes the label of the driver its label
    names (a shortcut that lets labels jump along long chains, so the number of
    rounds grows with the logarithm of a component's diameter rather than the
    diameter). It stops when no label changes; group_id is the smallest
    driverId of the component. Only (driver, truck) pairs and one label per
    driver are shuffled each round, and per-truck minima combine map-side, so a
    truck shared by a huge number of drivers is not a hot spot.
    """
    ensure_checkpoint_dir(spark)
    edges = events.select("driverId", "truckId").where(F.col("truckId").isNotNull()).distinct().checkpoint()
    drivers = events.select("driverId").distinct()
    labels = drivers.select("driverId", F.col("driverId").alias("label")).checkpoint()
    while True:
        truck_min = edges.join(labels, "driverId").groupBy("truckId").agg(F.min("label").alias("tl"))
        via_trucks = edges.join(truck_min, "truckId").groupBy("driverId").agg(F.min("tl").alias("nl"))
        stepped = (labels.join(via_trucks, "driverId", "left")
                   .select("driverId", F.col("label").alias("old"),
                           F.least("label", F.coalesce("nl", "label")).alias("label")))
        label_of_label = stepped.select(F.col("driverId").alias("label"), F.col("label").alias("jump"))
        nxt = (stepped.join(label_of_label, "label", "left")
               .select("driverId", F.least("label", F.coalesce("jump", "label")).alias("label"), "old")
               .withColumn("moved", F.col("label") < F.col("old"))
               .checkpoint())
        labels = nxt.select("driverId", "label")
        if nxt.where("moved").isEmpty():
            break
    return labels.select("driverId", F.col("label").alias("group_id"))


CITY_REACHABILITY_SQL = r"""
WITH RECURSIVE names AS (
  SELECT routeName FROM driving_events WHERE routeName IS NOT NULL
  UNION SELECT routeName FROM event_updates WHERE routeName IS NOT NULL),
p AS (SELECT routeName, strpos(lower(routeName), ' to ') AS pos FROM names),
legs AS (SELECT DISTINCT
    lower(trim(regexp_replace(substr(routeName, 1, pos - 1), '\s+', ' ', 'g'))) AS o,
    lower(trim(regexp_replace(substr(routeName, pos + 4), '\s+', ' ', 'g'))) AS d
  FROM p WHERE pos > 0),
cities AS (SELECT o AS c FROM legs UNION SELECT d FROM legs),
r(f, t, h) AS (
  SELECT o, d, 1 FROM legs
  UNION SELECT r.f, legs.d, r.h + 1 FROM r JOIN legs ON r.t = legs.o
  WHERE r.h < (SELECT count(*) FROM cities))
SELECT f AS from_city, t AS to_city, CAST(min(h) AS INTEGER) AS hops FROM r GROUP BY f, t
"""

TRUCK_SHARING_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT driverId, truckId FROM driving_events WHERE truckId IS NOT NULL),
pairs AS (SELECT DISTINCT a.driverId AS a, b.driverId AS b FROM e a JOIN e b USING (truckId)),
r(a, b) AS (SELECT a, b FROM pairs UNION SELECT r.a, pairs.b FROM r JOIN pairs ON r.b = pairs.a)
SELECT a AS driverId, min(b) AS group_id FROM r GROUP BY a
"""
