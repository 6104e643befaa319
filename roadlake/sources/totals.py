"""Stored totals per driver that are kept up to date from changed rows alone.

Storage
    ``<name>`` holds one row for each driver: sums over its timesheet rows, and
    the names under which the driver list has it. It has two slots; a change
    writes the new state into the spare one. ``<name>_weeks`` holds the sums of
    each driver and week, so that a week's earlier share can be taken off.

Changes
    The first table's properties name the slot that counts, the changes taken
    in, and one whose week sums may still have to be written. A change that
    broke off is finished by offering it again.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.session import partition_overwrite

MEASURES = ("hours_logged", "miles_logged")
# A sum is null when all its values are, so values are counted along with each sum.
_SUMS = ("timesheets", *[f"{m}{part}" for m in MEASURES for part in ("", "_values")])
_NAMES = "array<struct<name: string, copies: bigint>>"
_STATE = "driver_totals_state"


def create_totals(spark: SparkSession, name: str) -> None:
    """Create the tables of the totals ``name`` (database.table) unless they exist."""
    sums = ", ".join(f"{c} BIGINT" for c in _SUMS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name}_weeks (driverId BIGINT, {sums}, week INT) USING PARQUET PARTITIONED BY (week)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (driverId BIGINT, names {_NAMES}, {sums}, slot INT) USING PARQUET PARTITIONED BY (slot)")


def _state(spark: SparkSession, name: str) -> dict:
    found = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return json.loads(found.get(_STATE, '{"slot": 0, "taken": [], "unfinished": null}'))


def _save(spark: SparkSession, name: str, state: dict) -> None:
    text = json.dumps(state).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_STATE}' = '{text}')")


def _is_new(state: dict, change: str) -> bool:
    if state["unfinished"] not in (None, change):
        raise ValueError(f"change {state['unfinished']!r} broke off; offer it again before {change!r}")
    return change not in state["taken"]


def _merge(spark: SparkSession, name: str, state: dict, changes: DataFrame, names: Column) -> None:
    """Add ``changes`` to the stored rows, into the spare slot."""
    stored = spark.table(name).where(F.col("slot") == state["slot"]).drop("slot")
    merged = stored.withColumn("new", F.lit(False)).unionByName(changes.withColumn("new", F.lit(True))).groupBy("driverId").agg(
        names.alias("names"), *[F.sum(c).alias(c) for c in _SUMS])
    with partition_overwrite(spark):
        merged.withColumn("slot", F.lit(1 - state["slot"])).write.insertInto(name, overwrite=True)
    state["slot"] = 1 - state["slot"]


def take_in_weeks(spark: SparkSession, name: str, change: str, timesheet: DataFrame) -> bool:
    """Let ``timesheet`` replace all earlier rows of the weeks it has; False if ``change`` was taken in before.

    Rows without a driver count for no total. Each week must come whole, in one change.
    """
    state = _state(spark, name)
    if not _is_new(state, change):
        return False
    sums = timesheet.groupBy("driverId", "week").agg(F.count("*").alias("timesheets"), *[
        part for m in MEASURES for part in (F.coalesce(F.sum(m), F.lit(0)).alias(m), F.count(m).alias(f"{m}_values"))])
    if state["unfinished"] is None:
        weeks = [row.week for row in timesheet.select("week").distinct().collect()]  # a few dozen in a year
        before = spark.table(f"{name}_weeks").where(F.col("week").isin(weeks)).select(
            "driverId", "week", *[(-F.col(c)).alias(c) for c in _SUMS])
        changes = sums.unionByName(before).where("driverId is not null").groupBy("driverId").agg(*[F.sum(c).alias(c) for c in _SUMS])
        _merge(spark, name, state, changes.withColumn("names", F.lit(None).cast(_NAMES)), F.first("names", ignorenulls=True))
        state["unfinished"] = change
        _save(spark, name, state)
    with partition_overwrite(spark):
        sums.select("driverId", *_SUMS, "week").repartition("week").write.insertInto(f"{name}_weeks", overwrite=True)
    _save(spark, name, state | {"taken": [*state["taken"], change], "unfinished": None})
    return True


def take_in_drivers(spark: SparkSession, name: str, change: str, drivers: DataFrame) -> bool:
    """Let ``drivers`` replace all earlier rows of the drivers it lists; False if ``change`` was taken in before."""
    state = _state(spark, name)
    if not _is_new(state, change):
        return False
    copies = drivers.where("driverId is not null").groupBy("driverId", "name").agg(F.count("*").alias("copies"))
    listed = copies.groupBy("driverId").agg(F.collect_list(F.struct("name", "copies")).cast(_NAMES).alias("names"))
    latest = F.max_by("names", F.when(F.col("names").isNotNull(), F.col("new")))
    _merge(spark, name, state, listed.select("*", *[F.lit(0).cast("long").alias(c) for c in _SUMS]), latest)
    _save(spark, name, state | {"taken": [*state["taken"], change]})
    return True


def stored_totals(spark: SparkSession, name: str) -> DataFrame:
    """(driverId, name, hours_logged, miles_logged) of every listed driver with timesheets; repeated driver rows multiply."""
    current = spark.table(name).where((F.col("slot") == _state(spark, name)["slot"]) & (F.col("timesheets") > 0))
    total = [F.when(F.col(f"{m}_values") > 0, F.col(m) * F.col("listed.copies")).alias(m) for m in MEASURES]
    return current.select("*", F.explode("names").alias("listed")).select("driverId", "listed.name", *total)
