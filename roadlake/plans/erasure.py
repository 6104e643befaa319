"""Erasing one driver from everything that is stored.

Every store is a table of the catalog. Partitions that hold the driver are found
first, and only they are written anew, so the old files go with the rows they
held. A run that breaks off can simply be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.parsing import split_csv_line
from roadlake.plans.keyed_jobs import backfill_deliveries, new_table_for
from roadlake.session import new_work_dir, partition_overwrite
from roadlake.sources import warehouse
from roadlake.sources.tables import read_table


@dataclass(frozen=True)
class Store:
    """A stored table, which of its rows belong to the driver, and what counts as one row of it (by default, each row).

    ``buckets`` (number, column) keeps a bucketed table at one file a bucket.
    """

    name: str
    table: str
    matches: Column
    key: str | None = None
    buckets: tuple[int, str] | None = None


def delete_rows(spark: SparkSession, name: str, matches: Column, buckets: tuple[int, str] | None = None) -> None:
    """Delete the rows of table ``name`` that match, by writing the partitions that hold some anew without them.

    A table without partitions is written anew as a whole, from a copy of the
    rows that stay, which is left in the work folder in case the write breaks off.
    """
    table, stays = spark.table(name), ~F.coalesce(matches, F.lit(False))
    parts = [column.name for column in spark.catalog.listColumns(name) if column.isPartition]
    if not parts:
        if not table.where(matches).isEmpty():
            copy = f"{new_work_dir(spark, 'kept-rows')}/table"
            table.where(stays).write.parquet(copy)
            spark.read.schema(table.schema).parquet(copy).write.insertInto(name, overwrite=True)
        return

    # One row for each partition that holds the driver.
    touched = table.groupBy(*parts).agg(F.count_if(~stays).alias("gone"), F.count_if(stays).alias("left")).where("gone > 0").collect()
    if any(row["left"] for row in touched):
        held = F.lit(False)
        for row in touched:
            held = held | F.forall(F.array(*[F.col(f"`{p}`").eqNullSafe(F.lit(row[p])) for p in parts]), lambda same: same)
        left = table.where(held & stays)
        with partition_overwrite(spark):
            (left.repartition(*buckets) if buckets else left).write.insertInto(name, overwrite=True)
    for row in touched:
        if not row["left"]:
            _empty_partition(spark, name, {p: row[p] for p in parts})


def _empty_partition(spark: SparkSession, name: str, part: dict) -> None:
    """Empty one partition; an insert of no rows replaces its files, also where dropping it would leave them."""
    where = ", ".join(f"`{p}` = {'NULL' if value is None else repr(value) if isinstance(value, int) else _quoted(str(value))}" for p, value in part.items())
    rows = spark.table(name).drop(*part)
    view = f"_no_rows_{abs(hash(where))}"
    spark.createDataFrame([], rows.schema).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({where}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def erase(spark: SparkSession, stores: list[Store]) -> DataFrame:
    """Delete the matching rows of every store; returns (store, rows_removed, rows_kept)."""
    report = []
    for store in stores:
        rows = spark.table(store.table).select(F.coalesce(store.matches, F.lit(False)).alias("gone"), *([store.key] if store.key else []))
        rows = rows.distinct() if store.key else rows
        report.append((store.name, *rows.agg(F.count_if("gone"), F.count_if(~F.col("gone"))).first()))
        delete_rows(spark, store.table, store.matches, store.buckets)
    return spark.createDataFrame(report, "store string, rows_removed bigint, rows_kept bigint")


def driver_stores(database: str, events: str, buckets: int, driver: int) -> list[Store]:
    """The five stores of a fleet ``database``, and what they hold of ``driver``.

    Messages are matched as text, since some are cut off: a member ``driverId``
    with the id, quoted or not.
    """
    own = F.col("driverId") == driver
    message = rf'"driverId"\s*:\s*"?{driver}(?![0-9])'
    return [
        Store("drivers", f"{database}.drivers", own),
        Store("timesheet", f"{database}.timesheet", own),
        Store("keyed_events", events, F.col("rowkeyid").startswith(f"{driver}|"), key="rowkeyid", buckets=(buckets, "rowkeyid")),
        Store("landed_files", f"{database}.landed_files", F.get(split_csv_line(F.col("value")), F.lit(1)) == str(driver)),
        Store("message_archive", f"{database}.message_archive", F.col("value").rlike(message)),
    ]


def store_fleet(spark: SparkSession, folder: str, database: str, warehouse_dir: str) -> tuple[str, int]:
    """Load all that arrives from the fleet into ``database``; returns the keyed event table's name and buckets.

    Landed lines are kept as text, file by file, and messages as JSON lines, day by day.
    """
    warehouse.ensure_database(spark, database, f"{warehouse_dir}/{database}.db")
    for name in ("drivers", "timesheet"):
        read_table(spark, folder, name).write.format("orc").saveAsTable(f"{database}.{name}")
    lines = read_table(spark, folder, "event_feed").repartition("file_name").sortWithinPartitions("file_name", "line_no")
    lines.select(F.col("line").alias("value"), "file_name").write.format("text").partitionBy("file_name").saveAsTable(f"{database}.landed_files")
    messages = read_table(spark, folder, "topic_records").select(F.col("value").cast("string").alias("value"), F.to_date("timestamp").alias("day"))
    messages.repartition("day").write.format("json").partitionBy("day").saveAsTable(f"{database}.message_archive")
    table = new_table_for(spark, folder, warehouse_dir)
    backfill_deliveries(spark, table, read_table(spark, folder, "driving_events"), read_table(spark, folder, "event_updates"))
    return table.name, table.buckets


def driver_erasure(spark: SparkSession, folder: str, driver: int = 78, warehouse_dir: str | None = None) -> DataFrame:
    """Store everything, then erase ``driver`` from all of it; how many rows each store lost and kept."""
    root = warehouse_dir or new_work_dir(spark, "fleet")
    database = "fleet_" + new_work_dir(spark, "name").rsplit("-", 1)[-1]
    return erase(spark, driver_stores(database, *store_fleet(spark, folder, database, root), driver))
