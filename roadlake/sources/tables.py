"""Read the fleet tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLEET_TABLES = ("drivers", "timesheet", "driving_events", "event_updates", "event_feed", "topic_records")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder/name.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]
