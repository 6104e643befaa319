"""Warehouse tables in Spark's catalog, stored as ORC.

Tables are created from a dataset's schema only when absent (an existing
table is never recreated), and rows are appended through the table name so
columns are matched by name and a different column count is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def create_table_if_absent(spark: SparkSession, database: str, table: str, df: DataFrame,
                           location: str | None = None, fmt: str = "orc") -> bool:
    """Create ``database.table`` with ``df``'s columns and types if it does not exist.

    With ``location`` the table is external (dropping it keeps the files);
    without, it is managed. Returns True when the table was created.
    """
    name = f"{database}.{table}"
    ensure_database(spark, database)
    if spark.catalog.tableExists(name):
        return False
    if location:
        spark.catalog.createTable(name, path=location, source=fmt, schema=df.schema)
    else:
        spark.catalog.createTable(name, source=fmt, schema=df.schema)
    return True


def append_to_table(df: DataFrame, database: str, table: str, mode: str = "append", fmt: str = "orc") -> None:
    """Append (default) or overwrite the rows of an existing table, matching columns by name."""
    name = f"{database}.{table}"
    if mode == "append":
        df.write.format(fmt).mode("append").saveAsTable(name)
    elif mode == "overwrite":
        target = df.sparkSession.table(name).columns
        if len(target) != len(df.columns):
            raise ValueError(f"{name} has {len(target)} columns, the dataset {len(df.columns)}")
        df.select(*[F.col(f"`{c}`") for c in target]).write.insertInto(name, overwrite=True)
    else:
        raise ValueError(f"unknown mode {mode!r}")


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """All columns of a warehouse table, in table order."""
    return spark.table(f"{database}.{table}")
