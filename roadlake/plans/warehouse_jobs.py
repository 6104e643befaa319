"""Warehouse jobs: land a CSV folder, register one ORC table per file, report driver totals.

The ingest lists the landing folder, copies each file raw into the raw zone,
loads each file with inferred types, turns '-' in column names into '_',
creates each table from its dataset's schema if absent (named by the file
stem) and appends the rows. The report reads the stored tables back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions.columns import normalize_column_names
from roadlake.functions.names import table_name_py
from roadlake.operators.reports import driver_totals
from roadlake.session import new_work_dir
from roadlake.sources import csv_folder, warehouse
from roadlake.sources.tables import read_table


def ingest_landing_folder(spark: SparkSession, landing: str, raw_zone: str, database: str,
                          warehouse_location: str | None = None, mode: str = "append",
                          external: bool = True,
                          schemas: dict[str, T.StructType] | None = None) -> DataFrame:
    """Land, register and load every CSV file of ``landing``; returns the landing status rows.

    ``mode`` is 'append' (the default: a re-run adds the rows again) or
    'overwrite'. Only files that landed are loaded. ``schemas`` gives types up
    front by dataset name, which saves reading the file to infer them. External tables live at ``<warehouse_location>/<table>``.
    """
    status = csv_folder.land_raw(spark, landing, raw_zone)
    landed = {row.file_name for row in status.where("status = 'ok'").collect()}
    datasets = csv_folder.load_datasets(spark, landing, schemas, landed)
    warehouse.ensure_database(spark, database, warehouse_location)
    for name, df in datasets.items():
        rows = normalize_column_names(df)
        table = table_name_py(name)
        location = f"{warehouse_location.rstrip('/')}/{table}" if (external and warehouse_location) else None
        warehouse.create_table_if_absent(spark, database, table, rows, location)
        warehouse.append_to_table(rows, database, table, mode)
    return status


def warehouse_driver_report(spark: SparkSession, database: str) -> DataFrame:
    """Hours and miles per driver from the stored drivers and timesheet tables."""
    drivers = warehouse.scan_table(spark, database, "drivers")
    timesheet = warehouse.scan_table(spark, database, "timesheet")
    report = driver_totals(drivers, timesheet)
    return report.select(F.col("driverId").cast("bigint"), "name", "hours_logged", "miles_logged")


def _fresh_database(spark: SparkSession, warehouse_dir: str | None, label: str) -> tuple[str, str]:
    root = warehouse_dir or new_work_dir(spark, label)
    db = f"wh_{uuid.uuid4().hex[:10]}"
    warehouse.ensure_database(spark, db, f"{root}/{db}.db")
    return db, root


def table_create_external(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Create an external ORC table from the timesheet's schema at a location, append, scan back."""
    db, root = _fresh_database(spark, warehouse_dir, "external")
    ts = read_table(spark, folder, "timesheet").select("driverId", "week", "hours_logged", "miles_logged")
    warehouse.create_table_if_absent(spark, db, "timesheet", ts, location=f"{root}/external/timesheet")
    warehouse.append_to_table(ts, db, "timesheet")
    return warehouse.scan_table(spark, db, "timesheet")


def table_create_managed(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Create a managed ORC table from the drivers' schema, append through the table, scan back."""
    db, _ = _fresh_database(spark, warehouse_dir, "managed")
    drivers = read_table(spark, folder, "drivers").select("driverId", "name", "location", "certified", "wage_plan")
    warehouse.create_table_if_absent(spark, db, "drivers", drivers)
    warehouse.append_to_table(drivers, db, "drivers")
    return warehouse.scan_table(spark, db, "drivers")


def orc_append(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Create the drivers table once and append the drivers twice; every row appears twice as often."""
    db, _ = _fresh_database(spark, warehouse_dir, "append")
    drivers = read_table(spark, folder, "drivers").select("driverId", "name", "location", "certified", "wage_plan")
    warehouse.create_table_if_absent(spark, db, "drivers", drivers)
    warehouse.append_to_table(drivers, db, "drivers")
    warehouse.append_to_table(drivers, db, "drivers")
    return warehouse.scan_table(spark, db, "drivers")


def table_scan(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the timesheet once to a fresh db.timesheet table and read it back, all columns."""
    db, _ = _fresh_database(spark, warehouse_dir, "scan")
    ts = read_table(spark, folder, "timesheet").select("driverId", "week", "hours_logged", "miles_logged")
    ts.write.format("orc").saveAsTable(f"{db}.timesheet")
    return warehouse.scan_table(spark, db, "timesheet")


TABLE_CREATE_EXTERNAL_SQL = "SELECT driverId, week, hours_logged, miles_logged FROM timesheet"
TABLE_SCAN_SQL = TABLE_CREATE_EXTERNAL_SQL
TABLE_CREATE_MANAGED_SQL = "SELECT driverId, name, location, certified, wage_plan FROM drivers"
ORC_APPEND_SQL = TABLE_CREATE_MANAGED_SQL + " UNION ALL " + TABLE_CREATE_MANAGED_SQL
