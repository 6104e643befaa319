"""One warehouse table for a landing folder that keeps growing: each run loads only the files that are new.

The rows of a run form one partition of the table, and a second table records
the files of each run. A run counts once its files are recorded. If it breaks
off before, the next one replaces what it left behind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions.parsing import is_blank, split_csv_line
from roadlake.sources.csv_folder import CSV_READ_OPTIONS, csv_manifest, read_lines

LOAD = "load"


def files_table(name: str) -> str:
    """The table that records which files table ``name`` holds."""
    return f"{name}_files"


def last_load(spark: SparkSession, name: str) -> int:
    """The number of the last run that ended; 0 before the first."""
    parts = spark.sql(f"SHOW PARTITIONS {files_table(name)}").collect()
    return max((int(row[0].split("=")[1]) for row in parts), default=0)


def _by_header(spark: SparkSession, paths: list[str]) -> list[tuple[list[str], list[str]]]:
    """Column names, with '_' for '-', and the files that have them in this order. All files are read in one job."""
    lines = read_lines(spark, paths, F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    first = lines.where(~is_blank(F.col("value"))).groupBy("path").agg(F.min_by("value", "place").alias("header"))
    names = F.transform(split_csv_line(F.col("header")), lambda name: F.replace(name, F.lit("-"), F.lit("_")))
    found = [(row.names, sorted(row.paths)) for row in first.groupBy(names.alias("names")).agg(F.collect_list("path").alias("paths")).collect()]
    for header, files in found:
        if None in header or len({name.lower() for name in header}) < len(header):
            raise ValueError(f"{files[0]} has columns without a name or with the same one: {header}")
    return sorted(found, key=lambda group: group[1])


def _new_columns(spark: SparkSession, groups: list[tuple[list[str], list[str]]], known: set[str]) -> dict[str, T.DataType]:
    """Columns that are not ``known``, with types inferred from their values; text where files disagree."""
    types: dict[str, T.DataType] = {}
    for names, paths in groups:
        if any(name.lower() not in known for name in names):
            inferred = spark.read.options(**CSV_READ_OPTIONS, inferSchema="true").csv(paths).schema
            for name, field in zip(names, inferred, strict=True):
                if name.lower() not in known:
                    same = next((other for other in types if other.lower() == name.lower()), name)
                    types[same] = field.dataType if types.get(same, field.dataType) == field.dataType else T.StringType()
    return types


def load_new_files(spark: SparkSession, landing: str, name: str, schema: T.StructType) -> list[str]:
    """Load the CSV files of ``landing`` that table ``name`` does not hold yet; returns their names.

    The table is created with the columns of ``schema`` if it does not exist.
    Columns are matched by name whatever their order and case. One that a file
    lacks is null, and one that the table lacks is added to it, without writing
    stored rows anew. A file is known by its name, so a change to a loaded file
    is not seen. A line or value that doesn't fit fails the run, and none of its
    files counts as loaded. One run at a time may write to a table.
    """
    files = files_table(name)
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}, {LOAD} INT) USING ORC PARTITIONED BY ({LOAD})")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {files} (file_name STRING, {LOAD} INT) USING ORC PARTITIONED BY ({LOAD})")
    new = csv_manifest(spark, landing).select("file_name", "path").join(spark.table(files), "file_name", "left_anti").collect()
    if not new:
        return []

    groups = _by_header(spark, [row.path for row in new])
    added = _new_columns(spark, groups, {column.lower() for column in spark.table(name).columns})
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{column}` {kind.simpleString()}' for column, kind in added.items())})")
    stored = [field for field in spark.table(name).schema if field.name != LOAD]
    types = {field.name.lower(): field.dataType for field in stored}

    def read(names: list[str], paths: list[str]) -> DataFrame:
        types_here = T.StructType([T.StructField(column.lower(), types[column.lower()]) for column in names])
        rows = spark.read.options(**CSV_READ_OPTIONS, mode="FAILFAST").schema(types_here).csv(paths)
        held = set(rows.columns)
        return rows.select(*[(F.col(f"`{f.name.lower()}`") if f.name.lower() in held else F.lit(None).cast(f.dataType)).alias(f.name) for f in stored])

    load = last_load(spark, name) + 1
    rows = reduce(DataFrame.union, [read(*group) for group in groups])
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({LOAD} = {load}) SELECT * FROM {{rows}}", rows=rows)
    names = spark.createDataFrame([(row.file_name,) for row in new], "file_name string").coalesce(1)
    spark.sql(f"INSERT OVERWRITE TABLE {files} PARTITION ({LOAD} = {load}) SELECT * FROM {{names}}", names=names)
    return sorted(row.file_name for row in new)


def loaded_rows(spark: SparkSession, name: str) -> DataFrame:
    """The rows of all runs that ended."""
    return spark.table(name).where(F.col(LOAD) <= last_load(spark, name)).drop(LOAD)
