"""A warehouse table whose partitions are replaced file by file: each week's file takes the place of the week's earlier rows."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions.columns import normalize_column_names
from roadlake.session import partition_overwrite
from roadlake.sources.csv_folder import CSV_READ_OPTIONS

log = logging.getLogger(__name__)

#: Columns of a timesheet file, in the order and with the names of its header.
TIMESHEET_SCHEMA = T.StructType([
    T.StructField("driverId", T.LongType()), T.StructField("week", T.IntegerType()),
    T.StructField("hours-logged", T.IntegerType()), T.StructField("miles-logged", T.IntegerType()),
])
_MISFIT = "_misfit"


def create_partitioned_table(spark: SparkSession, name: str, schema: T.StructType, by: str) -> None:
    """Create the ORC table ``name`` for files of ``schema``, divided by the column ``by``, if it does not exist."""
    if not spark.catalog.tableExists(name):
        fields = ", ".join(f"`{f.name.replace('-', '_')}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {name} ({fields}) USING ORC PARTITIONED BY (`{by}`)")


def _read(spark: SparkSession, paths: list[str], schema: T.StructType, mode: str) -> DataFrame:
    marked = T.StructType([*schema.fields, T.StructField(_MISFIT, T.StringType())])
    rows = spark.read.options(**CSV_READ_OPTIONS, mode=mode, columnNameOfCorruptRecord=_MISFIT, enforceSchema="false",
                              columnPruning="false").schema(marked).csv(paths)
    return normalize_column_names(rows).withColumn("_file", F.col("_metadata.file_path")).withColumn("_time", F.col("_metadata.file_modification_time"))


def _checked(spark: SparkSession, paths: list[str], schema: T.StructType, by: str) -> list[DataFrame]:
    """For each file and value of ``by``, its rows and those that don't fit; a file that can't be read has one that doesn't."""
    try:
        rows = _read(spark, paths, schema, "PERMISSIVE")
        # The reader converts, and so checks, only columns that are used: the digest uses all.
        counts = rows.groupBy("_file", "_time", by).agg(F.count("*").alias("rows"), F.count(_MISFIT).alias("misfits"),
                                                        F.bit_xor(F.xxhash64(*rows.columns[:len(schema)])).alias("digest"))
        return [spark.createDataFrame(counts.collect(), counts.schema).drop("digest")]  # one row for each file, as a rule
    except AnalysisException:
        raise
    except Exception as error:  # one header that doesn't fit fails the whole read, so the file is looked for in halves
        if len(paths) > 1:
            half = len(paths) // 2
            return _checked(spark, paths[:half], schema, by) + _checked(spark, paths[half:], schema, by)
        log.warning("%s cannot be read: %s", paths[0], error)
        return [spark.createDataFrame([(paths[0], None, None, 0, 1)], f"_file string, _time timestamp, {by} int, rows long, misfits long")]


def load_partition_files(spark: SparkSession, paths: list[str], name: str, schema: T.StructType = TIMESHEET_SCHEMA, by: str = "week") -> DataFrame:
    """Load CSV files with declared types into table ``name``; returns (file, status, rows).

    Rows replace all earlier ones with the same value of ``by``. A file with a
    header, line or value that doesn't fit is 'refused' whole and changes
    nothing. If several files bring one week, the latest counts, by time and
    name, and others are 'superseded' when nothing of them is loaded. All files
    are checked in one job and written in one more, in which weeks change
    together or, if it fails, not at all.
    """
    create_partitioned_table(spark, name, schema, by)
    counts = reduce(DataFrame.unionByName, _checked(spark, paths, schema, by))
    fitting = counts.groupBy("_file").agg(F.sum("misfits").alias("bad")).where("bad = 0").select("_file")
    latest = counts.join(fitting, "_file").groupBy(by).agg(F.max_by("_file", F.struct("_time", "_file")).alias("_file"))
    files = counts.groupBy("_file").agg(F.sum("misfits").alias("bad"), F.sum("rows").alias("rows"))
    loaded = files.join(latest.select("_file", F.lit(True).alias("loaded")).distinct(), "_file", "left")
    status = F.when(F.col("bad") > 0, "refused").when(F.col("loaded"), "loaded").otherwise("superseded")
    report = [tuple(row) for row in loaded.select(F.regexp_extract("_file", "[^/]*$", 0), status, "rows").collect()]
    wanted = [row["_file"] for row in loaded.where("loaded").collect()]
    if wanted:
        rows = _read(spark, wanted, schema, "FAILFAST").join(F.broadcast(latest), ["_file", by])
        with partition_overwrite(spark):
            rows.select(*[f"`{c}`" for c in spark.table(name).columns]).repartition(by).write.insertInto(name, overwrite=True)
    return spark.createDataFrame(report, "file string, status string, rows long")
