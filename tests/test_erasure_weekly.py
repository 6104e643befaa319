"""Erasing a driver from all stores, and weekly files that replace a table's partitions. Files and rows are made up."""

import glob
import os
import re

import pyarrow.orc as orc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadlake.plans import erasure
from roadlake.session import partition_overwrite
from roadlake.sources import weekly


def stored_text(folder):
    """All that the files below ``folder`` hold, table by table."""
    for path in glob.glob(f"{folder}/**/*", recursive=True):
        if os.path.isfile(path) and not path.endswith(".crc"):
            if path.endswith(".parquet"):
                yield path, [row for row in pq.ParquetFile(path).read().to_pylist()]
            elif path.endswith(".orc"):
                yield path, orc.ORCFile(path).read().to_pylist()
            else:
                with open(path, encoding="utf-8", errors="replace") as lines:
                    yield path, lines.read().splitlines()


def test_no_stored_file_holds_an_erased_driver(spark, small, tmp):
    driver = 78
    stores = erasure.driver_stores("erase_me", *erasure.store_fleet(spark, small, "erase_me", tmp), driver)
    kept = {s.name: spark.table(s.table).where(~F.coalesce(s.matches, F.lit(False))).count() for s in stores}
    first = {r.store: r for r in erasure.erase(spark, stores).collect()}
    assert all(first[name].rows_removed > 0 for name in ("drivers", "keyed_events"))
    assert first["landed_files"].rows_kept == kept["landed_files"]
    again = {r.store: (r.rows_removed, r.rows_kept) for r in erasure.erase(spark, stores).collect()}
    assert again == {name: (0, row.rows_kept) for name, row in first.items()}
    assert {s.name: spark.table(s.table).count() for s in stores} == kept

    searched = 0
    for path, rows in stored_text(tmp):
        for row in rows:
            searched += 1
            if isinstance(row, dict):
                assert driver not in (row.get("driverId"), row.get("cf:driverId")), path
            elif "message_archive" in path:
                assert not re.search(rf'driverId\\*"\s*:\s*\\*"?{driver}(?!\d)', row), path
            else:
                assert not re.match(rf'"?[^,"]*"?,"?{driver}"?(,|$)', row), path
    assert searched > sum(kept.values()) / 2


def test_partitions_left_empty_or_null(spark, tmp):
    rows = [(1, "a'b\\", 1), (2, "a'b\\", 1), (1, "gone", 2), (1, None, 3), (2, None, 3), (None, "kept", 4)]
    spark.sql(f"CREATE DATABASE parts LOCATION '{tmp}/parts.db'")
    spark.createDataFrame(rows, "driverId int, note string, day int").write.partitionBy("note", "day").saveAsTable("parts.t")
    before = {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{tmp}/parts.db/t/note=kept/*/*.parquet")}
    erasure.delete_rows(spark, "parts.t", F.col("driverId") == 1)
    assert sorted(map(tuple, spark.table("parts.t").collect()), key=str) == [(2, "a'b\\", 1), (2, None, 3), (None, "kept", 4)]
    assert before == {path: os.stat(path).st_mtime_ns for path in before} and before


def write(path, lines):
    path.write_text("driverId,week,hours-logged,miles-logged\n" + "\n".join(lines) + "\n")
    return str(path)


@pytest.fixture()
def table(spark, tmp_path):
    name = f"weekly_{abs(hash(str(tmp_path)))}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/wh'")
    return f"{name}.timesheet"


def load(spark, table, *paths):
    return {r.file: (r.status, r.rows) for r in weekly.load_partition_files(spark, list(paths), table).collect()}


def test_weeks_are_replaced_whole_or_not_at_all(spark, table, tmp_path):
    one, two = write(tmp_path / "w1.csv", ["1,1,10,100", "1,1,10,100", ",1,,"]), write(tmp_path / "w2.csv", ["1,2,20,200"])
    assert load(spark, table, one, two) == {"w1.csv": ("loaded", 3), "w2.csv": ("loaded", 1)}
    fixed, bad = write(tmp_path / "w1-fixed.csv", ["1,1,0,100"]), write(tmp_path / "w2-bad.csv", ["1,2,0,0", "1,2,many,0"])
    short, header = write(tmp_path / "short.csv", ["1,2,5"]), tmp_path / "header.csv"
    header.write_text("driverId,week,miles-logged,hours-logged\n1,2,3,4\n")
    for _ in range(2):
        assert load(spark, table, fixed, bad, short, str(header)) == {
            "w1-fixed.csv": ("loaded", 1), "w2-bad.csv": ("refused", 2), "short.csv": ("refused", 1), "header.csv": ("refused", 0)}
        assert sorted(map(tuple, spark.table(table).select("driverId", "week", "hours_logged", "miles_logged").collect())) == [(1, 1, 0, 100), (1, 2, 20, 200)]
    os.utime(one, (1, 1))
    assert load(spark, table, one, fixed) == {"w1.csv": ("superseded", 3), "w1-fixed.csv": ("loaded", 1)}


def test_a_failed_write_changes_nothing(spark, table, tmp_path):
    load(spark, table, write(tmp_path / "w1.csv", ["1,1,10,100"]))
    rows = spark.table(table).withColumn("hours_logged", F.raise_error(F.lit("broken off on purpose")).cast("int"))
    with partition_overwrite(spark), pytest.raises(Exception, match="broken off"):
        rows.write.insertInto(table, overwrite=True)
    assert spark.table(table).count() == 1
