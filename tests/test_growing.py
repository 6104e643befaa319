"""A landing folder that keeps growing, loaded run by run into one table. All files are made up."""

import os

import pytest
from pyspark.sql import types as T

from roadlake.sources import growing

SCHEMA = T.StructType([T.StructField("driverId", T.LongType()), T.StructField("miles_logged", T.IntegerType())])


@pytest.fixture()
def table(spark, tmp):
    os.makedirs(f"{tmp}/land")
    name = "grow_" + os.path.basename(tmp).replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp}/{name}.db'")
    return f"{name}.miles"


def put(tmp, name, text):
    with open(f"{tmp}/land/{name}", "w") as out:
        out.write(text)


def rows(spark, table):
    return sorted((tuple(r) for r in growing.loaded_rows(spark, table).collect()), key=str)


def stored_files(tmp):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, files in os.walk(tmp) for f in files if f.endswith(".orc")}


def test_runs_load_new_files_only(spark, tmp, table):
    assert growing.load_new_files(spark, f"{tmp}/land", table, SCHEMA) == []
    put(tmp, "a.csv", "driverId,miles-logged\n1,10\n1,10\n")
    put(tmp, "b c+d.csv", "\nmiles-logged,driverId\n20,2\n,3\n")
    assert growing.load_new_files(spark, f"{tmp}/land", table, SCHEMA) == ["a.csv", "b c+d.csv"]
    assert rows(spark, table) == [(1, 10), (1, 10), (2, 20), (3, None)]
    before = stored_files(tmp)
    put(tmp, "c.csv", "DriverID,app-version\n4,2.5\n")
    put(tmp, "d.csv", "app-version,driverId\n")
    assert growing.load_new_files(spark, f"{tmp}/land", table, SCHEMA) == ["c.csv", "d.csv"]
    assert growing.load_new_files(spark, f"{tmp}/land", table, SCHEMA) == []
    assert growing.loaded_rows(spark, table).columns == ["driverId", "miles_logged", "app_version"]
    assert {r[:2] for r in rows(spark, table)} == {(1, 10), (2, 20), (3, None), (4, None)} and len(rows(spark, table)) == 5
    assert before.items() <= stored_files(tmp).items()


def test_a_broken_run_is_repeated(spark, tmp, table):
    put(tmp, "a.csv", "driverId,miles-logged\n1,10\n")
    growing.load_new_files(spark, f"{tmp}/land", table, SCHEMA)
    # What a run leaves that stored its rows but ended before it recorded its files.
    spark.sql(f"INSERT INTO {table} PARTITION (load = 2) VALUES (2, 20)")
    assert rows(spark, table) == [(1, 10)]
    put(tmp, "b.csv", "driverId,miles-logged\n2,20\n")
    put(tmp, "bad.csv", "driverId,miles-logged\n3,many\n")
    with pytest.raises(Exception, match="MALFORMED"):
        growing.load_new_files(spark, f"{tmp}/land", table, SCHEMA)
    assert rows(spark, table) == [(1, 10)]
    put(tmp, "bad.csv", "driverId,miles-logged\n3,30\n")
    assert growing.load_new_files(spark, f"{tmp}/land", table, SCHEMA) == ["b.csv", "bad.csv"]
    assert rows(spark, table) == [(1, 10), (2, 20), (3, 30)]


def test_columns_with_one_name_are_refused(spark, tmp, table):
    put(tmp, "a.csv", "driverId,app-version,app_version\n1,1,1\n")
    with pytest.raises(ValueError, match="same one"):
        growing.load_new_files(spark, f"{tmp}/land", table, SCHEMA)
