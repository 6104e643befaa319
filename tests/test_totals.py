"""Totals kept up to date from changes equal those added up anew. All rows are made up."""

import uuid

import pytest

from frames import spark_rows
from roadlake.operators.reports import driver_totals
from roadlake.sources import totals

TIMESHEET = "driverId long, week int, hours_logged int, miles_logged int"


@pytest.fixture()
def name(spark, tmp):
    database = f"totals_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp}/{database}'")
    totals.create_totals(spark, f"{database}.totals")
    return f"{database}.totals"


def test_totals_after_every_change(spark, name):
    drivers = {1: [(1, "a"), (1, "a"), (1, "b")], 2: [(2, None)], 3: [(3, "c")]}
    weeks = {1: [(1, 1, 5, None), (1, 1, 5, None), (2, 1, None, 7), (None, 1, 9, 9)], 2: [(1, 2, 1, None), (4, 2, 3, 3)]}

    def check():
        people = spark.createDataFrame(sum(drivers.values(), []), "driverId long, name string")
        assert spark_rows(totals.stored_totals(spark, name)) == spark_rows(driver_totals(people, spark.createDataFrame(sum(weeks.values(), []), TIMESHEET)))

    assert totals.stored_totals(spark, name).isEmpty()
    assert totals.take_in_weeks(spark, name, "first", spark.createDataFrame(weeks[1] + weeks[2], TIMESHEET))
    assert totals.take_in_drivers(spark, name, "drivers", spark.createDataFrame(sum(drivers.values(), []), "driverId long, name string"))
    check()
    weeks[1] = [(2, 1, 0, None), (3, 1, 2, 2)]  # driver 1 has no row in this week any more
    assert totals.take_in_weeks(spark, name, "week 1 again", spark.createDataFrame(weeks[1], TIMESHEET))
    check()
    drivers[1], drivers[4] = [(1, "it's new")], [(4, "d")]
    assert totals.take_in_drivers(spark, name, "it's renamed", spark.createDataFrame(drivers[1] + drivers[4], "driverId long, name string"))
    check()
    assert not totals.take_in_drivers(spark, name, "it's renamed", spark.createDataFrame([(1, "x")], "driverId long, name string"))
    assert not totals.take_in_weeks(spark, name, "first", spark.createDataFrame([(1, 1, 99, 99)], TIMESHEET))
    check()


def test_a_change_that_broke_off_is_finished(spark, name, monkeypatch):
    rows = spark.createDataFrame([(1, 1, 5, 6)], TIMESHEET)
    totals.take_in_drivers(spark, name, "drivers", spark.createDataFrame([(1, "a")], "driverId long, name string"))
    save, calls = totals._save, []

    def fail_after_first(*args):
        if calls:
            raise RuntimeError("lost")
        calls.append(save(*args))
    monkeypatch.setattr(totals, "_save", fail_after_first)
    with pytest.raises(RuntimeError):
        totals.take_in_weeks(spark, name, "week 1", rows)
    monkeypatch.setattr(totals, "_save", save)
    with pytest.raises(ValueError, match="broke off"):
        totals.take_in_weeks(spark, name, "week 2", rows)
    assert totals.take_in_weeks(spark, name, "week 1", rows)
    assert totals.take_in_weeks(spark, name, "week 1 again", spark.createDataFrame([(1, 1, 1, None)], TIMESHEET))
    assert spark_rows(totals.stored_totals(spark, name)) == [(1, "a", 1, None)]
