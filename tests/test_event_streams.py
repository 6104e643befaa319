"""Streams over arriving event files: the keyed table and alerts don't depend on grouping or restarts. Events are made up."""

import os
import random

import pytest

from frames import spark_rows
from roadlake.plans.keyed_jobs import new_event_table
from roadlake.sources import keyed
from roadlake.streaming import events
from roadlake.streaming.files import run_until_caught_up

HEADER = "eventId,driverId,driverName,eventTime,eventType,latitudeColumn,longitudeColumn,routeId,routeName,truckId"


@pytest.fixture()
def arrivals():
    """Lines of nine files in the order they arrive, some of them broken, with many events sent again."""
    pick = random.Random(5)
    files = []
    for k in range(9):
        lines = [f"{pick.randint(1, 6)},{pick.randint(1, 4)},{pick.choice(['', 'Ana', 'Bo'])},2026-05-0{k + 1} 10:00:00,"
                 f"{pick.choice(['', 'Overspeed', 'Hard Braking'])},,,7,{pick.choice(['', f'r{k}'])},900" for _ in range(7)]
        files.append([HEADER, *lines, "x,1,bad number,,,,,,,900", "too,few", ""])
    return files


def arrive(folder, arrivals, numbers):
    os.makedirs(folder, exist_ok=True)
    for k in numbers:
        name = f"{folder}/{'zyxwvutsr'[k]}.csv"  # names run against the order of arrival
        with open(f"{folder}/.new", "w") as out:
            out.write("\n".join(arrivals[k]))
        os.utime(f"{folder}/.new", (1_700_000_000 + k // 2, 1_700_000_000 + k // 2))
        os.rename(f"{folder}/.new", name)


def in_order(arrivals):
    """(file number, fields) of good lines by arrival, file name and line number."""
    for k in sorted(range(len(arrivals)), key=lambda k: (k // 2, "zyxwvutsr"[k])):
        for line in arrivals[k][1:8]:
            yield k, [field or None for field in line.split(",")]


@pytest.mark.parametrize("groups", [[range(9)], [[0, 1, 4], [2, 3], [5, 6, 7, 8]]])
def test_upserted_lines_follow_their_order(spark, tmp, arrivals, groups):
    table = new_event_table(spark, f"{tmp}/wh", buckets=2, version="line_order")
    for group in groups:  # in the second case, a file that is older than others comes after them
        arrive(f"{tmp}/in", arrivals, group)
        for _ in range(2):
            run_until_caught_up(events.start_keyed_upsert(spark, f"{tmp}/in", table, f"{tmp}/bad", f"{tmp}/ckpt", files_per_trigger=2))
    want = {}
    for _, (event, driver, name, time, kind, _, _, _, route, _) in in_order(arrivals):
        old = want.get(f"{driver}|{event}", (None,) * 4)
        want[f"{driver}|{event}"] = tuple(new or last for new, last in zip((name, time, kind, route), old))
    found = {r.rowkeyid: (r.driverName, r.eventTime, r.eventType, r.routeName) for r in keyed.scan(spark, table).collect()}
    assert found == want
    bad = events.quarantined_lines(spark, f"{tmp}/bad").collect()
    assert sorted(r.status for r in bad) == ["bad_number"] * 9 + ["field_count"] * 9 and {r.line_no for r in bad} == {9, 10}


def test_a_stream_goes_on_after_deliveries(spark, tmp, arrivals):
    table = new_event_table(spark, f"{tmp}/wh", buckets=2, version="line_order")
    arrive(f"{tmp}/in", arrivals, range(4))
    run_until_caught_up(events.start_keyed_upsert(spark, f"{tmp}/in", table, f"{tmp}/bad", f"{tmp}/ckpt"))
    before = spark_rows(keyed.scan(spark, table))
    # A new checkpoint reads all files again, into deliveries of their own.
    run_until_caught_up(events.start_keyed_upsert(spark, f"{tmp}/in", table, f"{tmp}/bad2", f"{tmp}/ckpt2"))
    assert spark_rows(keyed.scan(spark, table)) == before and keyed.deliveries(spark, table) == [0, 1]
    with pytest.raises(ValueError, match="version"):
        events.start_keyed_upsert(spark, f"{tmp}/in", new_event_table(spark, f"{tmp}/wh"), f"{tmp}/bad3", f"{tmp}/ckpt3")


def test_each_alert_comes_once(spark, tmp, arrivals):
    drivers = spark.createDataFrame([(1, "Ana", "N"), (1, "Ana", "N"), (2, "Bo", "Y"), (3, None, "N"), (4, "Di", None)], "driverId long, name string, certified string")
    seen = []
    for group in ([0, 1, 2], [3, 4], range(5, 9)):
        arrive(f"{tmp}/in", arrivals, group)
        for _ in range(2):
            run_until_caught_up(events.start_driver_alerts(spark, f"{tmp}/in", drivers, f"{tmp}/alerts", f"{tmp}/ckpt", files_per_trigger=1))
        seen.append(events.driver_alerts(spark, f"{tmp}/alerts").count())
    want = {}
    for k, (event, driver, _, _, kind, _, _, _, route, _) in in_order(arrivals):
        if driver in "13":
            want.setdefault((int(driver), int(event)), (kind, route, 1_700_000_000 + k // 2))
    found = events.driver_alerts(spark, f"{tmp}/alerts").collect()
    assert {(r.driverId, r.eventId): (r.eventType, r.routeName, int(r.arrived_at.timestamp())) for r in found} == want
    assert len(found) == len(want) == seen[-1] and 0 < seen[0] < seen[-1]
