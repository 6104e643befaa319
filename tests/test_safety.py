"""Events near each other, driver groups and misspelt names, against plain versions. Small rows are made up."""

import math
import os
import random
import time
import unicodedata

import pytest
from pyspark.sql import functions as F

from frames import diff_rows, duck_connection, duck_rows, spark_rows
from roadlake.operators import safety
from roadlake.plans import table_jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["events_nearby", "driver_group_safety"])
def test_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got, want = spark_rows(getattr(table_jobs, name)(spark, path)), duck_rows(duck_connection(path), getattr(safety, f"{name.upper()}_SQL"))
    assert got == want, diff_rows(got, want)


def test_events_meet_across_the_date_line_and_at_the_poles(spark):
    places = [(10, 179.999), (10, -179.999), (89.999, 0), (89.999, 90), (-90, 5), (-90, -100), (0, 0.001), (0, 0), (91, 0), (None, 4), (10, 179.9)]
    pick = random.Random(1)
    places += [(45 + pick.random() / 20, 7 + pick.random() / 20) for _ in range(150)] * 2
    rows = [(k, *(None if x is None else float(x) for x in place)) for k, place in enumerate(places)]

    def km(a, b):
        a, b, c, d = map(math.radians, (*a, *b))
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2)))

    good = {k: place for k, *place in rows if place[0] is not None and abs(place[0]) <= 90 and place != [0, 0]}
    want = {k: sum(km(place, other) <= 1 for other in good.values()) - 1 for k, place in good.items()}
    frame = spark.createDataFrame(rows + rows[:3], "eventId long, latitudeColumn double, longitudeColumn double")
    found = {r.eventId: r.events_nearby for r in safety.events_nearby(frame).collect()}
    assert found == want and found[0] == found[2] == found[4] == 1 and sum(found.values()) % 2 == 0


def test_many_events_in_one_place_are_not_paired(spark):
    """40,000 made-up events within 300 m make 1.6 billion pairs."""
    n = 40_000
    events = spark.range(n).select(F.col("id").alias("eventId"), (45 + F.col("id") % 200 / 1e5).alias("latitudeColumn"),
                                   (7 + F.floor(F.col("id") / 200) / 1e5).alias("longitudeColumn"))
    start = time.monotonic()
    assert safety.events_nearby(events).groupBy("events_nearby").count().collect() == [(n - 1, n)]
    assert time.monotonic() - start < 60


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_names_match_all_pairs(spark):
    pick = random.Random(2)

    def spoilt(name):
        letters = list(name)
        for _ in range(pick.randint(0, 3)):
            k = pick.randrange(len(letters) + 1)
            letters[k:k + pick.randint(0, 1)] = pick.choice(["", "x", "é", " "])
        return "".join(letters)

    names = ["Ana Lee", "Ana Leo", "Bo", "Chloé Coldwater", "Łukasz Fairholt", "Łukasz  FAIRHOLT", "Grace Oyelaran", "X", "", None, " "]
    drivers = [(k, name) for k, name in enumerate(names)] + [(0, "Ana Lee")]
    events = [(k, 100 + k % 7, unicodedata.normalize("NFD", spoilt(pick.choice(names[:8])))) for k in range(200)] + [(900, 1, "Ana Lee"), (901, 100, None), (902, 100, " ")]

    def plain(name):
        return " ".join(unicodedata.normalize("NFC", name or "").split()).lower()

    want, counts = set(), {}
    for event, driver, name in events:
        if driver >= 100 and plain(name):
            counts.setdefault((driver, plain(name)), set()).add(event)
    for (driver, name), own in counts.items():
        near = [(_edits(name, plain(other)), listed) for listed, other in drivers if plain(other)]
        least = min(near)[0]
        want |= {(driver, name, listed, least, len(own)) for edits, listed in near if edits == least <= 2}
    found = safety.unknown_driver_names(spark.createDataFrame(events + events[:5], "eventId long, driverId long, driverName string"),
                                        spark.createDataFrame(drivers, "driverId long, name string")).collect()
    assert sorted(map(tuple, found)) == sorted(want) and {row[3] for row in want} == {0, 1, 2}
