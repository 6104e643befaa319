"""Personal data in texts with very many matches, all of them made up for the test."""

import time

from roadlake.llm import sanitise


def test_many_matches_take_seconds(spark):
    numbers = " x ".join(str(10_000 + k) for k in range(130_000))
    addresses = " ".join(f"user{k}@example.org" for k in range(20_000))
    cards = "é " + ", ".join(["4111 1111 1111 1111"] * 10_000)
    frame = spark.createDataFrame([(1, numbers), (2, addresses), (3, cards)], "doc_id long, text string").repartition(3)
    start = time.time()
    masked = {r.doc_id: r.text for r in sanitise.sanitise(frame).collect()}
    assert time.time() - start < 60
    assert masked == {1: numbers, 2: " ".join(["<email>"] * 20_000), 3: "é " + ", ".join(["<card>"] * 10_000)}
