"""Rows that share a doc_id but not the text, made up for the test."""

from roadlake.llm import shingle_join


def test_a_clean_text_stays_beside_a_near_copy(spark):
    words = [f"w{k}" for k in range(200)]
    rows = [(1, " ".join(words)), (2, " ".join([*words, "more"])), (2, "a text of its own with some words"), (None, " ".join(words)), (3, None)]
    left = shingle_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[0], *rows[2:]], key=str)
