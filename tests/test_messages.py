"""Messages loaded into the warehouse, and checked against the archive. All messages are made up."""

import uuid
from datetime import datetime, timedelta

import pytest

from roadlake.streaming import messages, relay
from roadlake.streaming.files import run_until_caught_up

START = datetime(2026, 5, 1, 22)


@pytest.fixture()
def table(spark, tmp):
    database = f"messages_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp}/{database}'")
    spark.sql(f"CREATE TABLE {database}.sent (driverId BIGINT, eventId BIGINT, sent_at TIMESTAMP, day DATE) USING PARQUET PARTITIONED BY (day)")
    return f"{database}.sent"


def test_events_move_to_the_day_they_were_first_sent(spark, table):
    def merge(*rows):
        messages.merge_sent_events(spark, table, spark.createDataFrame(
            [(d, e, START + timedelta(hours=h)) for d, e, h in rows], "driverId long, eventId long, sent_at timestamp"))
        return sorted((r.driverId, r.eventId, (r.sent_at - START).total_seconds() / 3600, r.day.day) for r in spark.table(table).collect())

    assert merge((1, 1, 30), (1, 1, 31), (1, 2, 3)) == [(1, 1, 30, 3), (1, 2, 3, 2)]
    files = set(spark.table(table).where("day = '2026-05-02'").inputFiles())
    assert merge((1, 1, 0), (2, 1, 0), (1, 2, 9)) == [(1, 1, 0, 1), (1, 2, 3, 2), (2, 1, 0, 1)]
    assert set(spark.table(table).where("day = '2026-05-02'").inputFiles()) == files  # not written again
    # As after a merge that broke off: the event stands in its old day and in its new one.
    spark.sql(f"INSERT INTO {table} VALUES (1, 1, TIMESTAMP '2026-05-04 05:00:00', DATE '2026-05-04')")
    assert merge((1, 1, 0)) == [(1, 1, 0, 1), (1, 2, 3, 2), (2, 1, 0, 1)]


def test_lost_and_repeated_messages_are_reported_while_the_relay_runs(spark, tmp):
    found = []
    for step in range(3):  # each step is a restart, a day after the one before
        sent = [(0, 10 * step + k, START + timedelta(days=step, hours=-k)) for k in range(6)]
        copies = [(p, o, t + timedelta(minutes=m)) for p, o, t in sent for m in {0: [], 1: [5, 60], 2: [61], 3: [5, 90]}.get(o % 10, [0])]
        spark.createDataFrame(sent, "partition int, offset long, timestamp timestamp").write.mode("append").parquet(f"{tmp}/sent")
        spark.createDataFrame(copies, "partition int, offset long, archived_at timestamp").write.mode("append").parquet(f"{tmp}/log")
        streams = [spark.readStream.schema(f"partition int, offset bigint, {time} timestamp").parquet(f"{tmp}/{name}")
                   for name, time in (("sent", "timestamp"), ("log", "archived_at"))]
        run_until_caught_up(relay.start_reconciliation(*streams, f"{tmp}/report", f"{tmp}/ckpt"))
        found.append(sorted((r.offset, r.status, r.copies) for r in spark.read.parquet(f"{tmp}/report").collect()))
    first = [(0, "missing", 0), (1, "repeated", 2), (2, "missing", 0)]
    assert found == [[], first, first + [(10 + o, status, n) for o, status, n in first]]


def test_each_sending_is_held_against_the_copies_of_its_own_hour(spark, tmp):
    """Messages sent again, sent without a partition and copied without end, in one stateful step."""
    sent = [(0, 1, 0), (0, 1, 0), (0, 2, 0), (0, 2, 30), (None, 3, 0), (0, 4, 0), (0, 9, 2880)]
    copies = [(0, 1, 5), (0, 2, 10), (0, 2, 40), (None, 3, 0), *[(0, 4, m) for m in range(0, 300, 30)], (0, 9, 2880)]
    streams = []
    for name, rows, time in (("sent", sent, "timestamp"), ("log", copies, "archived_at")):
        schema = f"partition int, offset long, {time} timestamp"
        spark.createDataFrame([(p, o, START + timedelta(minutes=m)) for p, o, m in rows], schema).write.parquet(f"{tmp}/{name}")
        streams.append(spark.readStream.schema(schema).parquet(f"{tmp}/{name}"))
    query = run_until_caught_up(relay.start_reconciliation(*streams, f"{tmp}/report", f"{tmp}/ckpt"))
    found = sorted((r.offset, (r.published_at - START).seconds // 60, r.status, r.copies) for r in spark.read.parquet(f"{tmp}/report").collect())
    assert found == [(1, 0, "repeated", 2), (2, 0, "repeated", 2), (3, 0, "missing", 0), (4, 0, "repeated", 3)]
    assert len(query.lastProgress["stateOperators"]) == 1
