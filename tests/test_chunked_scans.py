"""Chunked ordered scans with tiny chunks, against a direct computation."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from changeflow.operators.ordered import next_in_order, number_rows, running_max_before
from changeflow.operators.progress import consumer_lag

T0 = dt.datetime(2026, 6, 1)


@pytest.fixture(scope="module")
def records(spark):
    rng = random.Random(11)
    rows = []
    for p in range(3):
        offsets = sorted(rng.sample(range(200), 60))
        for o in offsets:
            rows.append(("t", p, o, T0 + dt.timedelta(seconds=rng.randrange(0, 5000))))
    rows += rows[:10]  # copies of a few records
    return rows


@pytest.mark.parametrize("chunk", [1, 3, 16, 1 << 20])
def test_running_max_before(spark, records, chunk):
    df = spark.createDataFrame(records, "topic string, partition int, offset bigint, ts timestamp").dropDuplicates()
    got = {(r["partition"], r["offset"]): r["ahead"] for r in running_max_before(df, ["topic", "partition"], "offset", "ts", "ahead", chunk).collect()}
    want = {}
    by_part = defaultdict(list)
    for t, p, o, ts in set(records):
        by_part[p].append((o, ts))
    for p, rs in by_part.items():
        ahead = None
        for o, ts in sorted(rs):
            want[(p, o)] = ahead
            ahead = ts if ahead is None else max(ahead, ts)
    assert got == want


@pytest.mark.parametrize("chunk", [1, 5, 1 << 20])
def test_number_rows(spark, records, chunk):
    rows = sorted(set(records))
    df = spark.createDataFrame(
        [(p % 2, o, p) for _, p, o, _ in rows], "grp int, source_offset bigint, source_partition int"
    )
    got = {(r["source_partition"], r["source_offset"]): (r["grp"], r["n"]) for r in number_rows(df, ["grp"], ["source_offset", "source_partition"], "source_offset", "n", chunk).collect()}
    want = {}
    by_grp = defaultdict(list)
    for _, p, o, _ in rows:
        by_grp[p % 2].append((o, p))
    for g, items in by_grp.items():
        for i, (o, p) in enumerate(sorted(items)):
            want[(p, o)] = (g, i)
    assert got == want


@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
def test_consumer_lag_chunks(spark, records, chunk):
    logs = spark.createDataFrame(records, "topic string, partition int, offset bigint, ts timestamp")
    positions = spark.createDataFrame(
        [("g1", "t", 0, 0), ("g1", "t", 1, 100), ("g2", "t", 1, 57), ("g2", "t", 2, 500), ("g3", "t", 9, 3)],
        "group_id string, topic string, partition_id int, topic_offset bigint",
    )
    got = {(r["group_id"], r["partition_id"]): (r["end_offset"], r["pending"]) for r in consumer_lag(positions, logs, chunk).collect()}
    offs = defaultdict(set)
    for t, p, o, _ in records:
        offs[p].add(o)
    want = {}
    for g, _, p, pos in positions.collect():
        o = offs.get(p, set())
        want[(g, p)] = (max(o) + 1 if o else None, sum(1 for x in o if x >= pos))
    assert got == want


@pytest.mark.parametrize("chunk", [1, 4, 1 << 20])
def test_next_in_order(spark, records, chunk):
    rows = sorted(set((p, o) for _, p, o, _ in records))
    df = spark.createDataFrame([(o % 3, o, p) for p, o in rows], "grp int, offset bigint, partition int")
    got = {(r["grp"], r["offset"], r["partition"]): None if r["nxt"] is None else tuple(r["nxt"]) for r in next_in_order(df, ["grp"], ["offset", "partition"], "offset", "nxt", chunk).collect()}
    want = {}
    by_grp = defaultdict(list)
    for p, o in rows:
        by_grp[o % 3].append((o, p))
    for g, items in by_grp.items():
        items.sort()
        for i, (o, p) in enumerate(items):
            want[(g, o, p)] = items[i + 1] if i + 1 < len(items) else None
    assert got == want
