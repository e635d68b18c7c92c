"""Tables that grow, streams that restart, and messages at the edge of what JSON allows. All records are made up for the tests."""

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from changeflow.functions.json import with_parsed_object
from changeflow.operators import envelopes as E
from changeflow.plans import feed, splitter
from changeflow.schemas import LEDGER_SCHEMA, LOG_SCHEMA
from changeflow.session import new_output_dir
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.sinks.positions import StoredPositions

AT = datetime(2026, 6, 1, tzinfo=timezone.utc)
LONG = "123456789012345678901234567890123456789012"
LONG_DECIMAL = "-12345678901234567890123456789012345.123456789012345678901234567890"


def message(i, data='{"id":1}'):
    return f'{{"table":"t_province","type":"insert","ts":1780272000,"data":{data}}}'


def write_feed(spark, folder, offsets, name, data='{"id":1}'):
    rows = [("k", message(o, data), "shop_binlog", 0, o, AT) for o in offsets]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_keyed_table_grows_with_its_rows(spark):
    rows = spark.range(100_000).select(F.col("id").cast("string").alias("k"), F.lit(1).cast("bigint").alias("o"), "id", F.lit("movies:2026").alias("p"))
    make = lambda name: KeyedTable(spark, new_output_dir(spark, name), ["k"], ["o"], ["id"], partition_column="p", rows_per_bucket=1000)
    grown, whole = make("grown"), make("whole")
    grown.upsert(rows.where("id < 10"))
    grown.upsert(rows.where("id >= 10"))
    whole.upsert(rows)
    buckets = lambda t: t._manifest(t.version()).select("_b").distinct().count()
    assert buckets(grown) == buckets(whole) == 128
    assert grown.read().select("k", "id", "p").exceptAll(whole.read().select("k", "id", "p")).count() == 0 and grown.read().count() == 100_000


def test_old_versions_are_removed(spark):
    table = KeyedTable(spark, new_output_dir(spark, "pruned"), ["k"], ["o"], ["v"], num_buckets=2)
    for o in range(6):
        table.upsert(spark.createDataFrame([(str(o % 3), o, o)], "k string, o bigint, v int"))
    assert table.remove_old_versions(keep=3) == [4, 5, 6]
    assert sorted((r["k"], r["v"]) for r in table.read().collect()) == [("0", 3), ("1", 4), ("2", 5)]


@pytest.mark.parametrize("text,accepted", [('{"a":1},5] trailing', False), ('{"a":1},0', False), (' {"a":1} \n', True), ('{"a":1}{"b":2}', False), (f'{{"a":{LONG}.1.2}}', False)])
def test_exactly_one_object(spark, text, accepted):
    parsed = with_parsed_object(spark.createDataFrame([(text,)], "t string"), "t", "o")
    assert parsed.where("o is not null").count() == int(accepted)


def test_long_numbers_keep_their_digits(spark):
    image = f'{{"id":{LONG},"price":{LONG_DECIMAL},"text":"{LONG}, \\"{LONG}\\"","deep":[{{"x":{LONG}}}]}}'
    rows = spark.createDataFrame([("k", message(0, image), "shop_binlog", 0, 0, AT)], LOG_SCHEMA)
    row = E.parse_envelopes(rows).select(E.forwarded_value().alias("v"), E.row_id(F.col("_data")).alias("id")).first()
    assert row["id"] == LONG and f'"id":{LONG},' in row["v"] and f'"price":{LONG_DECIMAL}' in row["v"]
    assert f'"x":{LONG}}}' in row["v"] and f'"text":"{LONG}, \\"{LONG}\\""' in row["v"]


def test_planning_starts_no_job(spark):
    records = spark.createDataFrame([("k", message(0), "shop_binlog", 0, 0, AT)], LOG_SCHEMA).dropDuplicates(["partition", "offset"])
    spark.sparkContext.setJobGroup("planning", "")
    try:
        E.parse_envelopes(records)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_data_that_is_no_object_is_parsed_and_quarantined(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_feed(spark, folder, [0], "change_log.parquet", "[1]")
    assert [r["data_json"] for r in feed.parse_change_envelopes(spark, folder).collect()] == ["[1]"]
    assert [r["reason"] for r in feed.quarantine_bad_changes(spark, folder).collect()] == ["bad_data"]
    assert feed.change_counts_per_minute(spark, folder).first()["changes"] == 1
    assert feed.delivery_delay_percentiles(spark, folder).first()["n"] == 1


def test_copies_in_different_batches_count_once(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for offsets in ([0, 1], [1, 2]):
        write_feed(spark, folder, offsets, "change_log.parquet")
    for module in (feed, splitter):
        monkeypatch.setattr(module, "MAX_FILES_PER_BATCH", 1)
        monkeypatch.setattr(module, "stream_source_path", lambda d, n: f"{d}/{n}.parquet")
    assert sorted(r["source_offset"] for r in splitter.split_province_changes(spark, folder).collect()) == [0, 1, 2]
    assert sorted(r["offset"] for r in feed.archive_topic_records(spark, folder).collect()) == [0, 1, 2]
    assert [r["changes"] for r in feed.change_counts_per_minute(spark, folder).collect()] == [3]


def test_stored_positions_tell_copies_from_late_records(spark):
    root = new_output_dir(spark, "positions")
    batches = [[0, 1, 40_000], [1, 2, 5], [3, 40_000, 5, 70_000], [4, 3], [0, 4, 6]]
    stored = set()
    for number, offsets in enumerate(batches):
        for _ in range(2):  # every batch runs twice, the second time in a new process
            positions = StoredPositions(spark, root, merge_every=2)
            records = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset bigint")
            found = {r["offset"]: r["is_stored"] for r in positions.mark(records, number).collect()}
            assert found == {o: o in stored for o in offsets}
            positions.add(records.where(F.col("offset").isin([o for o in offsets if o not in stored])), number)
        stored |= set(offsets)


def test_restart_from_the_ledger_keeps_the_positions(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_feed(spark, folder, range(3, 8), "change_log.parquet")
    saved = [("splitter-00", "shop_binlog", 0, 5, 1, AT)]
    spark.createDataFrame(saved, "group_id string, topic string, partition_id int, topic_offset bigint, batch_id bigint, saved_at timestamp").write.parquet(f"{folder}/offset_ledger.parquet")
    monkeypatch.setattr(splitter, "stream_source_path", lambda d, n: f"{d}/{n}.parquet")
    location = new_output_dir(spark, "restarted")
    first = splitter.resume_split_from_ledger(spark, folder, location=location)
    assert sorted(r["source_offset"] for r in first.collect()) == [5, 6, 7]
    write_feed(spark, folder, [1, 7, 8], "change_log.parquet")
    # The group's saved position has moved on meanwhile; the restarted stream still owes record 8.
    spark.createDataFrame([("splitter-00", "shop_binlog", 0, 9, 2, datetime(2026, 6, 2, tzinfo=timezone.utc))], LEDGER_SCHEMA).write.mode("append").parquet(f"{folder}/offset_ledger.parquet")
    again = splitter.resume_split_from_ledger(spark, folder, location=location)
    assert sorted(r["source_offset"] for r in again.collect()) == [5, 6, 7, 8]
