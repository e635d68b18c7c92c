"""Streams over a feed written as several files: batches, restarts, retries.

The feed is a whole test table split on offset ranges into files that the
stream reads one per batch.
"""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from changeflow.operators import envelopes as E
from changeflow.plans.dimension import area_table
from changeflow.operators.dimension import stored_rows
from changeflow.schemas import AREA_COLUMNS
from changeflow.session import new_output_dir
from changeflow.sinks.ledger import read_ledger
from changeflow.sources.topics import read_log, read_log_stream
from changeflow.streaming.dimension import DimensionLoader
from changeflow.streaming.splitter import ROUTED_COLUMNS, Splitter, classify_batch, one_per_position, routed_rows


def write_feed_files(spark, data_dir, table, folder, parts):
    """Write ``table`` as ``parts`` files cut on offset ranges; returns paths."""
    t = pq.read_table(f"{data_dir}/{table}.parquet")
    offsets = sorted(set(t.column("offset").to_pylist()))
    cuts = [offsets[len(offsets) * i // parts] for i in range(parts)] + [offsets[-1] + 1]
    paths = []
    for i in range(parts):
        mask = pc.and_(pc.greater_equal(t.column("offset"), cuts[i]), pc.less(t.column("offset"), cuts[i + 1]))
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(t.filter(mask), path)
        paths.append(path)
    return paths


def local_folder(spark, name):
    """A new folder under the session's shared folder, as a local path (the
    tests run on one machine, so the shared folder is a local one)."""
    import os
    from urllib.parse import urlparse

    path = urlparse(new_output_dir(spark, name)).path
    os.makedirs(path)
    return path


def splitter_for(spark, name):
    out = new_output_dir(spark, name)
    return Splitter(f"{out}/topics", f"{out}/quarantine", f"{out}/ledger", f"{out}/checkpoint", "g", E.table_is(["t_province"]))


def expected_split(spark, data_dir):
    batch = read_log(spark, f"{data_dir}/change_log.parquet").where(F.col("topic") == "shop_binlog")
    routed = routed_rows(one_per_position(classify_batch(batch, E.table_is(["t_province"])))).select(*ROUTED_COLUMNS)
    return sorted(tuple(r) for r in routed.collect())


def run(splitter, spark, feed):
    source = read_log_stream(spark, feed, "shop_binlog", max_files_per_trigger=1)
    splitter.start(source).awaitTermination()


def test_split_stream_restart_neither_loses_nor_repeats(spark, data_dir):
    feed = local_folder(spark, "feed_files")
    staging = local_folder(spark, "feed_staging")
    paths = write_feed_files(spark, data_dir, "change_log", staging, 4)
    import shutil

    splitter = splitter_for(spark, "split_restart")
    for p in paths[:2]:
        shutil.copy(p, feed)
    run(splitter, spark, feed)
    first = splitter.read_output(spark).count()
    for p in paths[2:]:
        shutil.copy(p, feed)
    run(splitter, spark, feed)
    got = sorted(tuple(r) for r in splitter.read_output(spark).collect())
    assert first <= len(got)
    assert got == expected_split(spark, data_dir)
    ledger = read_ledger(spark, splitter.ledger)
    latest = ledger.groupBy("partition_id").agg(F.max("topic_offset").alias("o")).collect()
    ends = read_log(spark, f"{data_dir}/change_log.parquet").where("topic = 'shop_binlog'").groupBy("partition").agg(
        (F.max("offset") + 1).alias("o")
    )
    assert sorted((r["partition_id"], r["o"]) for r in latest) == sorted((r["partition"], r["o"]) for r in ends.collect())
    assert ledger.select("batch_id").distinct().count() == 4


def test_retried_batch_replaces_its_output(spark, data_dir):
    splitter = splitter_for(spark, "split_retry")
    batch = read_log(spark, f"{data_dir}/change_log.parquet").where(F.col("topic") == "shop_binlog")
    splitter.process_batch(batch, 0)
    splitter.process_batch(batch, 0)
    got = sorted(tuple(r) for r in splitter.read_output(spark).collect())
    assert got == expected_split(spark, data_dir)
    assert read_ledger(spark, splitter.ledger).count() == batch.select("partition").distinct().count()


def test_dimension_stream_over_several_batches(spark, data_dir):
    feed = local_folder(spark, "ods_feed")
    write_feed_files(spark, data_dir, "ods_log", feed, 3)
    out = new_output_dir(spark, "dim_stream")
    table = area_table(spark, f"{out}/dimension")
    table.upsert(stored_rows(spark.read.parquet(f"{data_dir}/dim_province.parquet")))
    loader = DimensionLoader(table, f"{out}/quarantine", f"{out}/ledger", f"{out}/checkpoint", "g")
    loader.start(read_log_stream(spark, feed, "ods_t_province", max_files_per_trigger=1)).awaitTermination()
    streamed = sorted(tuple(r) for r in table.read().select(*AREA_COLUMNS).collect())

    one = area_table(spark, f"{out}/one_batch")
    one.upsert(stored_rows(spark.read.parquet(f"{data_dir}/dim_province.parquet")))
    loader_one = DimensionLoader(one, f"{out}/q1", f"{out}/l1", f"{out}/c1", "g")
    loader_one.process_batch(read_log(spark, f"{data_dir}/ods_log.parquet").where("topic = 'ods_t_province'"), 0)
    assert streamed == sorted(tuple(r) for r in one.read().select(*AREA_COLUMNS).collect())


def test_failure_between_output_and_ledger_then_restart(spark, data_dir):
    """A batch that fails after writing its output is run again on restart;
    its output is replaced, not added to, and the ledger is written."""
    import shutil

    import pytest

    feed = local_folder(spark, "feed_fail")
    staging = local_folder(spark, "feed_fail_staging")
    for p in write_feed_files(spark, data_dir, "change_log", staging, 2):
        shutil.copy(p, feed)

    class FailingOnce(Splitter):
        failed = False

        def process_batch(self, batch, batch_id):
            if batch_id == 1 and not FailingOnce.failed:
                FailingOnce.failed = True
                classified = one_per_position(classify_batch(batch, self.selected, self.prefix))
                from changeflow.sinks.topics import write_batch_partition

                write_batch_partition(routed_rows(classified), self.output, self.run, batch_id, ["topic"])
                raise RuntimeError("lost before the ledger write")
            super().process_batch(batch, batch_id)

    out = new_output_dir(spark, "split_fail")
    args = (f"{out}/topics", f"{out}/quarantine", f"{out}/ledger", f"{out}/checkpoint", "g", E.table_is(["t_province"]))
    first = FailingOnce(*args)
    with pytest.raises(Exception):
        run(first, spark, feed)
    assert FailingOnce.failed
    assert read_ledger(spark, first.ledger).select("batch_id").distinct().count() == 1
    run(FailingOnce(*args), spark, feed)
    got = sorted(tuple(r) for r in first.read_output(spark).collect())
    assert got == expected_split(spark, data_dir)
    assert sorted(r["batch_id"] for r in read_ledger(spark, first.ledger).select("batch_id").distinct().collect()) == [0, 1]
