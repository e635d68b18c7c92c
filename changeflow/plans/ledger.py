"""Ledger jobs: saved consumer positions, lag, regressions and updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import envelopes as E
from changeflow.operators import progress
from changeflow.plans import CHANGE_TOPIC, PROVINCE_TABLE, change_log
from changeflow.plans.splitter import SPLITTER_GROUP
from changeflow.session import new_output_dir
from changeflow.sinks.ledger import LEDGER_COLUMNS, ledger_rows, read_ledger
from changeflow.sinks.topics import write_topics
from changeflow.sources.tables import table_path
from changeflow.sources.topics import from_positions, read_log
from changeflow.streaming.splitter import classify_batch, one_per_position, routed_rows


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ledger(spark, table_path(data_dir, "offset_ledger"))


def load_group_positions(
    spark: SparkSession, data_dir: str, topic: str = CHANGE_TOPIC, group_id: str = SPLITTER_GROUP
) -> DataFrame:
    """A group's saved position (next offset to read) per partition of a topic."""
    return progress.latest_positions(_ledger(spark, data_dir), topic, group_id).select(
        "partition_id", "topic_offset"
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved position, log end and unread records per group partition."""
    logs = read_log(spark, table_path(data_dir, "change_log")).unionByName(
        read_log(spark, table_path(data_dir, "ods_log"))
    )
    return progress.consumer_lag(progress.latest_positions(_ledger(spark, data_dir)), logs)


def ledger_position_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves where a group's position for a partition moved backwards."""
    return progress.position_regressions(_ledger(spark, data_dir))


def update_offset_ledger(
    spark: SparkSession, data_dir: str, group_id: str = SPLITTER_GROUP, topic: str = CHANGE_TOPIC
) -> DataFrame:
    """Run one province-splitter batch from the group's saved positions to the
    end of the topic, write its output, then append the new positions to the
    ledger. Returns the appended ledger rows."""
    positions = progress.latest_positions(_ledger(spark, data_dir), topic, group_id)
    batch = from_positions(change_log(spark, data_dir), positions)
    out = new_output_dir(spark, "update_offset_ledger")
    classified = one_per_position(classify_batch(batch, E.table_is([PROVINCE_TABLE])))
    write_topics(routed_rows(classified), f"{out}/topics")
    ends = progress.batch_end_offsets(batch.select("topic", "partition", "offset"))
    rows = ledger_rows(ends, group_id, None).select(*LEDGER_COLUMNS)
    rows.write.mode("append").parquet(f"{out}/ledger")
    return read_ledger(spark, f"{out}/ledger").select("group_id", "topic", "partition_id", "topic_offset")
