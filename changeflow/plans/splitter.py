"""Splitter jobs: route the change topic into per-table ``ods_`` topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.json import scalar_text
from changeflow.operators import envelopes as E
from changeflow.operators.progress import latest_positions
from changeflow.plans import CHANGE_TOPIC, MAX_FILES_PER_BATCH, PROVINCE_TABLE, change_log, stream_source_path
from changeflow.session import new_output_dir
from changeflow.sinks.files import read_written
from changeflow.sinks.ledger import read_ledger
from changeflow.sinks.topics import keyed_messages
from changeflow.sources import fs
from changeflow.sources.tables import read_table, table_path
from changeflow.sources.topics import from_positions, read_log_stream
from changeflow.streaming.splitter import ROUTED_COLUMNS, Splitter

SPLITTER_GROUP = "splitter-00"

KEYED_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)


def run_split(
    spark: SparkSession,
    data_dir: str,
    job: str,
    selected: Column,
    group_id: str = SPLITTER_GROUP,
    positions: DataFrame | None = None,
    trigger: str | None = None,
    location: str | None = None,
) -> Splitter:
    """Run a splitter stream over the change topic of ``data_dir``.

    With ``positions`` (partition_id, topic_offset), records below them are
    never forwarded. Started again on the same ``location``, the stream carries
    on from its checkpoint. The checkpoint remembers files, not offsets, so the
    positions of the first start are kept beside it and apply to every later
    one, wherever the group's saved positions have moved since.
    """
    out = location or new_output_dir(spark, job)
    splitter = Splitter(
        output=f"{out}/topics",
        quarantine=f"{out}/quarantine",
        ledger=f"{out}/ledger",
        checkpoint=f"{out}/checkpoint",
        group_id=group_id,
        selected=selected,
    )
    source = read_log_stream(spark, stream_source_path(data_dir, "change_log"), CHANGE_TOPIC, MAX_FILES_PER_BATCH)
    if positions is not None:
        first = f"{out}/first_positions"
        if not fs.exists(spark, f"{first}/_SUCCESS"):
            positions.select("partition_id", "topic_offset").write.mode("overwrite").parquet(first)
        source = from_positions(source, spark.read.schema("partition_id int, topic_offset bigint").parquet(first))
    query = splitter.start(source, trigger)
    if trigger is None:
        query.awaitTermination()
    return splitter


def split_province_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward non-empty ``t_province`` row changes to ``ods_t_province``."""
    splitter = run_split(spark, data_dir, "split_province_changes", E.table_is([PROVINCE_TABLE]))
    return splitter.read_output(spark)


def split_changes_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward row images of eight tables under per-table operation rules."""
    splitter = run_split(spark, data_dir, "split_changes_by_rules", E.rules_predicate(E.DEFAULT_RULES))
    return splitter.read_output(spark)


def resume_split_from_ledger(
    spark: SparkSession, data_dir: str, group_id: str = SPLITTER_GROUP, location: str | None = None
) -> DataFrame:
    """Restart the province splitter from a group's saved positions.

    A run that stopped halfway is carried on by naming its ``location`` again.
    """
    ledger = read_ledger(spark, table_path(data_dir, "offset_ledger"))
    positions = latest_positions(ledger, CHANGE_TOPIC, group_id)
    splitter = run_split(
        spark, data_dir, "resume_split_from_ledger", E.table_is([PROVINCE_TABLE]), group_id, positions, location=location
    )
    return splitter.read_output(spark)


def write_keyed_ods_topics(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Rule-selected row images as keyed messages in four partitions per topic."""
    parsed = E.parse_envelopes(change_log(spark, data_dir))
    changes = E.select_changes(parsed, E.rules_predicate(E.DEFAULT_RULES))
    routed = changes.select(
        F.concat(F.lit(E.ODS_PREFIX), F.col("table_name")).alias("topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        E.row_id(F.col("_data")).alias("key"),
        E.forwarded_value().alias("value"),
    ).dropDuplicates(["source_partition", "source_offset"])
    messages = keyed_messages(routed, partitions)
    out = new_output_dir(spark, "keyed_ods_topics")
    messages.write.partitionBy("topic").parquet(out)
    return read_written(spark, out, KEYED_SCHEMA).select("topic", "partition", "offset", "key", "value")


def order_user_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-consumption flag of every user with a forwarded order insert.

    Orders are counted per user id before the lookup, so the join with the
    user table meets one row per user however many orders a user placed.
    """
    parsed = E.parse_envelopes(change_log(spark, data_dir))
    orders = E.select_changes(parsed, E.rules_predicate(E.DEFAULT_RULES)).where(
        F.col("table_name") == "order_warn"
    )
    uid = scalar_text(F.try_element_at(F.col("_data_map"), F.lit("user_id")))
    per_order = orders.select("partition", "offset", uid.alias("user_id")).dropDuplicates(["partition", "offset"])
    counts = per_order.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("orders"))
    users = read_table(spark, data_dir, "user_status").select("user_id", "if_consumerd")
    return counts.join(users, "user_id", "left").select("user_id", "if_consumerd", "orders")


__all__ = [
    "split_province_changes",
    "split_changes_by_rules",
    "resume_split_from_ledger",
    "write_keyed_ods_topics",
    "order_user_status",
    "ROUTED_COLUMNS",
]
