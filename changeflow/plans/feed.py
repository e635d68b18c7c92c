"""Jobs over the change topic itself: parse, quarantine, audit, archive, land, erase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.time import utc_date
from changeflow.operators import audit
from changeflow.operators import envelopes as E
from changeflow.operators import erasure, transactions
from changeflow.operators.progress import offset_ranges
from changeflow.plans import CHANGE_TOPIC, MAX_FILES_PER_BATCH, PROVINCE_TABLE, change_log, read_or_empty, stream_source_path
from changeflow.schemas import LOG_SCHEMA
from changeflow.session import new_output_dir
from changeflow.sinks.files import write_table
from changeflow.sinks.landing import LandingTable
from changeflow.sinks.topics import write_batch_partition
from changeflow.sources.tables import table_path
from changeflow.sources.topics import read_log, read_log_stream
from changeflow.streaming import run_tag, start_options
from changeflow.streaming.archive import Archiver

PARSED_COLUMNS = [
    "partition",
    "offset",
    "timestamp",
    "database",
    "table_name",
    "op_type",
    "source_ts",
    "xid",
    "data_json",
    "old_json",
]


def parse_change_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope fields of every change record that parses, written as a table.

    Records that are not exactly one JSON object go to the quarantine instead;
    those whose data is not an object are in both.
    """
    # The output carries whole row images, so copies are dropped on the raw
    # records: the same shuffle then spreads the parsing over the cluster.
    records = change_log(spark, data_dir).dropDuplicates(["partition", "offset"])
    parsed = E.parse_envelopes(records)
    rows = parsed.where(F.col("_env").isNotNull()).select("partition", "offset", "timestamp", *E.envelope_columns())
    return write_table(rows, new_output_dir(spark, "parsed_changes")).select(*PARSED_COLUMNS)


def quarantine_bad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records that cannot be parsed or carry a non-object row image."""
    rows = E.quarantine(E.parse_envelopes(change_log(spark, data_dir))).dropDuplicates(["partition", "offset"])
    return write_table(rows, new_output_dir(spark, "quarantined_changes"))


def split_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province splitter audit: records per source table and outcome."""
    parsed = E.parse_envelopes(change_log(spark, data_dir))
    return audit.outcome_counts(parsed, E.table_is([PROVINCE_TABLE]))


def feed_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range and distinct record count of every topic partition of
    both logs."""
    logs = read_log(spark, table_path(data_dir, "change_log")).unionByName(
        read_log(spark, table_path(data_dir, "ods_log"))
    )
    return offset_ranges(logs)


def top_changed_rows(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most often changed source rows."""
    return audit.top_changed_rows(E.parse_envelopes(change_log(spark, data_dir)), k)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records that repeat an earlier message of their partition."""
    return audit.duplicate_deliveries(change_log(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str, threshold_seconds: float = 300.0) -> DataFrame:
    """Records of any topic lagging behind earlier records of their partition."""
    return audit.late_records(read_log(spark, table_path(data_dir, "change_log")), threshold_seconds)


def row_image_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field names of the row images per source table, spelled exactly."""
    return audit.field_census(E.parse_envelopes(change_log(spark, data_dir)))


def approx_distinct_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct changed rows per source table and day."""
    return audit.approx_distinct_rows(E.parse_envelopes(change_log(spark, data_dir)))


def delivery_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile commit-to-broker delay per table."""
    return audit.delay_percentiles(E.parse_envelopes(change_log(spark, data_dir)))


_POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
    ]
)


def change_counts_per_minute(spark: SparkSession, data_dir: str, trigger: str | None = None, location: str | None = None) -> DataFrame:
    """Changes per source table and minute, kept current by a stream.

    Each micro-batch writes the positions it counts (a retry replaces them);
    the view counts each position once, in its own minute whenever it comes.
    A stream started again on the same ``location`` carries on.
    """
    out = location or new_output_dir(spark, "change_counts_per_minute")
    checkpoint, counted = f"{out}/checkpoint", f"{out}/positions"
    run = run_tag(checkpoint)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(audit.minute_positions(E.parse_envelopes(batch)), counted, run, batch_id)

    source = read_log_stream(spark, stream_source_path(data_dir, "change_log"), CHANGE_TOPIC, MAX_FILES_PER_BATCH)
    query = (
        source.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**start_options(trigger))
        .start()
    )
    if trigger is None:
        query.awaitTermination()
    return audit.minute_counts(read_or_empty(spark, counted, _POSITIONS_SCHEMA))


def archive_topic_records(
    spark: SparkSession, data_dir: str, trigger: str | None = None, location: str | None = None
) -> DataFrame:
    """Land every change log record once, partitioned by topic, as a stream."""
    out = location or new_output_dir(spark, "archive_topic_records")
    archiver = Archiver(f"{out}/records", f"{out}/checkpoint")
    query = archiver.start(read_log_stream(spark, stream_source_path(data_dir, "change_log"), max_files_per_trigger=MAX_FILES_PER_BATCH), trigger)
    if trigger is None:
        query.awaitTermination()
    return archiver.read_output(spark)


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit trail of updates: each changed field with its value before and after."""
    changes = audit.field_changes(E.parse_envelopes(change_log(spark, data_dir)))
    return write_table(changes, new_output_dir(spark, "field_changes"))


def join_source_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source transactions with their number of changes, their tables and whether they are complete.

    The changes are written apart, under ``complete=true`` and
    ``complete=false``, so that readers of the former never see half a
    transaction. Messages are shuffled once, for that write; everything before
    it works on digests and positions.
    """
    out = new_output_dir(spark, "source_transactions")
    changes = write_table(transactions.transaction_changes(E.parse_envelopes(change_log(spark, data_dir)), E.envelope_columns()), f"{out}/changes")
    deliveries = transactions.first_deliveries(changes)
    found = write_table(transactions.transactions(deliveries), f"{out}/transactions")
    positions = deliveries.join(found.select("xid", "complete"), "xid").select("partition", "offset", "complete")
    messages = changes.drop("digest", "commits").join(positions, ["partition", "offset"]).dropDuplicates(["partition", "offset"])
    messages.write.partitionBy("complete").parquet(f"{out}/joined")
    return found


def erase_deleted_users(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Write the change topic without its deleted users and all that belongs to them.

    Returns the erased source rows with their number of records. Everything
    else, malformed messages included, is kept as it is, under
    ``<location>/change_log.parquet``.
    """
    out = location or new_output_dir(spark, "erase_deleted_users")
    changes = write_table(erasure.ownership(E.parse_envelopes(change_log(spark, data_dir))), f"{out}/ownership")
    rows = write_table(erasure.rows_to_erase(changes), f"{out}/rows")
    erased = changes.select("partition", "offset", *erasure.SOURCE_ROW).join(rows, erasure.SOURCE_ROW)
    kept = change_log(spark, data_dir).join(erased.select("partition", "offset"), ["partition", "offset"], "left_anti")
    kept.select(*LOG_SCHEMA.fieldNames()).write.parquet(f"{out}/change_log.parquet")
    return erased.groupBy(*erasure.SOURCE_ROW).agg(F.count("*").alias("records"))


def land_overlapping_exports(
    spark: SparkSession, data_dir: str, overlap: dt.timedelta = dt.timedelta(hours=6), location: str | None = None
) -> DataFrame:
    """Land the change topics export by export, one for each UTC day, storing every record once.

    An export reaches ``overlap`` back into the day before. Returns what each
    brought per topic partition: records received, repeated, stored, and
    filled in below offsets that earlier exports had stored.
    """
    records = read_log(spark, table_path(data_dir, "change_log"))
    days = [r["day"] for r in records.select(utc_date(F.col("timestamp")).alias("day")).distinct().orderBy("day").collect()]
    table = LandingTable(spark, location or new_output_dir(spark, "landed_exports"))
    for number, day in enumerate(days):
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        table.load(records.where((F.col("timestamp") >= F.lit(start - overlap)) & (F.col("timestamp") < F.lit(start + dt.timedelta(days=1)))), number)
    load = F.regexp_extract("_batch", "([0-9]+)$", 1).cast("int")
    exports = spark.createDataFrame(list(enumerate(days)), "number int, export_date date")
    counts = ["received", "repeated", "stored", "filled"]
    return table.loads().withColumn("number", load).join(F.broadcast(exports), "number").select("export_date", "topic", "partition", *counts)
