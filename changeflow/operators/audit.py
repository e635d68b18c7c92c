"""Audits of a change topic: outcomes, throughput, hot rows, redeliveries,
late records, field names, distinct rows and delivery delay.

All take parsed records (``parse_envelopes``). Records repeating a position
are copies; each audit drops them on the narrow projection it needs, so the
shuffle carries a few columns instead of whole messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.json import comparable_text, field, json_text, object_map
from changeflow.functions.time import utc_date, utc_minute
from changeflow.operators import envelopes as E
from changeflow.operators.ordered import running_max_before


def usable() -> Column:
    """Records that parse (exactly one JSON object, whatever its ``data``) and
    name their table with a JSON string."""
    return F.col("_env").isNotNull() & F.col("table_name").isNotNull()


def outcome_counts(parsed: DataFrame, selected: Column) -> DataFrame:
    """Records per (source_table, outcome); outcomes add up to the records."""
    source_table = F.when(F.col("status") != E.MALFORMED, F.col("table_name")).when(
        F.col("status").isNull(), F.col("table_name")
    )
    per_record = parsed.select(
        "partition", "offset", source_table.alias("source_table"), E.outcome(selected).alias("outcome")
    ).dropDuplicates(["partition", "offset"])
    return per_record.groupBy("source_table", "outcome").agg(F.count("*").alias("records"))


def minute_positions(parsed: DataFrame) -> DataFrame:
    """Position, source table and minute of broker time (UTC) of each change."""
    return parsed.where(usable()).select(
        "partition",
        "offset",
        F.col("table_name").alias("source_table"),
        utc_minute(F.col("timestamp")).alias("window_start"),
    ).dropDuplicates(["partition", "offset"])


def minute_counts(positions: DataFrame) -> DataFrame:
    """Changes per source table and minute; a position counts once, however many batches held it."""
    return positions.dropDuplicates(["partition", "offset"]).groupBy("source_table", "window_start").agg(F.count("*").alias("changes"))


def with_row_id(parsed: DataFrame) -> DataFrame:
    """Usable records whose data object has a non-null id, with ``row_id``."""
    return parsed.where(usable() & F.col("_data_map").isNotNull()).withColumn(
        "row_id", E.row_id(F.col("_data"))
    ).where(F.col("row_id").isNotNull())


def top_changed_rows(parsed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` source rows with the most changes, ranked.

    Counting combines map-side, so a hot row costs one partial count per
    task; the ranking keeps a ``k``-row heap per task (TakeOrderedAndProject).
    """
    per_record = with_row_id(parsed).select(
        "partition", "offset", F.col("table_name").alias("source_table"), "row_id"
    ).dropDuplicates(["partition", "offset"])
    counts = per_record.groupBy("source_table", "row_id").agg(F.count("*").alias("changes"))
    order = [F.col("changes").desc(), F.col("source_table").asc(), F.col("row_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "source_table", "row_id", "changes"
    )


def message_digest() -> Column:
    """SHA-256 of a record's key and value, equal only for the same message; null without a value."""
    # The key's length keeps key and value apart; -1 stands for a null key.
    message = F.concat(F.coalesce(F.length("key"), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce("key", F.lit("")), F.col("value"))
    return F.sha2(message.cast("binary"), 256)


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Records whose (partition, key, value) appeared at a lower offset.

    Messages are compared by a SHA-256 digest of key and value, so shuffles
    carry digests and positions only. The first offset per message is an
    aggregate that combines map-side; a message delivered very many times is a
    skewed key of the join back, which adaptive execution splits.
    """
    msgs = records.where(F.col("value").isNotNull()).select("partition", message_digest().alias("digest"), "offset")
    first = msgs.groupBy("partition", "digest").agg(F.min("offset").alias("first_offset"))
    return (
        msgs.join(first, ["partition", "digest"])
        .where(F.col("offset") > F.col("first_offset"))
        .select("partition", "offset", "first_offset")
        .dropDuplicates(["partition", "offset"])
    )


def late_records(records: DataFrame, threshold_seconds: float = 300.0) -> DataFrame:
    """Records more than ``threshold_seconds`` behind an earlier record of
    their topic partition (``ahead``: the greatest earlier timestamp)."""
    distinct = records.select("topic", "partition", "offset", "timestamp").dropDuplicates(
        ["topic", "partition", "offset"]
    )
    scanned = running_max_before(distinct, ["topic", "partition"], "offset", "timestamp", "_ahead")
    lag_micros = F.unix_micros(F.col("_ahead")) - F.unix_micros(F.col("timestamp"))
    return scanned.where(lag_micros > F.lit(int(round(threshold_seconds * 1_000_000)))).select(
        "topic", "partition", "offset", "timestamp", (lag_micros / F.lit(1_000_000.0)).alias("lateness_seconds")
    )


def field_census(parsed: DataFrame) -> DataFrame:
    """Records per (source_table, top-level field name of data), exactly spelled."""
    per_record = parsed.where(usable() & F.col("_data_map").isNotNull()).select(
        "partition", "offset", F.col("table_name").alias("source_table"), F.map_keys("_data_map").alias("_names")
    ).dropDuplicates(["partition", "offset"])
    return (
        per_record.select("source_table", F.explode("_names").alias("field_name"))
        .groupBy("source_table", "field_name")
        .agg(F.count("*").alias("records"))
    )


def approx_distinct_rows(parsed: DataFrame, relative_sd: float | None = None) -> DataFrame:
    """Distinct changed rows per source table and UTC day.

    By default the count is exact, which meets any error bound: Spark plans
    a single distinct aggregate in two phases (rows made distinct on
    table, day and row id, then counted with map-side combining), so a busy
    table-day is not funnelled through one task. With ``relative_sd``, a
    HyperLogLog++ sketch per group is merged instead, which shuffles almost
    nothing but may miss by one or two rows on small groups.
    """
    rows = with_row_id(parsed)
    if relative_sd is None:
        estimate = F.count_distinct("row_id")
    else:
        estimate = F.approx_count_distinct("row_id", rsd=relative_sd)
    return rows.groupBy(
        F.col("table_name").alias("source_table"), utc_date(F.col("timestamp")).alias("day")
    ).agg(estimate.cast("double").alias("approx_rows"))


def delay_percentiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50th/95th/99th percentile of the delay
    from source commit (``ts``) to broker ``timestamp``, per source table.

    The rank error is at most 1/``accuracy`` of the count.
    """
    delay = F.unix_micros(F.col("timestamp")) / F.lit(1_000_000.0) - F.col("source_ts")
    per_record = parsed.where(usable() & F.col("source_ts").isNotNull()).select(
        "partition", "offset", F.col("table_name").alias("source_table"), delay.alias("delay")
    ).dropDuplicates(["partition", "offset"])
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return per_record.groupBy("source_table").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "source_table",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def field_changes(parsed: DataFrame) -> DataFrame:
    """Each field that an update changed, with its JSON value before and after.

    ``parsed`` comes from ``parse_envelopes``. Values are compared as JSON:
    numbers by value, strings exactly, objects whatever the order of their
    fields, a missing field as null. Copies of a record count once.
    """
    old = object_map(field(F.col("_env"), "old"))
    updates = parsed.where((F.col("op_type") == "update") & F.col("table_name").isNotNull() & F.col("_data_map").isNotNull() & old.isNotNull())
    after = lambda name: F.try_element_at("_data_map", name)
    entries = F.transform(
        F.map_entries(old),
        lambda e: F.struct(
            e["key"].alias("field_name"), json_text(e["value"]).alias("old_value"), json_text(after(e["key"])).alias("new_value"),
            comparable_text(e["value"]).eqNullSafe(comparable_text(after(e["key"]))).alias("same"),
        ),
    )
    changes = updates.select("partition", "offset", F.col("table_name").alias("source_table"), E.row_id(F.col("_data")).alias("row_id"), F.inline(entries))
    return changes.where("not same").drop("same").dropDuplicates(["partition", "offset", "field_name"])
