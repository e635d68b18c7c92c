"""Change envelopes: parse, classify, select and route row changes.

A change message is a JSON object ``{database, table, type, ts, xid, data,
old, ...}`` where ``data`` is the row image. The splitter keeps non-empty row
images of selected tables and forwards each bare image to ``ods_<table>``.

Every step is a narrow transformation (no shuffle), so a splitter batch is a
single pipelined stage from scan to write.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import (
    field,
    integral_value,
    is_json_null,
    json_text,
    object_map,
    with_parsed_object,
    scalar_text,
    string_value,
    without_null_fields,
)

# Outcomes of a change record in the splitter, in the order they are tested.
MALFORMED = "malformed"
BAD_DATA = "bad_data"
EMPTY = "empty"
NOT_SELECTED = "not_selected"
ROUTED = "routed"
REJECTED = "rejected"

ODS_PREFIX = "ods_"

# Operation rules of the broader splitter: tables whose changes are forwarded
# only for inserts, and tables whose changes are all forwarded.
INSERT_ONLY_TABLES = ["order_warn", "order_detail"]
ALL_CHANGE_TABLES = [
    "base_province",
    "user_warn",
    "sku_warn",
    "base_trademark",
    "base_category3",
    "spu_warn",
]
DEFAULT_RULES: dict[str, list[str] | None] = {
    **{t: ["insert"] for t in INSERT_ONLY_TABLES},
    **{t: None for t in ALL_CHANGE_TABLES},
}


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Add the parsed envelope of each record's ``value``.

    New columns: ``_data`` (variant of ``data``, SQL null when absent),
    ``_data_map`` (``data`` as ``map<string,variant>`` when it is an object),
    ``table_name``, ``op_type``, ``database`` (JSON strings, else null),
    ``source_ts``, ``xid`` (JSON integers, else null) and ``status``:
    ``malformed`` when the value is not exactly one JSON object without
    repeated field names, ``bad_data`` when ``data`` is present, not null and
    not an object, else null.

    Each record is parsed once (see ``with_parsed_object``).
    """
    out = with_parsed_object(records, "value", "_env")
    data = field(F.col("_env"), "data")
    data_map = object_map(data)
    status = (
        F.when(F.col("_env").isNull(), F.lit(MALFORMED))
        .when(data.isNotNull() & ~is_json_null(data) & data_map.isNull(), F.lit(BAD_DATA))
    )
    return out.select(
        *[F.col(c) for c in records.columns],
        F.col("_env"),
        data.alias("_data"),
        data_map.alias("_data_map"),
        string_value(field(F.col("_env"), "database")).alias("database"),
        string_value(field(F.col("_env"), "table")).alias("table_name"),
        string_value(field(F.col("_env"), "type")).alias("op_type"),
        integral_value(field(F.col("_env"), "ts")).alias("source_ts"),
        integral_value(field(F.col("_env"), "xid")).alias("xid"),
        status.alias("status"),
    )


def envelope_columns() -> list[Column]:
    """The envelope fields as plain columns, with data and old as JSON text."""
    return [
        F.col("database"),
        F.col("table_name"),
        F.col("op_type"),
        F.col("source_ts"),
        F.col("xid"),
        json_text(F.col("_data")).alias("data_json"),
        json_text(field(F.col("_env"), "old")).alias("old_json"),
    ]


def is_rejected() -> Column:
    """Records the splitter cannot handle: malformed or with non-object data."""
    return F.col("status").isNotNull()


def has_fields() -> Column:
    """Row images with at least one field, even if every value is null."""
    return F.coalesce(F.size(F.col("_data_map")) > 0, F.lit(False))


def table_is(tables: Iterable[str]) -> Column:
    """Changes of the named tables, compared exactly (case-sensitive)."""
    return F.coalesce(F.col("table_name").isin(list(tables)), F.lit(False))


def rules_predicate(rules: Mapping[str, Iterable[str] | None]) -> Column:
    """Changes passing per-table operation rules.

    ``rules`` maps a table name to the operation types forwarded for it, or to
    None for every type (a null type included). Names and types compare
    exactly. The rules fold into a single predicate that Catalyst can simplify.
    """
    any_type = [t for t, ops in rules.items() if ops is None]
    by_ops: dict[tuple[str, ...], list[str]] = {}
    for t, ops in rules.items():
        if ops is not None:
            by_ops.setdefault(tuple(sorted(set(ops))), []).append(t)
    terms = []
    if any_type:
        terms.append(F.col("table_name").isin(any_type))
    for ops, tables in by_ops.items():
        terms.append(F.col("table_name").isin(tables) & F.col("op_type").isin(list(ops)))
    if not terms:
        return F.lit(False)
    pred = terms[0]
    for t in terms[1:]:
        pred = pred | t
    return F.coalesce(pred, F.lit(False))


def outcome(selected: Column) -> Column:
    """The splitter's outcome for a record, first match wins."""
    return (
        F.when(is_rejected(), F.lit(REJECTED))
        .when(~has_fields(), F.lit(EMPTY))
        .when(~selected, F.lit(NOT_SELECTED))
        .otherwise(F.lit(ROUTED))
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected records with their raw text, position and reason."""
    return parsed.where(is_rejected()).select(
        "partition", "offset", F.col("value").alias("raw_value"), F.col("status").alias("reason")
    )


def select_changes(parsed: DataFrame, selected: Column) -> DataFrame:
    """Accepted, non-empty row changes that pass ``selected``."""
    return parsed.where(~is_rejected() & has_fields() & selected)


def forwarded_fields() -> Column:
    """The row image as forwarded: ``data`` without its top-level null fields."""
    return F.map_filter(F.col("_data_map"), lambda k, v: ~is_json_null(v))


def forwarded_value() -> Column:
    """JSON text of the forwarded row image; numbers keep every digit."""
    return without_null_fields(F.col("_data_map"))


def row_id(image: Column) -> Column:
    """The ``id`` field of a row-image object as text: a JSON string
    unchanged, a number as its decimal digits; null when absent or null."""
    return scalar_text(F.try_variant_get(image, "$['id']", "variant"))
