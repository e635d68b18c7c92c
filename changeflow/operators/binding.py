"""Bind JSON row images to fixed record types, and rows back to JSON.

Binding is lenient about names: a field feeds a target when its name equals
the target's after lower-casing and removing ``_`` and ``-``; when the exact
spelling is present it wins. Strings stay unchanged, numbers become decimal
text and other values JSON text; absent or null fields give null, and
unknown fields are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import object_map, parse_object, scalar_text
from changeflow.schemas import AREA_COLUMNS, AREA_FIELDS


def _normalised(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, "[_-]", ""))


def bind_field(fields: Column, name: str) -> Column:
    """Text of record field ``name`` from a ``map<string,variant>`` image."""
    exact = F.try_element_at(fields, F.lit(name))
    target = name.lower().replace("_", "").replace("-", "")
    loose = F.try_element_at(
        F.filter(F.map_entries(fields), lambda e: _normalised(e["key"]) == F.lit(target)),
        F.lit(1),
    )["value"]
    return scalar_text(F.coalesce(exact, loose))


def bind_record(fields: Column, names: Sequence[str], columns: Sequence[str]) -> list[Column]:
    """Columns ``columns`` bound, by position, from record fields ``names``."""
    return [bind_field(fields, n).alias(c) for n, c in zip(names, columns)]


def bind_area(fields: Column) -> list[Column]:
    """The six area columns (``ID`` .. ``DISTRICT_ID``) bound from an image."""
    return bind_record(fields, AREA_FIELDS, AREA_COLUMNS)


def image_fields(value: Column) -> Column:
    """A row-image message as ``map<string,variant>``; null unless the text
    is exactly one JSON object without repeated field names."""
    return object_map(parse_object(value))


def rows_to_json(df: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as a JSON object keyed by column name; null columns are left out.

    Fails on a result with two columns of the same name, since one would
    silently replace the other in the object.
    """
    names = df.columns
    seen: set[str] = set()
    dupes = sorted({n for n in names if n in seen or seen.add(n)})
    if dupes:
        raise ValueError(f"duplicate column names in query result: {dupes}")
    body = F.to_json(F.struct(*[F.col(f"`{n}`") for n in names]))
    cols = [] if key is None else [F.col(f"`{key}`")]
    return df.select(*cols, body.alias("json"))
