"""Column types for JSON row images: the narrowest type that holds every value of a field.

Numbers count by their exact value, so ``5.0`` is whole and ``0012.50`` has
one fraction digit; a number in quotes is a string.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import is_json_null, is_number, object_map, scalar_text, with_parsed_object

STRING = "string"


def _digits(text: Column) -> tuple[Column, Column]:
    """Integer and fraction digits of a number's exact value, from its JSON text."""
    part = lambda pattern: F.regexp_extract(text, pattern, 1)
    fraction = part(r"\.([0-9]+)")
    digits = F.concat(part("^-?([0-9]+)"), fraction)
    kept = F.rtrim(digits, F.lit("0"))
    scale = F.length(fraction) - F.coalesce(part("[eE]([+-]?[0-9]+)$").try_cast("int"), F.lit(0)) - (F.length(digits) - F.length(kept))
    size = F.length(F.ltrim(kept, F.lit("0")))
    return F.when(size == 0, 0).otherwise(F.greatest(size - scale, F.lit(0))), F.when(size == 0, 0).otherwise(F.greatest(scale, F.lit(0)))


def field_types(rows: DataFrame) -> DataFrame:
    """Per topic and field of ``rows (topic, image)``: values that are not null, and the ``data_type`` that holds them.

    One partial row per field and task is shuffled, however many rows a topic has.
    """
    fields = with_parsed_object(rows.select("topic", "image"), "image", "_obj").select("topic", F.explode(object_map(F.col("_obj"))).alias("field_name", "value"))
    value = F.col("value")
    number = F.when(is_number(value), scalar_text(value))
    before, after = _digits(F.col("number"))
    whole = (F.col("after") == 0) & (F.col("before") <= 19) & F.col("number").try_cast("decimal(38,0)").between(-(2**63), 2**63 - 1)
    measured = fields.select(
        "topic", "field_name", (~is_json_null(value)).alias("is_filled"), (F.schema_of_variant(value) == "BOOLEAN").alias("is_boolean"), number.alias("number")
    ).select("*", before.alias("before"), after.alias("after"))
    found = measured.groupBy("topic", "field_name").agg(
        F.count_if("is_filled").alias("filled"), F.count_if("is_boolean").alias("booleans"), F.count("number").alias("numbers"),
        F.count_if(whole).alias("longs"), F.max("before").alias("before"), F.max("after").alias("after"),
    )
    all_are = lambda kind: (F.col("filled") > 0) & (F.col(kind) == F.col("filled"))
    precision = F.col("before") + F.col("after")
    decimal = F.concat(F.lit("decimal("), precision.cast("string"), F.lit(","), F.col("after").cast("string"), F.lit(")"))
    data_type = F.when(all_are("booleans"), "boolean").when(all_are("longs"), "bigint").when(all_are("numbers") & (precision <= 38), decimal).otherwise(STRING)
    return found.select("topic", "field_name", "filled", data_type.alias("data_type"))


def column_names(fields: Iterable[str]) -> dict[str, str]:
    """A column for every field. Spark's SQL ignores case, so fields that differ only in case get a number."""
    names: dict[str, str] = {}
    fields = sorted(fields)
    taken = {f.lower() for f in fields}
    seen: set[str] = set()
    for field in fields:
        name, n = field, 1
        while name.lower() in (seen if n == 1 else taken | seen):
            n += 1
            name = f"{field}_{n}"
        names[field] = name
        seen.add(name.lower())
    return names


def typed_rows(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    """The images of ``rows`` as columns, given the type of each field."""
    parsed = with_parsed_object(rows.select("image"), "image", "_obj").select(object_map(F.col("_obj")).alias("_fields"))
    names = column_names(types)
    value = lambda field: scalar_text(F.try_element_at("_fields", F.lit(field)))
    whole = lambda text: text.try_cast("decimal(38,0)").cast("bigint")
    return parsed.select(*[(whole(value(f)) if kind == "bigint" else value(f).try_cast(kind)).alias(names[f]) for f, kind in types.items()])
