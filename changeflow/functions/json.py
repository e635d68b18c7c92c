"""JSON column expressions over Spark's variant type.

Messages are parsed once per record with ``try_parse_json`` and read with
``variant_get``, so the work stays inside the JVM. Variant keeps decimal
numbers of up to 38 digits exact, where the string-based JSON functions pass
them through a double. It also refuses objects that repeat a field name at any
depth, which is the rule for accepting a message.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON text whose first non-blank character opens an object.
_OBJECT_START = r"^[ \t\r\n]*\{"


# Stands for the end of a text, and before numbers kept as text. No message can
# hold it, since it is drawn anew in every process.
_MARK = f"#{uuid4().hex}#"
# A JSON string, or a number of 38 characters or more.
_STRING_OR_LONG_NUMBER = (
    r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    r"|-?(?=[0-9.eE+-]{38})(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![0-9A-Za-z.+-])"
)
_STRING_OR_NUMBER = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+'


def _long_numbers_as_text(text: Column) -> Column:
    """Quote numbers with more digits than a variant keeps, marked as such."""
    quoted = F.transform(
        F.regexp_extract_all(text, F.lit(_STRING_OR_LONG_NUMBER), F.lit(0)),
        lambda p: F.when(p.startswith('"'), p).otherwise(F.concat(F.lit(f'"{_MARK}'), p, F.lit('"'))),
    )
    between = F.split(text, _STRING_OR_LONG_NUMBER)
    joined = F.array_join(F.zip_with(between, F.concat(quoted, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    return F.when(text.rlike("[0-9][0-9.]{36}"), joined).otherwise(text)


def _as_json(value: Column) -> Column:
    """JSON text of a value, with long numbers as they came."""
    text = F.to_json(value)
    return F.when(text.contains(_MARK), F.regexp_replace(text, f'"{_MARK}([^"]*)"', "$1")).otherwise(text)


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), _long_numbers_as_text(text), F.lit(f',"{_MARK}"]')))


def _object_of_wrapped(wrapped: Column, text: Column) -> Column:
    one_value = (
        F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == _MARK, F.lit(False))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(one_value & text.rlike(_OBJECT_START), F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_object(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON object, else null.

    Null, empty or blank text, truncated JSON, non-objects (``[1]``, ``null``,
    ``5``), a second value after the first, and objects repeating a field name
    at any depth all give null. Spark's parser stops after the first value, so
    the text is parsed as the first item of an array whose second item is a
    mark that no text can hold: it comes back as the second and last item only
    when nothing but blanks follows the first value.

    The expression refers to the parse three times; to parse once per row
    use ``with_parsed_object``.
    """
    return _object_of_wrapped(_wrapped(text), text)


def with_parsed_object(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add column ``out``: ``parse_object`` of column ``text``, parsed once.

    The parse sits in a ``Generate`` of its own, so neither Catalyst's
    collapsing of projections nor filters pushed down on the result can
    copy it: each row is parsed exactly once.
    """
    parsed = df.select("*", F.inline(F.array(F.struct(_wrapped(F.col(text)).alias("_wrapped")))))
    return parsed.select(*[F.col(f"`{c}`") for c in df.columns], _object_of_wrapped(F.col("_wrapped"), F.col(text)).alias(out))


def field(obj: Column, name: str) -> Column:
    """The variant value of top-level field ``name``; SQL null when absent."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(obj, f"$['{escaped}']", "variant")


def is_json_null(value: Column) -> Column:
    """True for a JSON null; false for any other value and for an absent one."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def string_value(value: Column) -> Column:
    """The text of a JSON string; null for absent, null or non-string values."""
    text = F.try_variant_get(value, "$", "string")
    return F.when((F.schema_of_variant(value) == "STRING") & ~text.startswith(_MARK), text)


def integral_value(value: Column) -> Column:
    """A JSON integer that fits a bigint; null for anything else."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def is_number(value: Column) -> Column:
    """Whether a value is a JSON number, however many digits it has."""
    kept_as_text = F.try_variant_get(value, "$", "string").startswith(_MARK)
    return F.coalesce(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)") | kept_as_text, F.lit(False))


def number_value(value: Column, decimal: str) -> Column:
    """A JSON number as ``decimal``, rounded half up; null for other values and beyond its range."""
    return F.when(is_number(value), scalar_text(value).try_cast(decimal))


def comparable_text(value: Column) -> Column:
    """JSON text that is equal for equal values: fields in order of name, numbers in plain decimals
    without trailing zeros. Null when absent or JSON null."""
    plain = lambda n: F.when(n.rlike("[eE]"), F.coalesce(n.try_cast("decimal(38,18)").cast("string"), n)).otherwise(n)
    short = lambda n: F.regexp_replace(F.when(n.contains(".") & ~n.rlike("[eE]"), F.rtrim(n, F.lit("0"))).otherwise(n), r"\.$|^-(?=0*\.?0*$)", "")
    text = json_text(value)
    parts = F.transform(F.regexp_extract_all(text, F.lit(_STRING_OR_NUMBER), F.lit(0)), lambda p: F.when(p.startswith('"'), p).otherwise(short(plain(p))))
    joined = F.array_join(F.zip_with(F.split(text, _STRING_OR_NUMBER), F.concat(parts, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    return F.when(text.rlike("[0-9][.eE]"), joined).otherwise(text)


def object_map(value: Column) -> Column:
    """A JSON object as ``map<string, variant>``; null when not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def json_text(value: Column) -> Column:
    """JSON text of a value; null when absent or JSON null."""
    return F.when(~is_json_null(value), _as_json(value))


def scalar_text(value: Column) -> Column:
    """A value as text: strings unchanged, numbers as decimal text, other
    values as JSON text; null when absent or JSON null."""
    return F.when(
        ~is_json_null(value),
        F.coalesce(F.replace(F.try_variant_get(value, "$", "string"), F.lit(_MARK), F.lit("")), _as_json(value)),
    )


def without_null_fields(fields: Column) -> Column:
    """JSON text of an object map without its top-level null fields.

    Nested values, nested nulls included, are kept as they are, and numbers
    keep every digit.
    """
    return _as_json(F.map_filter(fields, lambda k, v: ~is_json_null(v)))
