"""Column expressions: JSON change messages and text tokens."""

from changeflow.functions.json import (
    field,
    integral_value,
    is_json_null,
    json_text,
    object_map,
    parse_object,
    scalar_text,
    string_value,
    without_null_fields,
)
from changeflow.functions.text import highlight, query_tokens_pattern, tokens
from changeflow.functions.time import utc_date, utc_minute

__all__ = [
    "field",
    "integral_value",
    "is_json_null",
    "json_text",
    "object_map",
    "parse_object",
    "scalar_text",
    "string_value",
    "without_null_fields",
    "tokens",
    "highlight",
    "query_tokens_pattern",
    "utc_date",
    "utc_minute",
]
