"""Typed tables of the routed topics, against plain Python on whole test tables and made-up numbers."""

from collections import defaultdict
from decimal import Decimal

import brute_force as B
from test_jobs_match_brute_force import rows
from test_order_jobs import EXACT, current

from changeflow.operators.field_types import column_names, field_types, typed_rows
from changeflow.plans import dimension
from changeflow.session import new_output_dir


def narrowest(values):
    numbers = [v for v in values if isinstance(v, (int, Decimal)) and not isinstance(v, bool)]
    if values and all(isinstance(v, bool) for v in values):
        return "boolean"
    if not values or len(numbers) < len(values):
        return "string"
    if all(v % 1 == 0 and -(2**63) <= v < 2**63 for v in numbers):
        return "bigint"
    parts = [Decimal(v).normalize(EXACT).as_tuple() for v in numbers]
    scale = max(max(-p.exponent, 0) for p in parts)
    precision = scale + max(max(len(p.digits) + p.exponent, 0) if any(p.digits) else 0 for p in parts)
    return f"decimal({precision},{scale})" if precision <= 38 else "string"


def test_load_typed_topics(spark, data_dir):
    want, sizes = {}, {}
    for topic in {r["topic"] for r in B.load(data_dir, "ods_log")}:
        values, images = defaultdict(list), current(data_dir, topic).values()
        sizes[topic] = len(images)
        for image in images:
            for name, value in image.items():
                values[name] += [value] if value is not None else []
        want |= {(topic, name): (len(found), narrowest(found)) for name, found in values.items()}
    out = new_output_dir(spark, "typed")
    got = rows(dimension.load_typed_topics(spark, data_dir, out))
    assert len(got) == len(want) and {(r["topic"], r["field_name"]): (r["filled"], r["data_type"]) for r in got} == want
    for topic in {topic for topic, _ in want}:
        table = spark.read.parquet(f"{out}/topic={topic}")
        names = column_names(name for t, name in want if t == topic)
        filled = table.selectExpr("count(*) as rows", *[f"count(`{c}`) as `{c}`" for c in names.values()]).first()
        assert filled["rows"] == sizes[topic]
        assert {f: (filled[c], dict(table.dtypes)[c]) for f, c in names.items()} == {name: found for (t, name), found in want.items() if t == topic}


def test_types_hold_every_value(spark):
    columns = {
        "a": ["5.0", "-7", "9223372036854775807"], "b": ["5", "9223372036854775808"], "c": ["0.50", "120", "-0.001"], "d": ["true", "false", "null"],
        "e": ["1", '"1"'], "f": ["null"], "g": ["12345678901234567890123456789012345678", "0.5"], "h": ["0", "0.0"], "i": ["1.5e1", "2"], "A": ["{\"x\":1}"],
    }
    images = ["{" + ",".join(f'"{k}":{v[i]}' for k, v in columns.items() if i < len(v)) + "}" for i in range(3)]
    df = spark.createDataFrame([("t", image) for image in images], "topic string, image string")
    types = {r["field_name"]: r["data_type"] for r in field_types(df).collect()}
    assert types == {"a": "bigint", "b": "decimal(19,0)", "c": "decimal(6,3)", "d": "boolean", "e": "string", "f": "string", "g": "string", "h": "bigint", "i": "bigint", "A": "string"}
    typed = typed_rows(df, types)
    found = typed.collect()
    assert [r["a_2"] for r in found] == [5, -7, 2**63 - 1] and [r["A"] for r in found] == ['{"x":1}', None, None]
    assert [r["g"] for r in found] == ["12345678901234567890123456789012345678", "0.5", None] and [r["d"] for r in found] == [True, False, None]
