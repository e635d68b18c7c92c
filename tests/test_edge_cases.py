"""Edge cases of parsing, routing, binding and upserting, on hand-built rows.

All messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeflow.operators import envelopes as E
from changeflow.operators.binding import bind_area, image_fields, rows_to_json
from changeflow.operators.dimension import ORDER, classify_images, image_changes, stored_rows
from changeflow.schemas import AREA_COLUMNS, LOG_SCHEMA
from changeflow.session import new_output_dir
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.streaming.splitter import classify_batch, one_per_position, rejected_rows, routed_rows

T0 = dt.datetime(2026, 6, 1)


def log(spark, values, topic="shop_binlog"):
    rows = [(None, v, topic, 0, i, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def split(spark, values):
    classified = one_per_position(classify_batch(log(spark, values), E.table_is(["t_province"])))
    routed = {r["source_offset"]: json.loads(r["value"], parse_float=Decimal) for r in routed_rows(classified).collect()}
    rejected = {r["offset"]: r["reason"] for r in rejected_rows(classified).collect()}
    return routed, rejected


def test_splitter_edge_cases(spark):
    values = [
        '{"table":"t_province","type":"insert","data":{"id":1}}',
        '{"table":"t_province","type":"delete","data":{"id":1}}',
        '{"table":"t_province","data":{"id":1}}',
        '{"table":"T_PROVINCE","type":"insert","data":{"id":1}}',
        '{"type":"insert","data":{"id":1}}',
        '{"table":"t_province","data":{}}',
        '{"table":"t_province","data":null}',
        '{"table":"t_province"}',
        '{"table":"t_province","data":{"id":null}}',
        '{"table":"t_province","data":[1]}',
        '{"table":"t_province","data":5}',
        "{bad",
        "[1]",
        "",
        None,
        '{"table":"t_province","table":"t_province","data":{"id":1}}',
        '{"table":"t_province","data":{"id":1,"x":12345678901234567890.123456789}}',
        '{"table":"t_province","data":{"id":1}} {"table":"t_province"}',
        '{"table":"t_province","data":{"id":1,"n":{"a":1,"a":2}}}',
        '  {"table":"t_province","data":{"id":2,"y":null,"z":{"q":null}}}  ',
        "null",
        "   ",
    ]
    routed, rejected = split(spark, values)
    assert routed == {
        0: {"id": 1},
        1: {"id": 1},
        2: {"id": 1},
        8: {},
        16: {"id": 1, "x": Decimal("12345678901234567890.123456789")},
        19: {"id": 2, "z": {"q": None}},
    }
    assert rejected == {
        9: "bad_data",
        10: "bad_data",
        11: "malformed",
        12: "malformed",
        13: "malformed",
        14: "malformed",
        15: "malformed",
        17: "malformed",
        18: "malformed",
        20: "malformed",
        21: "malformed",
    }


def test_rules_predicate(spark):
    values = [
        '{"table":"order_warn","type":"insert","data":{"id":1}}',
        '{"table":"order_warn","type":"bootstrap-insert","data":{"id":1}}',
        '{"table":"order_detail","type":"update","data":{"id":1}}',
        '{"table":"user_warn","type":null,"data":{"id":1}}',
        '{"table":"base_province","data":{"id":1}}',
        '{"table":"t_province","type":"insert","data":{"id":1}}',
        '{"table":"cart_info","type":"insert","data":{"id":1}}',
    ]
    classified = one_per_position(classify_batch(log(spark, values), E.rules_predicate(E.DEFAULT_RULES)))
    got = {r["source_offset"]: r["topic"] for r in routed_rows(classified).collect()}
    assert got == {0: "ods_order_warn", 3: "ods_user_warn", 4: "ods_base_province"}


def test_binding_is_lenient_and_exact_spelling_wins(spark):
    values = [
        '{"id":7,"field_key":"a","NAME":"n","extra":1}',
        '{"id":7,"field_key":"a","fieldKey":"b"}',
        '{"ID":"07","Name":" spaced\\t","district-id":12.5,"pcode":{"a":1},"code":true}',
        '{"name":"no id"}',
        '{}',
    ]
    df = log(spark, values, "ods_t_province").select("offset", *bind_area(image_fields(F.col("value"))))
    got = {r["offset"]: tuple(r[c] for c in AREA_COLUMNS) for r in df.collect()}
    assert got[0] == ("7", "n", None, None, "a", None)
    assert got[1] == ("7", None, None, None, "b", None)
    assert got[2] == ("07", " spaced\t", "true", '{"a":1}', None, "12.5")
    assert got[3][0] is None and got[4] == (None,) * 6


def test_image_quarantine_reasons(spark):
    values = ['{"id":1}', '{"name":"x"}', "{}", '{"id":null}', "{bad", None, '{"id":1,"id":2}']
    got = {r["offset"]: r["reason"] for r in classify_images(log(spark, values, "ods_t_province")).collect()}
    assert got == {0: None, 1: "null_key", 2: "null_key", 3: "null_key", 4: "malformed", 5: "malformed", 6: "malformed"}


def test_rows_to_json_refuses_duplicate_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("a", "a")
    with pytest.raises(ValueError):
        rows_to_json(df)
    out = rows_to_json(spark.createDataFrame([("1", None)], "ID string, NAME string"), key="ID").first()
    assert json.loads(out["json"]) == {"ID": "1"}


# -- keyed table ------------------------------------------------------------------


def area_changes(spark, rows):
    """rows: (offset, ID, NAME, PCODE[, deleted])."""
    data = [
        (str(i), n, None, p, None, None, o, 0, bool(rest[0]) if rest else False)
        for o, i, n, p, *rest in rows
    ]
    schema = "ID string, NAME string, CODE string, PCODE string, FIELD_KEY string, DISTRICT_ID string, _offset bigint, _partition int, _deleted boolean"
    return spark.createDataFrame(data, schema)


def table_rows(table):
    df = table.read()
    return {} if df is None else {r["ID"]: (r["NAME"], r["PCODE"]) for r in df.collect()}


def new_table(spark, name):
    return KeyedTable(spark, new_output_dir(spark, name), keys=["ID"], order=ORDER, values=AREA_COLUMNS[1:], num_buckets=4)


def test_keyed_table_orders_by_sequence_across_batches(spark):
    table = new_table(spark, "keyed_order")
    table.upsert(area_changes(spark, [(9, 1, "nine", "p")]))
    table.upsert(area_changes(spark, [(4, 1, "four", "p")]))
    assert table_rows(table) == {"1": ("nine", "p")}
    table.upsert(area_changes(spark, [(10, 1, "ten", None)]))
    assert table_rows(table) == {"1": ("ten", None)}


def test_keyed_table_replay_and_empty_batch_leave_it_unchanged(spark):
    table = new_table(spark, "keyed_replay")
    batch = area_changes(spark, [(1, 1, "a", "p"), (2, 2, "b", "q"), (3, 1, "c", "p")])
    table.upsert(batch)
    before, version = table_rows(table), table.version()
    table.upsert(batch)
    assert table_rows(table) == before == {"1": ("c", "p"), "2": ("b", "q")}
    current = table.version()
    assert current == version + 1
    assert table.upsert(batch.limit(0)) == current
    assert table.version() == current
    assert table_rows(table) == before


def test_keyed_table_tombstones(spark):
    table = new_table(spark, "keyed_tombstones")
    table.upsert(area_changes(spark, [(1, 1, "a", "p"), (2, 2, "b", "p")]))
    table.upsert(area_changes(spark, [(5, 1, "a", "p", True)]))
    assert table_rows(table) == {"2": ("b", "p")}
    table.upsert(area_changes(spark, [(3, 1, "old", "p")]))
    assert table_rows(table) == {"2": ("b", "p")}
    table.upsert(area_changes(spark, [(6, 1, "back", "p")]))
    assert table_rows(table) == {"1": ("back", "p"), "2": ("b", "p")}


def test_keyed_table_any_split_gives_one_result(spark):
    import random

    rng = random.Random(7)
    changes = [(o, rng.randrange(6), f"n{o}", rng.choice(["p", None])) for o in range(40)]
    whole = new_table(spark, "keyed_whole")
    whole.upsert(area_changes(spark, changes))
    for trial in range(2):
        shuffled = changes[:]
        rng.shuffle(shuffled)
        parts = sorted(rng.sample(range(1, len(shuffled)), 3))
        table = new_table(spark, f"keyed_split_{trial}")
        start = 0
        for end in parts + [len(shuffled)]:
            table.upsert(area_changes(spark, shuffled[start:end]))
            start = end
        table.upsert(area_changes(spark, shuffled[: parts[0]]))
        assert table_rows(table) == table_rows(whole)


def test_stored_rows_lose_to_any_change(spark):
    dim = spark.createDataFrame([("1", "old", "c", "p", "prov", "9")], ",".join(f"{c} string" for c in AREA_COLUMNS))
    images = image_changes(classify_images(log(spark, ['{"id":1,"name":"new"}'], "ods_t_province")))
    table = new_table(spark, "keyed_stored")
    table.upsert(stored_rows(dim).unionByName(images))
    assert table_rows(table) == {"1": ("new", None)}


def test_lookup_by_name_binds_the_name_as_a_parameter(spark):
    import tempfile

    from changeflow.plans.dimension import lookup_areas_by_name

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("1", "a'b", "c1", None, "prov", "1"), ("2", "a'b ", "c2", "c1", "city", "2"), ("3", None, "c3", "c1", "city", "3")]
    spark.createDataFrame(rows, ",".join(f"{c} string" for c in AREA_COLUMNS)).write.parquet(f"{folder}/dim_province.parquet")
    assert [r["ID"] for r in lookup_areas_by_name(spark, folder, "a'b").collect()] == ["1"]
    assert lookup_areas_by_name(spark, folder, "nobody").count() == 0


def test_documents_from_json(spark):
    from changeflow.operators.documents import documents_from_json
    from changeflow.schemas import MOVIE_SCHEMA
    from pyspark.sql.types import StructType

    body = StructType([f for f in MOVIE_SCHEMA.fields if f.name in ("id", "name", "score", "actors")])
    # A made-up movie document.
    text = '{"id":12,"name":"海边书店","score":7.5,"actors":[{"id":42,"name":"林小雨"}]}'
    row = documents_from_json(spark.createDataFrame([("2", text)], "doc_id string, body string"), "body", body).first()
    assert (row["doc_id"], row["id"], row["name"], row["actors"][0]["name"]) == ("2", 12, "海边书店", "林小雨")


def test_utc_buckets_ignore_the_session_time_zone(spark):
    from changeflow.functions.time import utc_date, utc_minute

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql("SELECT timestamp'2026-06-03 23:59:30+00:00' AS t")
        row = df.select(utc_date(F.col("t")).alias("d"), F.unix_micros(utc_minute(F.col("t"))).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["d"] == dt.date(2026, 6, 3)
    assert row["m"] == int(dt.datetime(2026, 6, 3, 23, 59, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_positions_to_kafka_offsets(spark):
    from changeflow.sources.topics import positions_to_kafka_offsets

    positions = spark.createDataFrame([(0, 12), (3, 7)], "partition_id int, topic_offset bigint")
    assert json.loads(positions_to_kafka_offsets("shop_binlog", positions)) == {"shop_binlog": {"0": 12, "3": 7}}
    every = json.loads(positions_to_kafka_offsets("shop_binlog", positions, partitions=4))
    assert every == {"shop_binlog": {"0": 12, "1": -2, "2": -2, "3": 7}}
