"""Order facts, totals, widened lines, field changes and kept versions against plain Python on whole test tables."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal

import brute_force as B
from pyspark.sql import functions as F
from test_jobs_match_brute_force import canonical, parsed_json, rows

from changeflow.functions.json import comparable_text
from changeflow.plans import dimension, feed, orders
from changeflow.session import new_output_dir

EXACT = Context(prec=200)


def current(data_dir, topic):
    best = {}
    for r in B.distinct_positions(B.load(data_dir, "ods_log")):
        image = B.parse_object(r["value"])
        key = B.row_id_text(image)
        if r["topic"] == topic and key is not None and (key not in best or (r["offset"], r["partition"]) > best[key][0]):
            best[key] = (r["offset"], r["partition"]), image
    return {k: image for k, (_, image) in best.items()}


def amount(value):
    if isinstance(value, bool) or not isinstance(value, (int, Decimal)):
        return None
    rounded = Decimal(value).quantize(Decimal("1e-9"), ROUND_HALF_UP, EXACT)
    return rounded if abs(rounded) < 10**29 else None


def expected_facts(data_dir):
    areas = {r["ID"]: r["NAME"] for r in B.load(data_dir, "dim_province")}
    customers = {r["user_id"] for r in B.load(data_dir, "user_status") if r["if_consumerd"] == "1"}
    facts, first = {}, {}
    for key, image in current(data_dir, "ods_order_warn").items():
        user, area, at = (B.as_text(image.get(n)) for n in ("user_id", "province_id", "create_time"))
        facts[key] = [user, area, at, amount(image.get("total_amount")), areas.get(area)]
        if user is not None:
            first[user] = min(first.get(user, (True, "\U0010ffff", "\U0010ffff")), (at is None, at or "", key))
    return {k: (*f, None if f[0] is None else f[0] not in customers and first[f[0]][2] == k) for k, f in facts.items()}


def test_load_order_facts(spark, data_dir):
    got = {r["order_id"]: tuple(r)[1:] for r in orders.load_order_facts(spark, data_dir).collect()}
    assert got == expected_facts(data_dir)


def test_order_facts_survive_replays(spark):
    columns = "order_id string, user_id string, province_id string, create_time string, total_amount decimal(38,9), _offset bigint, _partition int"
    areas = spark.createDataFrame([("1", "North")], "ID string, NAME string")
    tables = orders.OrderFacts(spark, new_output_dir(spark, "order_facts"))
    tables.start_from(spark.createDataFrame([("u1", "1"), ("u2", None)], "user_id string, if_consumerd string"))
    batches = [[("a", "u2", "1", "09:00", None, 0, 0), ("b", "u1", None, "08:00", None, 1, 0), ("c", None, "1", None, None, 2, 0)], [("a", "u2", "2", "09:00", None, 5, 0), ("d", "u2", "1", "07:00", None, 6, 0), ("e", "u3", "1", None, None, 7, 0)]]
    state = []
    for number in (0, 0, 1, 1):
        tables.load(spark.createDataFrame(batches[number], columns), areas, number)
        state.append((sorted((r.order_id, r.area_name, r.first_order) for r in tables.facts.read().collect()), sorted(map(tuple, tables.users.read().collect()))))
    assert state[0] == state[1] and state[2] == state[3]
    assert state[3][0] == [("a", None, True), ("b", None, False), ("c", "North", None), ("d", "North", False), ("e", "North", True)]


def test_order_totals_by_area(spark, data_dir):
    areas = B.load(data_dir, "dim_province")
    paths, by_code = B.hierarchy(data_dir), defaultdict(list)
    for r in areas:
        by_code[r["CODE"]].append(r["ID"])
    want = {}
    for user, area, _, total, *_ in expected_facts(data_dir).values():
        if area in paths:
            for to in {area, *(i for code in paths[area][0] for i in by_code[code])}:
                n, money = want.get(to, (0, None))
                want[to] = n + 1, money if total is None else EXACT.add(total, money or 0)
    names = {r["ID"]: r["NAME"] for r in areas}
    got = {r["ID"]: (r["NAME"], r["orders"], r["total_amount"]) for r in rows(orders.order_totals_by_area(spark, data_dir))}
    assert got == {k: (names[k], *v) for k, v in want.items()}


def test_widen_order_lines(spark, data_dir):
    tables = {t: current(data_dir, f"ods_{t}") for t in ("order_detail", "sku_warn", "spu_warn", "base_trademark", "base_category3")}
    text = lambda image, name: B.as_text(image.get(name))
    want = {}
    for key, line in tables["order_detail"].items():
        product = tables["sku_warn"].get(text(line, "sku_id"), {})
        number = line.get("sku_num")
        whole = isinstance(number, (int, Decimal)) and not isinstance(number, bool) and number % 1 == 0
        name = lambda table, key, field: text(tables[table].get(text(product, key), {}), field)
        want[key] = (
            text(line, "order_id"), text(line, "sku_id"), text(line, "sku_name"), int(number) if whole else None, amount(line.get("order_price")),
            name("spu_warn", "spu_id", "spu_name"), name("base_trademark", "tm_id", "tm_name"), name("base_category3", "category3_id", "name"),
        )
    found = orders.widen_order_lines(spark, data_dir).collect()
    assert len(found) == len(want) and {r["line_id"]: tuple(r)[1:] for r in found} == want


def test_audit_field_changes(spark, data_dir):
    want = {}
    for r in B.change_records(data_dir):
        obj, _ = B.envelope(r)
        if obj and B.str_field(obj, "table") is not None and obj.get("type") == "update" and isinstance(obj.get("data"), dict) and isinstance(obj.get("old"), dict):
            for name, old in obj["old"].items():
                new = obj["data"].get(name)
                if canonical(old) != canonical(new):
                    want[r["partition"], r["offset"], name] = (obj["table"], B.row_id_text(obj["data"]), canonical(old), canonical(new))
    found = rows(feed.audit_field_changes(spark, data_dir))
    got = {(r["partition"], r["offset"], r["field_name"]): (r["source_table"], r["row_id"], canonical(parsed_json(r["old_value"])), canonical(parsed_json(r["new_value"]))) for r in found}
    assert len(found) == len(got) and got == want


def test_json_values_compare_by_value(spark):
    pairs = [("1.0", "1", True), ('{"a":1,"b":[2.50]}', '{"b":[2.5],"a":1.00}', True), ('"1.0"', '"1"', False), ("1e2", "100", True), ("-0.0", "0", True), ("0.5", "0.50", True), ("100", "10", False), ("1.05", "1.5", False)]
    df = spark.createDataFrame(pairs, "a string, b string, same boolean").select("a", "b", "same", comparable_text(F.parse_json("a")).alias("x"), comparable_text(F.parse_json("b")).alias("y"))
    assert [r for r in df.collect() if (r.x == r.y) != r.same] == []


def test_prune_dimension_versions(spark, data_dir):
    images = defaultdict(list)
    for r in B.ods_province(data_dir):
        obj = B.parse_object(r["value"])
        bound = obj and B.bind(obj)
        if bound and bound["ID"] is not None:
            images[r["timestamp"].date()].append(((r["offset"], r["partition"]), bound))
    held = {k: ((-1, -1), v) for k, v in B.stored_dim(data_dir).items()}
    want = []
    for day in sorted(images):
        before = dict(held)
        for position, row in images[day]:
            if row["ID"] not in held or position > held[row["ID"]][0]:
                held[row["ID"]] = position, row
        want.append((day, len(held), sum(k not in before or before[k][1] != v for k, (_, v) in held.items())))
    assert sorted(map(tuple, dimension.prune_dimension_versions(spark, data_dir).collect())) == want[-3:]
