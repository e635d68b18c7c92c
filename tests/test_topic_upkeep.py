"""Source transactions, erased users, landed exports and areas as ordered, against plain Python on whole test tables."""

import datetime as dt
from collections import Counter, defaultdict

import brute_force as B
from test_jobs_match_brute_force import rows

from changeflow.operators.orders import area_names_as_ordered
from changeflow.plans import change_log, feed, orders
from changeflow.schemas import LOG_SCHEMA
from changeflow.session import new_output_dir
from changeflow.sinks.landing import LandingTable


def place(record):
    return record["offset"], record["partition"]


def usable(record):
    """The envelope of a change that names its table and a row, else None."""
    obj = B.parse_object(record["value"])
    named = obj is not None and B.str_field(obj, "table") is not None and isinstance(obj.get("data"), dict)
    return obj if named and B.row_id_text(obj["data"]) is not None else None


def test_join_source_transactions(spark, data_dir):
    seen, changes, complete = set(), defaultdict(list), set()
    for r in sorted(B.change_records(data_dir), key=place):
        message = (r["partition"], r["key"], r["value"])
        obj = B.parse_object(r["value"])
        if obj is None or message in seen or B.int_field(obj, "xid") is None:
            continue
        seen.add(message)
        changes[obj["xid"]].append(B.str_field(obj, "table"))
        if obj.get("commit") is True:
            complete.add(obj["xid"])
    want = {x: (len(tables), sorted({t for t in tables if t is not None}), x in complete) for x, tables in changes.items()}
    got = rows(feed.join_source_transactions(spark, data_dir))
    assert len(got) == len(want)
    assert {r["xid"]: (r["changes"], r["source_tables"], r["complete"]) for r in got} == want


def erased(records):
    table_of, last, belongs = defaultdict(list), {}, defaultdict(set)
    for r in records:
        if obj := usable(r):
            key = (obj["table"], B.row_id_text(obj["data"]))
            table_of[key].append(r)
            belongs[key].add((B.as_text(obj["data"].get("user_id")), B.as_text(obj["data"].get("order_id"))))
            if key not in last or place(r) > last[key][0]:
                last[key] = place(r), obj.get("type")
    users = {k for k, (_, kind) in last.items() if k[0] == "user_warn" and kind == "delete"}
    ids = {k[1] for k in users}
    of_users = {k for k, named in belongs.items() if k[0] in ("order_warn", "cart_info", "comment_info") and any(u in ids for u, _ in named)}
    order_ids = {k[1] for k in of_users if k[0] == "order_warn"}
    of_orders = {k for k, named in belongs.items() if k[0] in ("order_detail", "payment_info") and any(o in order_ids for _, o in named)}
    return {k: table_of[k] for k in users | of_users | of_orders}


def test_erase_deleted_users(spark, data_dir):
    want = erased(B.change_records(data_dir))
    out = new_output_dir(spark, "erased")
    got = rows(feed.erase_deleted_users(spark, data_dir, out))
    assert len(got) == len(want)
    assert {(r["source_table"], r["row_id"]): r["records"] for r in got} == {k: len(v) for k, v in want.items()}

    gone = {place(r) for found in want.values() for r in found}
    columns = LOG_SCHEMA.fieldNames()
    kept = Counter(map(tuple, spark.read.parquet(f"{out}/change_log.parquet").select(*columns).collect()))
    assert kept == Counter(tuple(r) for r in change_log(spark, data_dir).select(*columns).collect() if (r["offset"], r["partition"]) not in gone)
    assert feed.erase_deleted_users(spark, out).count() == 0


def test_land_overlapping_exports(spark, data_dir):
    records = B.distinct_positions(B.load(data_dir, "change_log"))
    utc = lambda r: r["timestamp"].replace(tzinfo=None)
    stored, highest, want = set(), {}, {}
    for day in sorted({utc(r).date() for r in records}):
        start = dt.datetime.combine(day, dt.time())
        before = dict(highest)
        for r in records:
            if start - dt.timedelta(hours=6) <= utc(r) < start + dt.timedelta(days=1):
                log, position = (r["topic"], r["partition"]), (r["topic"], r["partition"], r["offset"])
                counts = want.setdefault((day, *log), [0, 0, 0, 0])
                counts[0] += 1
                counts[1 if position in stored else 2] += 1
                counts[3] += position not in stored and r["offset"] < before.get(log, -1)
                stored.add(position)
                highest[log] = max(highest.get(log, -1), r["offset"])
    out = new_output_dir(spark, "landed")
    got = rows(feed.land_overlapping_exports(spark, data_dir, location=out))
    assert len(got) == len(want)
    assert {(r["export_date"], r["topic"], r["partition"]): [r["received"], r["repeated"], r["stored"], r["filled"]] for r in got} == want
    landed = LandingTable(spark, out).read().select("topic", "partition", "offset").collect()
    assert len(landed) == len(stored) and set(map(tuple, landed)) == stored


def test_an_export_loaded_again_stores_nothing(spark):
    table = LandingTable(spark, new_output_dir(spark, "landed"))
    at = dt.datetime(2026, 6, 1)
    export = lambda offsets: spark.createDataFrame([(None, str(o), "t", 0, o, at) for o in offsets], LOG_SCHEMA)
    for number, offsets in enumerate([[5, 7, 7, 9], [6, 7, 9, 12], [6, 7, 9, 12]]):
        table.load(export(offsets), number)
        table.load(export(offsets), number)  # stopped and repeated
    loads = sorted((r["_batch"], r["received"], r["repeated"], r["stored"], r["filled"]) for r in table.loads().collect())
    assert [load[1:] for load in loads] == [(3, 0, 3, 0), (4, 2, 2, 1), (4, 4, 0, 0)]
    assert sorted(r["offset"] for r in table.read().collect()) == [5, 6, 7, 9, 12]


def test_order_areas_as_ordered(spark, data_dir):
    versions, placed = defaultdict(list), {}
    for area in B.load(data_dir, "dim_province"):
        versions[area["ID"]].append((None, (-1, -1), area["NAME"]))
    for r in B.change_records(data_dir):
        obj, status = B.envelope(r)
        data = obj and obj.get("data")
        if status is None and isinstance(data, dict) and data and obj.get("table") == "t_province":
            area = B.bind(B.forwarded(data))
            versions[area["ID"]].append((r["timestamp"], place(r), area["NAME"]))
        if usable(r) and obj["table"] == "order_warn":
            key = B.row_id_text(data)
            if key not in placed or place(r) < placed[key][0]:
                placed[key] = place(r), r["timestamp"], B.as_text(data.get("province_id"))
    want = {}
    for key, (_, at, area) in placed.items():
        known = [(position, name) for changed, position, name in versions.get(area, []) if changed is None or changed <= at]
        want[key] = at.replace(tzinfo=None), area, max(known, key=lambda v: v[0])[1] if known and area is not None else None
    got = rows(orders.order_areas_as_ordered(spark, data_dir))
    assert len(got) == len(want)
    assert {r["order_id"]: (r["ordered_at"], r["province_id"], r["area_name"]) for r in got} == want


def test_area_names_do_not_depend_on_time_slices(spark):
    at = lambda second: dt.datetime(2026, 6, 1, 0, 0, second)
    areas = spark.createDataFrame(
        [("1", "stored", -1, -1, None), ("1", "late", 3, 0, at(20)), ("1", "newest", 9, 0, at(10)), ("2", None, 4, 0, at(5)), (None, "none", 5, 0, at(1))],
        "ID string, NAME string, _offset bigint, _partition int, changed_at timestamp",
    )
    placed = spark.createDataFrame([("a", at(9), "1"), ("b", at(10), "1"), ("c", at(30), "1"), ("d", at(4), "2"), ("e", at(5), "2"), ("f", at(5), None), ("g", at(5), "9")], "order_id string, ordered_at timestamp, province_id string")
    for width in (1, 3_000_000, 600_000_000):
        found = {r["order_id"]: r["area_name"] for r in area_names_as_ordered(placed, areas, width).collect()}
        assert found == {"a": "stored", "b": "newest", "c": "newest", "d": None, "e": None, "f": None, "g": None}
