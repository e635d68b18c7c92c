"""Every job against its plain-Python version on whole test tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from decimal import Decimal

import brute_force as B
import pytest

from changeflow.plans import dimension, documents, feed, ledger, splitter


def parsed_json(text):
    return None if text is None else json.loads(text, parse_float=Decimal)


def canonical(value):
    """JSON value with numbers compared by value (12.50 equals 12.5)."""
    if isinstance(value, dict):
        return {k: canonical(v) for k, v in value.items()}
    if isinstance(value, list):
        return [canonical(v) for v in value]
    if isinstance(value, Decimal):
        return format(value.normalize(), "f")
    if isinstance(value, int) and not isinstance(value, bool):
        return format(Decimal(value), "f")
    return value


def key_json(value) -> str:
    return json.dumps(canonical(value), sort_keys=True, ensure_ascii=False)


def rows(df):
    return [r.asDict() for r in df.collect()]


# -- the change topic ---------------------------------------------------------


def test_parse_change_envelopes(spark, data_dir):
    got = {(r["partition"], r["offset"]): r for r in rows(feed.parse_change_envelopes(spark, data_dir))}
    want = {}
    for rec in B.change_records(data_dir):
        obj, status = B.envelope(rec)
        if status != "malformed":
            want[(rec["partition"], rec["offset"])] = (rec, obj)
    assert got.keys() == want.keys()
    for k, (rec, obj) in want.items():
        g = got[k]
        assert g["timestamp"] == rec["timestamp"].replace(tzinfo=None) or g["timestamp"] == rec["timestamp"]
        assert (g["database"], g["table_name"], g["op_type"]) == (
            B.str_field(obj, "database"),
            B.str_field(obj, "table"),
            B.str_field(obj, "type"),
        )
        assert (g["source_ts"], g["xid"]) == (B.int_field(obj, "ts"), B.int_field(obj, "xid"))
        assert key_json(parsed_json(g["data_json"])) == key_json(obj.get("data"))
        assert key_json(parsed_json(g["old_json"])) == key_json(obj.get("old"))


def test_quarantine_bad_changes(spark, data_dir):
    got = Counter(tuple(r.values()) for r in rows(feed.quarantine_bad_changes(spark, data_dir)))
    want = Counter()
    for rec in B.change_records(data_dir):
        _, status = B.envelope(rec)
        if status is not None:
            want[(rec["partition"], rec["offset"], rec["value"], status)] += 1
    assert got == want


def test_split_outcome_counts(spark, data_dir):
    got = {(r["source_table"], r["outcome"]): r["records"] for r in rows(feed.split_outcome_counts(spark, data_dir))}
    want = Counter()
    for rec in B.change_records(data_dir):
        obj, status = B.envelope(rec)
        table = None if status == "malformed" else B.str_field(obj, "table")
        if status is not None:
            outcome = "rejected"
        elif not isinstance(obj.get("data"), dict) or not obj["data"]:
            outcome = "empty"
        elif table != "t_province":
            outcome = "not_selected"
        else:
            outcome = "routed"
        want[(table, outcome)] += 1
    assert got == dict(want)


def _forwarded_set(df):
    return Counter((r["topic"], r["source_partition"], r["source_offset"], key_json(parsed_json(r["value"]))) for r in rows(df))


def _expected_forwarded(items):
    return Counter((t, p, o, key_json(img)) for t, p, o, img, _ in items)


def test_split_province_changes(spark, data_dir):
    got = _forwarded_set(splitter.split_province_changes(spark, data_dir))
    assert got == _expected_forwarded(B.split(data_dir, B.province_rule))


def test_split_changes_by_rules(spark, data_dir):
    got = _forwarded_set(splitter.split_changes_by_rules(spark, data_dir))
    assert got == _expected_forwarded(B.split(data_dir, B.selected_by_rules))


def test_resume_split_from_ledger(spark, data_dir):
    got = _forwarded_set(splitter.resume_split_from_ledger(spark, data_dir))
    pos = {k[2]: v for k, v in B.latest_positions(data_dir, "shop_binlog", "splitter-00").items()}
    items = [i for i in B.split(data_dir, B.province_rule) if i[2] >= pos.get(i[1], -1)]
    assert got == _expected_forwarded(items)


def test_write_keyed_ods_topics(spark, data_dir):
    got = rows(splitter.write_keyed_ods_topics(spark, data_dir))
    items = B.split(data_dir, B.selected_by_rules)
    want = Counter((t, B.row_id_text(img), key_json(img)) for t, p, o, img, _ in items)
    have = Counter((r["topic"], r["key"], key_json(parsed_json(r["value"]))) for r in got)
    assert have == want
    by_part = defaultdict(list)
    key_part = {}
    for r in got:
        assert 0 <= r["partition"] < 4
        by_part[(r["topic"], r["partition"])].append(r["offset"])
        if r["key"] is not None:
            assert key_part.setdefault((r["topic"], r["key"]), r["partition"]) == r["partition"]
    for offsets in by_part.values():
        assert sorted(offsets) == list(range(len(offsets)))


def test_top_changed_rows(spark, data_dir):
    got = [(r["rank"], r["source_table"], r["row_id"], r["changes"]) for r in rows(feed.top_changed_rows(spark, data_dir))]
    counts = Counter()
    for rec in B.change_records(data_dir):
        obj, status = B.envelope(rec)
        if status is not None or B.str_field(obj, "table") is None:
            continue
        rid = B.row_id_text(obj.get("data"))
        if rid is not None:
            counts[(obj["table"], rid)] += 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:20]
    assert sorted(got) == [(i + 1, t, r, n) for i, ((t, r), n) in enumerate(ranked)]


def test_duplicate_deliveries(spark, data_dir):
    got = {(r["partition"], r["offset"], r["first_offset"]) for r in rows(feed.duplicate_deliveries(spark, data_dir))}
    first = {}
    recs = [r for r in B.change_records(data_dir) if r["value"] is not None]
    for r in recs:
        k = (r["partition"], r["key"], r["value"])
        first[k] = min(first.get(k, r["offset"]), r["offset"])
    want = {(r["partition"], r["offset"], first[(r["partition"], r["key"], r["value"])]) for r in recs if r["offset"] > first[(r["partition"], r["key"], r["value"])]}
    assert got == want


def test_late_records(spark, data_dir):
    got = {(r["topic"], r["partition"], r["offset"]): r["lateness_seconds"] for r in rows(feed.late_records(spark, data_dir))}
    recs = B.distinct_positions(B.load(data_dir, "change_log"))
    by_part = defaultdict(list)
    for r in recs:
        by_part[(r["topic"], r["partition"])].append(r)
    want = {}
    for (t, p), rs in by_part.items():
        ahead = None
        for r in sorted(rs, key=lambda x: x["offset"]):
            if ahead is not None and (ahead - r["timestamp"]).total_seconds() > 300:
                want[(t, p, r["offset"])] = (ahead - r["timestamp"]) / dt.timedelta(microseconds=1) / 1e6
            ahead = r["timestamp"] if ahead is None else max(ahead, r["timestamp"])
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], abs_tol=1e-6)


def test_row_image_field_census(spark, data_dir):
    got = {(r["source_table"], r["field_name"]): r["records"] for r in rows(feed.row_image_field_census(spark, data_dir))}
    want = Counter()
    for rec in B.change_records(data_dir):
        obj, status = B.envelope(rec)
        if status is not None or B.str_field(obj, "table") is None or not isinstance(obj.get("data"), dict):
            continue
        for name in obj["data"]:
            want[(obj["table"], name)] += 1
    assert got == dict(want)


def test_feed_offset_ranges(spark, data_dir):
    got = {(r["topic"], r["partition"]): (r["from_offset"], r["until_offset"], r["records"]) for r in rows(feed.feed_offset_ranges(spark, data_dir))}
    offs = defaultdict(set)
    for name in ("change_log", "ods_log"):
        for r in B.load(data_dir, name):
            offs[(r["topic"], r["partition"])].add(r["offset"])
    assert got == {k: (min(v), max(v) + 1, len(v)) for k, v in offs.items()}


def test_approx_distinct_changed_rows(spark, data_dir):
    got = {(r["source_table"], r["day"]): r["approx_rows"] for r in rows(feed.approx_distinct_changed_rows(spark, data_dir))}
    exact = defaultdict(set)
    for rec in B.change_records(data_dir):
        obj, status = B.envelope(rec)
        if status is not None or B.str_field(obj, "table") is None:
            continue
        rid = B.row_id_text(obj.get("data"))
        if rid is not None:
            exact[(obj["table"], rec["timestamp"].astimezone(dt.timezone.utc).date())].add(rid)
    assert got.keys() == exact.keys()
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.1 * len(ids)


def test_delivery_delay_percentiles(spark, data_dir):
    got = {r["source_table"]: r for r in rows(feed.delivery_delay_percentiles(spark, data_dir))}
    delays = defaultdict(list)
    for rec in B.change_records(data_dir):
        obj, status = B.envelope(rec)
        if status == "malformed" or B.str_field(obj, "table") is None or B.int_field(obj, "ts") is None:
            continue
        delays[obj["table"]].append(rec["timestamp"].timestamp() - obj["ts"])
    assert got.keys() == delays.keys()

    def exact(ds, q):
        q = min(max(q, 0.0), 1.0)
        need = q * len(ds)
        for i, d in enumerate(ds):
            if i + 1 >= need:
                return d
        return ds[-1]

    for table, ds in delays.items():
        ds.sort()
        assert got[table]["n"] == len(ds)
        for col, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert exact(ds, q - 0.01) - 1e-6 <= got[table][col] <= exact(ds, q + 0.01) + 1e-6


def test_change_counts_per_minute(spark, data_dir):
    got = {(r["source_table"], r["window_start"]): r["changes"] for r in rows(feed.change_counts_per_minute(spark, data_dir))}
    want = Counter()
    for rec in B.change_records(data_dir):
        obj, status = B.envelope(rec)
        if status == "malformed" or B.str_field(obj, "table") is None:
            continue
        ts = rec["timestamp"].astimezone(dt.timezone.utc).replace(second=0, microsecond=0, tzinfo=None)
        want[(obj["table"], ts)] += 1
    assert got == dict(want)


def test_archive_topic_records(spark, data_dir):
    got = rows(feed.archive_topic_records(spark, data_dir))
    recs = B.distinct_positions(B.load(data_dir, "change_log"))
    assert Counter((r["topic"], r["partition"], r["offset"], r["key"], r["value"]) for r in got) == Counter(
        (r["topic"], r["partition"], r["offset"], r["key"], r["value"]) for r in recs
    )


def test_order_user_status(spark, data_dir):
    got = {r["user_id"]: (r["if_consumerd"], r["orders"]) for r in rows(splitter.order_user_status(spark, data_dir))}
    users = {r["user_id"]: r["if_consumerd"] for r in B.load(data_dir, "user_status")}
    orders = Counter()
    for t, p, o, img, _ in B.split(data_dir, B.selected_by_rules):
        if t == "ods_order_warn" and img.get("user_id") is not None:
            orders[B.as_text(img["user_id"])] += 1
    assert got == {u: (users.get(u), n) for u, n in orders.items()}


# -- the area dimension -------------------------------------------------------


def _dim(df):
    return {r["ID"]: r for r in rows(df)}


def test_decode_province_images(spark, data_dir):
    got = {(r["partition"], r["offset"]): r for r in rows(dimension.decode_province_images(spark, data_dir))}
    want = {}
    for r in B.ods_province(data_dir):
        obj = B.parse_object(r["value"])
        if obj is not None:
            want[(r["partition"], r["offset"])] = B.bind_candidates(obj)
    assert got.keys() == want.keys()
    for k, cands in want.items():
        for c in B.AREA_COLUMNS:
            assert got[k][c] in cands[c], (k, c)


def test_quarantine_bad_images(spark, data_dir):
    got = Counter(tuple(r.values()) for r in rows(dimension.quarantine_bad_images(spark, data_dir)))
    want = Counter()
    for r in B.ods_province(data_dir):
        obj = B.parse_object(r["value"])
        if obj is None:
            want[(r["partition"], r["offset"], r["value"], "malformed")] += 1
        elif B.bind(obj)["ID"] is None:
            want[(r["partition"], r["offset"], r["value"], "null_key")] += 1
    assert got == want


def test_load_province_dimension(spark, data_dir):
    assert _dim(dimension.load_province_dimension(spark, data_dir)) == B.loaded_dimension(data_dir)


def test_changes_to_province_dimension(spark, data_dir):
    assert _dim(dimension.changes_to_province_dimension(spark, data_dir)) == B.province_dimension(data_dir)


def test_province_dimension_via_streams(spark, data_dir):
    assert _dim(dimension.province_dimension_via_streams(spark, data_dir)) == B.province_dimension(data_dir)


def test_province_dimension_with_deletes(spark, data_dir):
    got = _dim(dimension.province_dimension_with_deletes(spark, data_dir))
    assert got == B.province_dimension(data_dir, with_deletes=True)


def test_province_dimension_as_of(spark, data_dir):
    cutoff = dt.datetime(2026, 6, 4, tzinfo=dt.timezone.utc)
    assert _dim(dimension.province_dimension_as_of(spark, data_dir)) == B.province_dimension_as_of(data_dir, cutoff)


def test_province_dimension_diff(spark, data_dir):
    got = {r["ID"]: (r["change"], r["changed_columns"]) for r in rows(dimension.province_dimension_diff(spark, data_dir))}
    before, after = B.stored_dim(data_dir), B.loaded_dimension(data_dir)
    want = {}
    for k, row in after.items():
        if k not in before:
            want[k] = ("inserted", B.AREA_COLUMNS)
        else:
            cols = [c for c in B.AREA_COLUMNS if before[k][c] != row[c]]
            if cols:
                want[k] = ("updated", cols)
    assert got == want


def test_province_dimension_history(spark, data_dir):
    got = {}
    for r in rows(dimension.province_dimension_history(spark, data_dir)):
        got[(r["ID"], r["valid_from_offset"], r["valid_from_partition"])] = (
            tuple(r[c] for c in B.AREA_COLUMNS),
            (r["valid_to_offset"], r["valid_to_partition"]),
            r["is_current"],
        )
    versions = defaultdict(dict)
    for k, row in B.stored_dim(data_dir).items():
        versions[k][(-1, -1)] = row
    for r in B.ods_province(data_dir):
        obj = B.parse_object(r["value"])
        if obj is not None and B.bind(obj)["ID"] is not None:
            versions[B.bind(obj)["ID"]][(r["offset"], r["partition"])] = B.bind(obj)
    want = {}
    for k, vs in versions.items():
        order = sorted(vs)
        for i, o in enumerate(order):
            nxt = order[i + 1] if i + 1 < len(order) else (None, None)
            want[(k, o[0], o[1])] = (tuple(vs[o][c] for c in B.AREA_COLUMNS), nxt, i + 1 == len(order))
    assert got == want


def test_current_rows_all_tables(spark, data_dir):
    got = {(r["topic"], r["row_id"]): (r["image"], r["source_offset"]) for r in rows(dimension.current_rows_all_tables(spark, data_dir))}
    best = {}
    for r in B.distinct_positions(B.load(data_dir, "ods_log")):
        obj = B.parse_object(r["value"])
        rid = B.row_id_text(obj)
        if rid is None:
            continue
        k = (r["topic"], rid)
        if k not in best or (r["offset"], r["partition"]) > best[k][0]:
            best[k] = ((r["offset"], r["partition"]), r["value"], r["offset"])
    assert got == {k: (v[1], v[2]) for k, v in best.items()}


def test_area_hierarchy_paths(spark, data_dir):
    got = {r["ID"]: (r["ancestors"], r["depth"], r["top_code"], r["status"]) for r in rows(dimension.area_hierarchy_paths(spark, data_dir))}
    assert got == B.hierarchy(data_dir)


def test_orphan_area_parents(spark, data_dir):
    got = {(r["ID"], r["PCODE"]) for r in rows(dimension.orphan_area_parents(spark, data_dir))}
    dim = B.load(data_dir, "dim_province")
    codes = {r["CODE"] for r in dim if r["CODE"] is not None}
    assert got == {(r["ID"], r["PCODE"]) for r in dim if r["PCODE"] is not None and r["PCODE"] not in codes}


def test_lookup_areas_by_name(spark, data_dir):
    dim = B.load(data_dir, "dim_province")
    name = next(r["NAME"] for r in dim if r["NAME"] is not None)
    got = {r["ID"] for r in rows(dimension.lookup_areas_by_name(spark, data_dir, name))}
    assert got == {r["ID"] for r in dim if r["NAME"] == name}
    assert rows(dimension.lookup_areas_by_name(spark, data_dir, name + " ")) == [] or name + " " in {r["NAME"] for r in dim}


def test_export_dimension_json(spark, data_dir):
    got = {r["ID"]: json.loads(r["json"]) for r in rows(dimension.export_dimension_json(spark, data_dir))}
    want = {r["ID"]: {c: r[c] for c in B.AREA_COLUMNS if r[c] is not None} for r in B.load(data_dir, "dim_province")}
    assert got == want


# -- the ledger ---------------------------------------------------------------


def test_load_group_positions(spark, data_dir):
    got = {r["partition_id"]: r["topic_offset"] for r in rows(ledger.load_group_positions(spark, data_dir))}
    want = {k[2]: v for k, v in B.latest_positions(data_dir, "shop_binlog", "splitter-00").items()}
    assert got == want


def test_consumer_lag(spark, data_dir):
    got = {(r["group_id"], r["topic"], r["partition_id"]): (r["position"], r["end_offset"], r["pending"]) for r in rows(ledger.consumer_lag(spark, data_dir))}
    offs = defaultdict(set)
    for name in ("change_log", "ods_log"):
        for r in B.load(data_dir, name):
            offs[(r["topic"], r["partition"])].add(r["offset"])
    want = {}
    for (g, t, p), pos in B.latest_positions(data_dir).items():
        o = offs.get((t, p), set())
        want[(g, t, p)] = (pos, max(o) + 1 if o else None, sum(1 for x in o if x >= pos))
    assert got == want


def test_ledger_position_regressions(spark, data_dir):
    got = {(r["group_id"], r["topic"], r["partition_id"], r["saved_at"]): (r["previous_offset"], r["topic_offset"], r["batch_id"]) for r in rows(ledger.ledger_position_regressions(spark, data_dir))}
    saves = defaultdict(list)
    for r in {tuple(sorted(x.items())) for x in B.load(data_dir, "offset_ledger")}:
        r = dict(r)
        saves[(r["group_id"], r["topic"], r["partition_id"])].append(r)
    want = {}
    for k, rs in saves.items():
        rs.sort(key=lambda x: (x["saved_at"], x["topic_offset"]))
        for a, b in zip(rs, rs[1:]):
            if b["topic_offset"] < a["topic_offset"]:
                want[(*k, b["saved_at"].replace(tzinfo=None))] = (a["topic_offset"], b["topic_offset"], b["batch_id"])
    got = {(k[0], k[1], k[2], k[3].replace(tzinfo=None)): v for k, v in got.items()}
    assert got == want


def test_update_offset_ledger(spark, data_dir):
    got = {r["partition_id"]: (r["group_id"], r["topic"], r["topic_offset"]) for r in rows(ledger.update_offset_ledger(spark, data_dir))}
    pos = {k[2]: v for k, v in B.latest_positions(data_dir, "shop_binlog", "splitter-00").items()}
    ends = {}
    for r in B.change_records(data_dir):
        if r["offset"] >= pos.get(r["partition"], -1):
            ends[r["partition"]] = max(ends.get(r["partition"], -1), r["offset"] + 1)
    assert got == {p: ("splitter-00", "shop_binlog", e) for p, e in ends.items()}


# -- documents ----------------------------------------------------------------


def _doc_tuple(r):
    actors = None if r["actors"] is None else [(a["id"], a["name"]) if not isinstance(a, dict) else (a["id"], a["name"]) for a in r["actors"]]
    return (r["version"], r["id"], r["name"], r["score"], None if actors is None else tuple(actors))


def test_index_movie_documents(spark, data_dir):
    got = {(r["index_name"], r["doc_id"]): _doc_tuple(r) for r in rows(documents.index_movie_documents(spark, data_dir))}
    want = {k: _doc_tuple(r) for k, r in B.current_docs(data_dir, None).items()}
    assert got == want


def test_get_movies_by_id(spark, data_dir):
    got = {r["doc_id"]: _doc_tuple(r) for r in rows(documents.get_movies_by_id(spark, data_dir))}
    cur = B.current_docs(data_dir)
    ids = {r["doc_id"] for r in B.load(data_dir, "movie_docs") if r["index_name"] != "movie_index_5"}
    assert got == {d: _doc_tuple(r) for (i, d), r in cur.items() if d in ids}


def test_match_and_highlight_movie_names(spark, data_dir):
    q = "天龙"
    qt = set(B.tokens(q))
    cur = B.current_docs(data_dir)
    want = {d: (r["name"], len(qt & set(B.tokens(r["name"])))) for (i, d), r in cur.items() if r["name"] is not None and qt & set(B.tokens(r["name"]))}
    got = {r["doc_id"]: (r["name"], r["matched"]) for r in rows(documents.match_movie_names(spark, data_dir))}
    assert got == want
    hl = {r["doc_id"]: r["highlight"] for r in rows(documents.highlight_movie_names(spark, data_dir))}
    assert hl == {d: B.highlight(n, q) for d, (n, _) in want.items()}


def test_filter_movies_by_actor(spark, data_dir):
    a = "温若岚"
    cur = B.current_docs(data_dir)
    want = {}
    for (i, d), r in cur.items():
        n = sum(1 for x in (r["actors"] or []) if x is not None and x["name"] == a)
        if n:
            want[d] = (r["name"], n)
    got = {r["doc_id"]: (r["name"], r["appearances"]) for r in rows(documents.filter_movies_by_actor(spark, data_dir))}
    assert got == want


def _sorted_docs(docs, descending):
    with_score = [r for r in docs if r["score"] is not None]
    without = [r for r in docs if r["score"] is None]
    with_score.sort(key=lambda r: r["doc_id"])
    with_score.sort(key=lambda r: r["score"], reverse=descending)
    return with_score + sorted(without, key=lambda r: r["doc_id"])


@pytest.mark.parametrize("order,start,size", [("desc", 0, 20), ("asc", 0, 10), ("desc", 5, 7)])
def test_page_movies_by_score(spark, data_dir, order, start, size):
    cur = list(B.current_docs(data_dir).values())
    ranked = _sorted_docs(cur, order == "desc")[start : start + size]
    got = sorted((r["rank"], r["doc_id"]) for r in rows(documents.page_movies_by_score(spark, data_dir, order, start, size)))
    assert got == [(start + i + 1, r["doc_id"]) for i, r in enumerate(ranked)]


@pytest.mark.parametrize("descending,size", [(True, 20), (False, 10)])
def test_search_movies(spark, data_dir, descending, size):
    q, a = "天龙", "温若岚"
    qt = set(B.tokens(q))
    hits = [
        r
        for r in B.current_docs(data_dir).values()
        if r["name"] is not None
        and qt & set(B.tokens(r["name"]))
        and any(x is not None and x["name"] == a for x in (r["actors"] or []))
    ]
    ranked = _sorted_docs(hits, descending)[:size]
    job = documents.search_movies_score_desc if descending else documents.search_movies_score_asc
    got = sorted((r["rank"], r["doc_id"], r["highlight"]) for r in rows(job(spark, data_dir)))
    assert got == [(i + 1, r["doc_id"], B.highlight(r["name"], q)) for i, r in enumerate(ranked)]
