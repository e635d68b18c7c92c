"""Plain-Python versions of the jobs, row by row, for checking the Spark jobs.

They read the same Parquet tables with pyarrow and follow the rules of each
job directly, with Python's json module (Decimal numbers, repeated field
names refused). Slow but obvious; used on small tables only.
"""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

AREA_COLUMNS = ["ID", "NAME", "CODE", "PCODE", "FIELD_KEY", "DISTRICT_ID"]
AREA_FIELDS = ["id", "name", "code", "pcode", "fieldKey", "districtId"]


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated field name")
    return dict(pairs)


def parse_object(text):
    """The object in ``text``, or None unless it is exactly one JSON object."""
    if text is None:
        return None
    try:
        obj = json.loads(text, object_pairs_hook=_no_dupes, parse_float=Decimal)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def loads(text):
    return None if text is None else json.loads(text, parse_float=Decimal)


def dumps(value) -> str:
    return json.dumps(value, default=str, ensure_ascii=False)


def as_text(value):
    """Strings unchanged, numbers as decimal text, other values JSON text."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, Decimal)):
        return str(value)
    return dumps(value)


def distinct_positions(rows, keys=("topic", "partition", "offset")):
    seen, out = set(), []
    for r in rows:
        k = tuple(r[c] for c in keys)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def change_records(data_dir):
    rows = [r for r in load(data_dir, "change_log") if r["topic"] == "shop_binlog"]
    return distinct_positions(rows)


def envelope(r):
    """(obj, status) with status None, 'malformed' or 'bad_data'."""
    obj = parse_object(r["value"])
    if obj is None:
        return None, "malformed"
    if "data" in obj and obj["data"] is not None and not isinstance(obj["data"], dict):
        return obj, "bad_data"
    return obj, None


def str_field(obj, name):
    v = obj.get(name)
    return v if isinstance(v, str) else None


def int_field(obj, name):
    v = obj.get(name)
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**63) <= v < 2**63 else None


def forwarded(data: dict) -> dict:
    return {k: v for k, v in data.items() if v is not None}


def selected_by_rules(obj) -> bool:
    table, op = str_field(obj, "table"), str_field(obj, "type")
    if table in ("order_warn", "order_detail"):
        return op == "insert"
    return table in ("base_province", "user_warn", "sku_warn", "base_trademark", "base_category3", "spu_warn")


def split(data_dir, rule):
    """Forwarded (topic, source_partition, source_offset, image dict)."""
    out = []
    for r in change_records(data_dir):
        obj, status = envelope(r)
        if status is not None:
            continue
        data = obj.get("data")
        if not isinstance(data, dict) or not data or not rule(obj):
            continue
        out.append(("ods_" + obj["table"], r["partition"], r["offset"], forwarded(data), obj))
    return out


def province_rule(obj):
    return str_field(obj, "table") == "t_province"


def norm(name: str) -> str:
    return name.lower().replace("_", "").replace("-", "")


def bind(obj: dict) -> dict:
    out = {}
    for f, c in zip(AREA_FIELDS, AREA_COLUMNS):
        if f in obj:
            v = obj[f]
        else:
            cands = [k for k in obj if norm(k) == norm(f)]
            v = obj[cands[0]] if cands else None
        out[c] = as_text(v)
    return out


def bind_candidates(obj: dict) -> dict:
    """For each column, every value binding may give (several spellings)."""
    out = {}
    for f, c in zip(AREA_FIELDS, AREA_COLUMNS):
        if f in obj:
            out[c] = {as_text(obj[f])}
        else:
            out[c] = {as_text(obj[k]) for k in obj if norm(k) == norm(f)} or {None}
    return out


def stored_dim(data_dir):
    return {r["ID"]: {c: r[c] for c in AREA_COLUMNS} for r in load(data_dir, "dim_province")}


def apply_latest(dim, changes):
    """changes: (order tuple, ID, row or None for delete)."""
    best = {}
    for order, key, row in changes:
        if key not in best or order > best[key][0]:
            best[key] = (order, row)
    out = dict(dim)
    for key, (_, row) in best.items():
        if row is None:
            out.pop(key, None)
        else:
            out[key] = row
    return out


def province_dimension(data_dir, with_deletes=False):
    changes = []
    for topic, p, o, img, obj in split(data_dir, province_rule):
        row = bind(img)
        key = row["ID"]
        if key is None:
            continue
        if with_deletes and str_field(obj, "type") == "delete":
            row = None
        changes.append(((o, p), key, row))
    return apply_latest(stored_dim(data_dir), changes)


def province_dimension_as_of(data_dir, cutoff):
    recs = {(r["partition"], r["offset"]): r for r in change_records(data_dir)}
    changes = []
    for topic, p, o, img, obj in split(data_dir, province_rule):
        if recs[(p, o)]["timestamp"] > cutoff:
            continue
        row = bind(img)
        if row["ID"] is not None:
            changes.append(((o, p), row["ID"], row))
    return apply_latest(stored_dim(data_dir), changes)


def ods_province(data_dir):
    rows = [r for r in load(data_dir, "ods_log") if r["topic"] == "ods_t_province"]
    return distinct_positions(rows)


def loaded_dimension(data_dir):
    changes = []
    for r in ods_province(data_dir):
        obj = parse_object(r["value"])
        if obj is None:
            continue
        row = bind(obj)
        if row["ID"] is not None:
            changes.append(((r["offset"], r["partition"]), row["ID"], row))
    return apply_latest(stored_dim(data_dir), changes)


def hierarchy(data_dir):
    dim = load(data_dir, "dim_province")
    by_code = defaultdict(list)
    for r in dim:
        if r["CODE"] is not None:
            by_code[r["CODE"]].append(r)
    out = {}
    for r in dim:
        ancestors, reached, cur, status = [], {r["ID"]}, r, None
        while True:
            pc = cur["PCODE"]
            if pc is None:
                status = "top"
                break
            parents = by_code.get(pc, [])
            if not parents:
                status = "orphan"
                break
            if len(parents) > 1:
                status = "ambiguous"
                break
            p = parents[0]
            if p["ID"] in reached:
                status = "loop"
                break
            ancestors.append(p["CODE"])
            reached.add(p["ID"])
            cur = p
        out[r["ID"]] = (ancestors, len(ancestors), ancestors[-1] if ancestors else r["CODE"], status)
    return out


def tokens(text):
    import regex

    if text is None:
        return []
    return regex.findall(r"\p{Han}|[\p{L}\p{N}--\p{Han}]+", text.lower(), flags=regex.V1)


def current_docs(data_dir, index="movie_index_5"):
    best = {}
    for r in load(data_dir, "movie_docs"):
        if index is not None and r["index_name"] != index:
            continue
        k = (r["index_name"], r["doc_id"])
        if k not in best or r["version"] > best[k]["version"]:
            best[k] = r
    return best


def highlight(name, query):
    import regex

    qt = set(tokens(query))
    out, pos = [], 0
    for m in regex.finditer(r"\p{Han}|[\p{L}\p{N}--\p{Han}]+", name, flags=regex.V1):
        out.append(name[pos : m.start()])
        tok = m.group(0)
        out.append(f"<em>{tok}</em>" if tok.lower() in qt else tok)
        pos = m.end()
    out.append(name[pos:])
    return "".join(out)


def latest_positions(data_dir, topic=None, group=None):
    best = {}
    for r in set(tuple(sorted(x.items())) for x in load(data_dir, "offset_ledger")):
        r = dict(r)
        if topic is not None and r["topic"] != topic:
            continue
        if group is not None and r["group_id"] != group:
            continue
        k = (r["group_id"], r["topic"], r["partition_id"])
        o = (r["saved_at"], r["topic_offset"])
        if k not in best or o > best[k][0]:
            best[k] = (o, r["topic_offset"])
    return {k: v[1] for k, v in best.items()}


def row_id_text(data):
    if not isinstance(data, dict) or data.get("id") is None:
        return None
    return as_text(data["id"])
