"""Properties over generated feeds: outcomes add up; batching never matters.

Every message here is generated for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changeflow.operators import audit
from changeflow.operators import envelopes as E
from changeflow.operators.dimension import stored_rows
from changeflow.plans.dimension import area_table
from changeflow.schemas import AREA_COLUMNS, LOG_SCHEMA
from changeflow.session import new_output_dir
from changeflow.streaming.dimension import DimensionLoader
from changeflow.streaming.splitter import classify_batch, one_per_position, routed_rows

T0 = dt.datetime(2026, 6, 1)

change = st.fixed_dictionaries(
    {
        "table": st.sampled_from(["t_province", "order_warn", "T_PROVINCE", None]),
        "type": st.sampled_from(["insert", "update", "delete", None]),
        "data": st.one_of(
            st.none(),
            st.just({}),
            st.just([1]),
            st.fixed_dictionaries({"id": st.integers(0, 4), "name": st.sampled_from(["a", "b", " c", None])}),
        ),
    }
)
message = st.one_of(
    change.map(lambda c: json.dumps({k: v for k, v in c.items() if v is not None or k == "data"})),
    st.sampled_from(["{bad", "[1]", "", "null", '{"a":1,"a":2}']),
    st.none(),
)
feed = st.lists(st.tuples(st.integers(0, 2), message), min_size=1, max_size=30)


def records(spark, items, topic="shop_binlog"):
    rows = [(None, v, topic, p, i, T0) for i, (p, v) in enumerate(items)]
    rows += rows[:2]  # copies of the first records
    return spark.createDataFrame(rows, LOG_SCHEMA)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(items=feed)
def test_outcomes_add_up_to_the_records_read(spark, items):
    recs = records(spark, items)
    counts = audit.outcome_counts(E.parse_envelopes(recs), E.table_is(["t_province"])).collect()
    assert sum(r["records"] for r in counts) == len(items)
    routed = sum(r["records"] for r in counts if r["outcome"] == E.ROUTED)
    assert routed_rows(one_per_position(classify_batch(recs, E.table_is(["t_province"])))).count() == routed


images = st.lists(
    st.tuples(
        st.integers(0, 2),
        st.fixed_dictionaries({"id": st.integers(0, 5), "name": st.sampled_from(["x", "y", None])}).map(json.dumps),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(items=images, cuts=st.lists(st.integers(1, 24), max_size=3), data=st.data())
def test_any_batching_reordering_or_replay_gives_one_dimension(spark, items, cuts, data):
    dim = spark.createDataFrame([("1", "stored", None, None, None, None)], ",".join(f"{c} string" for c in AREA_COLUMNS))
    recs = records(spark, items, "ods_t_province").collect()
    bounds = sorted({c for c in cuts if c < len(recs)})
    batches = [recs[a:b] for a, b in zip([0, *bounds], [*bounds, len(recs)])]
    order = data.draw(st.permutations(range(len(batches))))

    def load(batch_list, name):
        out = new_output_dir(spark, name)
        table = area_table(spark, f"{out}/dim")
        table.upsert(stored_rows(dim))
        loader = DimensionLoader(table, f"{out}/q", f"{out}/l", f"{out}/c", "g")
        for i, b in enumerate(batch_list):
            loader.process_batch(spark.createDataFrame(b, LOG_SCHEMA), i)
        return sorted(tuple(r) for r in table.read().select(*AREA_COLUMNS).collect())

    whole = load([recs], "prop_whole")
    split = load([batches[i] for i in order] + [batches[0]], "prop_split")
    assert split == whole
