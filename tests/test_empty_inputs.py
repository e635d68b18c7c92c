"""Every job on tables with no rows returns no rows (or zero counts) and
does not fail."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest

from changeflow.plans import dimension, documents, feed, ledger, orders, splitter

TABLES = ["change_log", "ods_log", "dim_province", "offset_ledger", "movie_docs", "user_status"]

JOBS = [
    feed.parse_change_envelopes,
    feed.quarantine_bad_changes,
    feed.split_outcome_counts,
    feed.feed_offset_ranges,
    feed.change_counts_per_minute,
    feed.top_changed_rows,
    feed.duplicate_deliveries,
    feed.late_records,
    feed.row_image_field_census,
    feed.approx_distinct_changed_rows,
    feed.delivery_delay_percentiles,
    feed.archive_topic_records,
    splitter.split_province_changes,
    splitter.split_changes_by_rules,
    splitter.resume_split_from_ledger,
    splitter.write_keyed_ods_topics,
    splitter.order_user_status,
    feed.audit_field_changes,
    feed.join_source_transactions,
    feed.erase_deleted_users,
    feed.land_overlapping_exports,
    orders.order_areas_as_ordered,
    orders.load_order_facts,
    orders.order_totals_by_area,
    orders.widen_order_lines,
    dimension.prune_dimension_versions,
    dimension.decode_province_images,
    dimension.quarantine_bad_images,
    dimension.load_province_dimension,
    dimension.changes_to_province_dimension,
    dimension.province_dimension_with_deletes,
    dimension.province_dimension_via_streams,
    dimension.province_dimension_as_of,
    dimension.province_dimension_diff,
    dimension.province_dimension_history,
    dimension.current_rows_all_tables,
    dimension.load_typed_topics,
    dimension.area_hierarchy_paths,
    dimension.orphan_area_parents,
    dimension.lookup_areas_by_name,
    dimension.export_dimension_json,
    ledger.load_group_positions,
    ledger.consumer_lag,
    ledger.ledger_position_regressions,
    ledger.update_offset_ledger,
    documents.index_movie_documents,
    documents.get_movies_by_id,
    documents.match_movie_names,
    documents.filter_movies_by_actor,
    documents.page_movies_by_score,
    documents.highlight_movie_names,
    documents.search_movies_score_desc,
    documents.search_movies_score_asc,
]


@pytest.fixture(scope="module")
def empty_dir(data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in TABLES:
        table = pq.read_table(f"{data_root}/sf0.001/{t}.parquet")
        pq.write_table(table.slice(0, 0), f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_on_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
