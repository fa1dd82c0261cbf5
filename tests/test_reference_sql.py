"""Each batch job equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from keyflux.plans import batch
from keyflux.plans.reference_sql import BY_JOB
from tests.compare import assert_same, duck
from tests.conftest import data_dir

JOBS = {
    "page_transitions": batch.page_transitions,
    "page_view_running_count": batch.page_view_running_count,
    "click_time_average_every_five": batch.click_time_average_every_five,
    "url_views_per_window": batch.url_views_per_window,
    "url_views_with_late_refires": batch.url_views_with_late_refires,
    "sliding_url_views": batch.sliding_url_views,
    "two_stream_history_join": batch.two_stream_history_join,
    "two_stream_join_time_bounded": batch.two_stream_join_time_bounded,
    "action_pattern_alerts": batch.action_pattern_alerts,
    "buffered_chunk_writer": batch.buffered_chunk_writer,
    "user_view_sessions": batch.user_view_sessions,
    "feed_reconciliation": batch.feed_reconciliation,
    "daily_top_pages": batch.daily_top_pages,
    "visitor_retention": batch.visitor_retention,
    "purchase_funnel": batch.purchase_funnel,
    "batch_word_count": batch.batch_word_count,
    "tokenize_lines": batch.tokenize_lines,
    "running_word_count": batch.running_word_count_batch,
    "latest_url_per_user": batch.latest_url_per_user,
    "gather_single_partition": batch.gather_single_partition,
    "late_page_views": batch.late_page_views,
    "event_time_assign": batch.event_time_assign,
    "periodic_page_view_report": batch.periodic_page_view_report,
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, sf):
    folder = data_dir(sf)
    assert_same(JOBS[name](spark, folder), duck(folder, BY_JOB[name]))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_history_join_with_split_hot_keys(spark, sf):
    from keyflux.operators.joins import history_join
    from keyflux.plans.reference_sql import TWO_STREAM_HISTORY_JOIN
    folder = data_dir(sf)
    out = history_join(spark.read.parquet(f"{folder}/left_events.parquet"),
                       spark.read.parquet(f"{folder}/right_events.parquet"), "join_key", ["row_id", "event_ms"],
                       hot_rows=5)
    assert_same(out.select("join_key", "left_row_id", "left_event_ms", "right_row_id", "right_event_ms"),
                duck(folder, TWO_STREAM_HISTORY_JOIN))
