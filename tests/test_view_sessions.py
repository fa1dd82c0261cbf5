"""Visits equal a plain scan of each user's views, and the views are read and shuffled once.  All views are made up."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from keyflux.plans import batch
from keyflux.tables import SCHEMAS

GAP = 1_800_000


def visits_of(rows, gap):
    out = []
    for user in {r[1] for r in rows if r[1] is not None}:
        visit = []
        for view in sorted((ms, i, url) for i, u, url, ms in rows if u == user and ms is not None) + [None]:
            if visit and (view is None or view[0] - visit[-1][0] > gap):
                start, end = (datetime(1970, 1, 1) + timedelta(milliseconds=visit[k][0]) for k in (0, -1))
                out.append((user, start, end, len(visit), visit[0][2], visit[-1][2]))
                visit = []
            visit.append(view)
    return sorted(out, key=str)


def table(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMAS["page_views"]).write.parquet(f"{folder}/page_views.parquet")
    return str(folder)


@pytest.mark.parametrize("gap", [GAP, 0])
def test_visits_equal_a_plain_scan(spark, tmp_path, gap):
    r = random.Random(3)
    # One user has half of all views; silences of exactly a gap and a millisecond more, also before 1970.
    rows, ms = [], -40 * GAP
    for i in range(600):
        ms += r.choice([0, 1, 1000, GAP // 3, GAP, GAP + 1, 3 * GAP]) if i % 3 else 0
        rows.append((i, r.choice(["hot", "hot", "a", "b ", "B", None]), f"/p{i}", ms))
    rows += rows[5:60:7] + [(900, "a", "/late", rows[80][3]), (901, "b ", "/no time", None), (902, "timeless", "/x", None)]
    r.shuffle(rows)
    got = batch.user_view_sessions(spark, table(spark, rows, tmp_path), gap)
    assert sorted(map(tuple, got.collect()), key=str) == visits_of(rows, gap)


def test_a_page_without_url_is_entry_and_exit(spark, tmp_path):
    now = int(datetime(2024, 3, 4, tzinfo=timezone.utc).timestamp()) * 1000
    rows = [(1, "a", None, now), (2, "a", "/x", now + 1), (3, "a", None, now + GAP)]
    assert [r[3:] for r in batch.user_view_sessions(spark, table(spark, rows, tmp_path)).collect()] == [(3, None, None)]


def test_views_are_read_once_and_visits_need_no_shuffle_of_their_own(spark, tmp_path):
    plan = batch.user_view_sessions(spark, table(spark, [(1, "a", "/x", 5)], tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 2
