"""Running values that go on over many micro-batches, one key holding half of all rows.  All rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from keyflux.operators.readings import parse_readings
from keyflux.operators.running import cumulative_average_every, running_count, running_max_by
from keyflux.operators.sequence import BUCKET
from keyflux.operators.windows import count_window_min_by, sliding_count_window_min_by
from keyflux.streaming import jobs, totals
from keyflux.streaming.totals import CarriedRows, CarriedTotals
from keyflux.tables import SCHEMAS

FIELDS = ["msg_id", "reading_time", "num"]
ROWS = "i bigint, k string, v bigint"


def micro_batches(n, size):
    r = random.Random(4)
    rows = [(i, r.choice(["hot", "hot", "a", "b", None, f"new{i // size}"]), r.randrange(50)) for i in range(n * size)]
    return rows, [rows[b * size:(b + 1) * size] for b in range(n)]


def test_many_micro_batches_equal_one_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(totals, "FULL_EVERY", 3)
    rows, parts = micro_batches(8, 40)
    counts, means, best = [], [], []
    for batch_id, part in enumerate(parts):
        batch = spark.createDataFrame(part, ROWS)
        for again in range(1 + (batch_id in (3, 5))):  # some run twice, as after a crash
            scans = [CarriedTotals(f"{tmp_path}/{name}", batch_id, width=7) for name in ("count", "mean", "best")]
            out = (running_count(batch, "k", "i", scan=scans[0]).select("i", "n").collect(),
                   cumulative_average_every(batch, "k", "v", "i", 2, scan=scans[1]).select("i", "n", "avg").collect(),
                   running_max_by(batch, "k", "v", "i", ["i", "v"], scan=scans[2]).select("i", "n", "best_i", "best_v").collect())
            for scan in scans:
                scan.save()
        for all_, some in zip((counts, means, best), out):
            all_ += map(tuple, some)

    so_far, want = {}, ([], [], [])
    for i, k, v in rows:
        if k is None:
            continue
        seen = so_far.setdefault(k, [])
        seen.append((v, i))
        top = max(seen, key=lambda x: (x[0], -x[1]))
        want[0].append((i, len(seen)))
        want[2].append((i, len(seen), top[1], top[0]))
        if len(seen) % 2 == 0:
            want[1].append((i, len(seen), sum(x for x, _ in seen) // len(seen)))
    assert (sorted(counts), sorted(means), sorted(best)) == want


def steps_above_kept_rows(df):
    return df._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]


def test_new_totals_come_from_the_pieces_of_the_scan(spark, tmp_path):
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (None, "c"), (4, None)], "i bigint, k string")
    for batch_id in (0, 1):
        scan = CarriedTotals(str(tmp_path), batch_id)
        part = batch.filter("k = 'a' or i is null") if batch_id else batch
        running_count(part, "k", "i", scan=scan).collect()
        steps = steps_above_kept_rows(scan.after)
        assert "InMemoryTableScan" in steps and "Exchange" not in steps and "Join" not in steps
        assert sorted(map(tuple, scan.after.collect())) == ([("a", 4)] if batch_id else [("a", 2), ("b", 1)])
        scan.save()
        scan.release()


def test_a_hot_key_is_scanned_in_pieces(spark, tmp_path):
    batch = spark.range(1_000).select(F.col("id").alias("i"), F.lit("hot").alias("k"))
    scan = CarriedTotals(str(tmp_path), 0, width=100)
    plan = running_count(batch, "k", "i", scan=scan)._jdf.queryExecution().optimizedPlan().toString()
    assert f"{BUCKET}" in plan and "100" in plan
    assert running_count(batch, "k", "i", scan=scan).agg(F.max("n")).first()[0] == 1_000


@pytest.mark.parametrize("name, job, batch_job", [
    ("blocks", jobs.count_window_min, lambda r: count_window_min_by(r, "sensor_id", "num", "msg_id", FIELDS, 5)),
    ("sliding", jobs.sliding_count_window_min, lambda r: sliding_count_window_min_by(r, "sensor_id", "num", "msg_id", FIELDS, 10, 2)),
])
def test_count_windows_span_micro_batches(spark, tmp_path, name, job, batch_job):
    r, schema = random.Random(7), "msg_id bigint, value string"
    rows = [(i, f'{{"id":{r.choice([7, 7, 1, 2])},"num":{r.randrange(9)},"time":"2024-03-04 12:24:35.0608"}}') for i in range(90)]
    for start in (0, 4, 40, 41):
        part = rows[start:{0: 4, 4: 40, 40: 41, 41: 90}[start]]
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{tmp_path}/in")
        job(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/check",
            trigger={"availableNow": True}).awaitTermination()
    want = batch_job(parse_readings(spark.createDataFrame(rows, schema)))
    got = spark.read.parquet(f"{tmp_path}/out").select(want.columns)
    assert got.count() == want.count() > 15 and got.exceptAll(want).count() == 0


def test_chunks_fill_over_micro_batches_and_are_computed_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(totals, "FULL_EVERY", 2)
    save, plans = CarriedRows.save, []
    monkeypatch.setattr(CarriedRows, "save", lambda self, rows: (plans.append(steps_above_kept_rows(rows)), save(self, rows)))
    r = random.Random(5)
    rows = [(i, r.choice(["hot", "hot", "a", "b", None]), r.choice([None, "/x"]), i * 7) for i in range(60)]
    rows += [(i, "a", "/x", 0) for i in (60, 60, 60)] + [(70, "rare", None, None), (80, "hot", "/x", 1), (90, "rare", "/y", 2), (91, "rare", "/z", 3)]
    # The third slice fills no chunk of the users before, who wait through it.
    for lo, hi in ((0, 20), (20, 70), (70, 80), (80, 91), (91, 99)):
        part = [x for x in rows if lo <= x[0] < hi]
        spark.createDataFrame(part, SCHEMAS["page_views"]).write.mode("append").parquet(f"{tmp_path}/in")
        jobs.chunk_writer(spark.readStream.schema(SCHEMAS["page_views"]).parquet(f"{tmp_path}/in"), f"{tmp_path}/out",
                          f"{tmp_path}/check", 3, {"availableNow": True}).awaitTermination()
    want = []
    for user in ("hot", "a", "b", "rare"):
        views = [x for x in rows if x[1] == user]
        want += [(user, n + 1, n // 3, i, url, ms) for n, (i, _, url, ms) in enumerate(views[:len(views) // 3 * 3])]
    got = spark.read.parquet(f"{tmp_path}/out").select("user_name", "pos", "chunk_no", "view_id", "url", "event_ms").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert len(plans) == 5 and not any("Exchange" in p or "Window" in p for p in plans)
