"""Streams with redelivered records, windows of arrival time and joins within a bound, against plain versions.  All rows are made up."""

import random
from datetime import UTC, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyflux.operators.windows import tumbling_min_by, tumbling_min_by_branch
from keyflux.sources.kafka import with_message_id
from keyflux.streaming import jobs
from keyflux.streaming.processors import FirstDeliveries

NOW = {"availableNow": True}
RECORDS = "topic string, kafka_partition int, kafka_offset bigint, msg_key string, value string, broker_ts timestamp"
EVENTS = "row_id bigint, join_key string, source string, event_ms bigint"


class Saved:
    """A key's state kept in memory."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def reading(sensor, num):
    return f'{{"id":"{sensor}","num":{num},"time":"2024-03-04 12:24:35.0608"}}'


def feed(spark, rows, schema, path):
    """Append ``rows`` as one file and return the stream over all files."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    return spark.readStream.schema(schema).parquet(path)


def test_offsets_are_passed_on_once():
    r, state, seen = random.Random(1), Saved(), set()
    keep = FirstDeliveries("at", ["at", "v"])
    for _ in range(60):
        batches = [[r.randrange(300) for _ in range(r.randrange(9))] for _ in range(3)]
        got = [int(x) for out in keep(None, (pd.DataFrame({"at": b, "v": 1}, dtype="int64") for b in batches), state) for x in out["at"]]
        assert len(got) == len(set(got)) and set(got) == {x for b in batches for x in b} - seen
        seen |= set(got)
        firsts, lasts = state.get
        assert {x for a, b in zip(firsts, lasts) for x in range(a, b + 1)} == seen
        assert all(b + 1 < a for a, b in zip(firsts[1:], lasts))


def test_redelivered_records_land_once(spark, tmp_path):
    first = [("t", p, o, None, reading(p, o), None) for p in (0, 1) for o in range(5)] + [("t", 0, 9, None, "{bad", None)]
    again = [("t", 0, 3, None, reading(0, 99), None), ("t", 0, 9, None, None, None), ("u", 0, 3, "k", reading(5, 5), None)]
    for rows in (first, first[:4] + again, again * 2, first):
        records = feed(spark, rows, RECORDS, f"{tmp_path}/in")
        jobs.ingest_topic_readings(records, f"{tmp_path}/out", f"{tmp_path}/check", NOW).awaitTermination()
    clean = spark.read.parquet(f"{tmp_path}/out/clean").select("topic", "kafka_partition", "kafka_offset", "sensor_id", "num").collect()
    assert sorted(map(tuple, clean)) == [("t", p, o, p, o) for p in (0, 1) for o in range(5)] + [("u", 0, 3, 5, 5)]
    aside = spark.read.parquet(f"{tmp_path}/out/quarantine").select("topic", "kafka_partition", "kafka_offset", "value").collect()
    assert list(map(tuple, aside)) == [("t", 0, 9, "{bad")]


def test_typed_jobs_run_on_topic_records(spark, tmp_path):
    rows = [("t", s % 2, o, None, reading(s, n), None) for s in (1, 2) for o, n in enumerate([5, 3, 8])]
    records = with_message_id(feed(spark, rows, RECORDS, f"{tmp_path}/in"))
    jobs.running_max_latest(records, f"{tmp_path}/out", f"{tmp_path}/check", NOW).awaitTermination()
    got = spark.read.parquet(f"{tmp_path}/out").select("sensor_id", "n", "max_num").collect()
    assert sorted(map(tuple, got)) == [(s, n, m) for s in (1, 2) for n, m in ((1, 5), (2, 5), (3, 8))]


def test_windows_of_several_grids_equal_single_ones(spark):
    r = random.Random(2)
    rows = spark.createDataFrame([(i, r.randrange(3), r.randrange(9), r.randrange(200)) for i in range(300)], "i int, k int, v int, s int")
    rows = rows.withColumn("t", F.timestamp_seconds("s")).withColumn("k", F.when(F.col("k") > 0, F.col("k")))
    got = tumbling_min_by_branch(rows, "k", "v", "i", "t", ["i", "v"], {"plain": 0, "later": 7}, 20)
    for branch, offset in (("plain", None), ("later", "7 seconds")):
        want = tumbling_min_by(rows.where("k is not null"), "k", "v", "i", "t", ["i", "v"], "20 seconds", offset)
        own = got.where(F.col("branch") == branch).drop("branch")
        assert own.count() == want.count() > 0 and own.exceptAll(want).count() == 0


@pytest.mark.parametrize("stamped", [True, False])
def test_last_windows_close_as_time_passes(spark, tmp_path, stamped):
    schema = "msg_id bigint, value string, broker_ts timestamp" if stamped else "msg_id bigint, value string"

    def run(rows, ticks):
        messages = feed(spark, rows, schema, f"{tmp_path}/in")
        clock = feed(spark, ticks, "arrival timestamp", f"{tmp_path}/clock")
        jobs.tumbling_min(messages, clock, f"{tmp_path}/out", f"{tmp_path}/check", trigger=NOW).awaitTermination()
        return spark.read.schema("branch string, sensor_id int, num int").parquet(f"{tmp_path}/out").collect()

    times = [datetime(2024, 3, 4, 10, 0, s, tzinfo=UTC) for s in (1, 2, 4)]
    rows = [(i, reading(7, n), t)[:3 if stamped else 2] for i, (n, t) in enumerate(zip((5, 3, 4), times))]
    open_windows = run(rows[:2], []) + run(rows[2:], [])
    assert not stamped or open_windows == []
    got = run([], [(datetime.now(UTC) + timedelta(days=1),)])
    assert {r.branch for r in got} == {"tumble15", "tumble15_off5"} and {r.sensor_id for r in got} == {7}
    assert {min(r.num for r in got if r.branch == b) for b in ("tumble15", "tumble15_off5")} == {3}
    if stamped:
        assert sorted(map(tuple, got)) == [("tumble15", 7, 3), ("tumble15_off5", 7, 3)]


def test_join_within_a_bound_forgets_old_rows(spark, tmp_path):
    r, hour = random.Random(3), 3_600_000
    left, right, last = [], [], None
    for day in range(6):
        def rows(first, n):
            # The last key has half of all rows; some rows are up to nine minutes late.
            times = sorted(r.randrange(24 * hour) for _ in range(n))
            return [(first + i, r.choice(["a", "b", None, "hot", "hot", "hot"]), "s", day * 24 * hour + max(0, t - r.choice([0, 9 * 60_000])))
                    for i, t in enumerate(times)]

        new = rows(len(left), 60), rows(len(right), 30)
        left, right = left + new[0], right + new[1]
        streams = [feed(spark, n, EVENTS, f"{tmp_path}/{side}") for n, side in zip(new, ("left", "right"))]
        last = jobs.two_stream_join_within(*streams, f"{tmp_path}/out", f"{tmp_path}/check", parts=2, trigger=NOW)
        last.awaitTermination()
    want = sorted((a[0], b[0]) for a in left for b in right if a[1] and a[1] == b[1] and abs(a[3] - b[3]) <= 24 * hour)
    got = spark.read.parquet(f"{tmp_path}/out").select("left_row_id", "right_row_id").collect()
    assert sorted(map(tuple, got)) == want
    held = last.recentProgress[-1]["stateOperators"][0]["numRowsTotal"]
    assert held < 0.6 * (len(left) + 2 * len(right))


def test_carts_left_for_a_day_are_reported_once(spark, tmp_path):
    schema, r, start = "user_id string, action_id bigint, action string, action_ts timestamp", random.Random(4), datetime(2024, 3, 4, tzinfo=UTC)
    kinds = ["cart", "cart", "pay", "buy", "view", "Cart", None]
    rows, day, delay = [], timedelta(days=1), timedelta(minutes=10)
    for i in range(600):
        # Out of order by less than the allowed delay; one user has a third of all actions.
        at = start + timedelta(minutes=150 * (i // 4) + r.uniform(0, 9.9))
        rows.append((r.choice(["a", "b", "c", "d", None]) if i % 3 else "hot", i, r.choice(kinds), at))
    for lo in range(0, 600, 150):
        actions = feed(spark, rows[lo:lo + 150], schema, f"{tmp_path}/in")
        jobs.abandoned_carts(actions, f"{tmp_path}/out", f"{tmp_path}/check", trigger=NOW).awaitTermination()
    newest = max(at for *_, at in rows)
    want = {(u, i) for u, i, kind, at in rows if u and kind == "cart" and at + day < newest - delay and not any(
        v == u and k in ("cart", "pay", "buy") and (at, i) < (t, j) and t <= at + day for v, j, k, t in rows)}
    got = [(x.user_id, x.action_id) for x in spark.read.parquet(f"{tmp_path}/out").collect()]
    assert want and sorted(got) == sorted(want)
