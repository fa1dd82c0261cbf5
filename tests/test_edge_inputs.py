"""Inputs that are rare in the tables: odd numbers, late rows, keys hot on one side, empty outputs.  All rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from keyflux.operators import readings as rd
from keyflux.operators.joins import history_join, match_patterns, skew_join, time_bounded_join
from keyflux.sinks.files import read_labelled, write_labelled
from keyflux.sources.files import read_lines
from keyflux.streaming import jobs

LONG = "3.141592653589793238462643383279"


@pytest.mark.parametrize("text, want", [
    ('{"a":1.50}', {"a_1.50"}), ('{"a":1e3, "b":-0.10 }', {"a_1e3", "b_-0.10"}), (f'{{"a":{LONG}}}', {f"a_{LONG}"}),
    ('{"x":{"y":1.50,"z":[1e3,"2.0"]}}', {'x_{"y":1.50,"z":[1e3,"2.0"]}'}), ("{a:'1.50', b9:2.0}", {"a_1.50", "b9_2.0"}),
    ('{"a":"say \\"1.50,\\" 7","b":7.0}', {'a_say "1.50," 7', "b_7.0"}), ('{"a":007}', set()), ('{"a":1.50', set()),
    ('{"a":true,"b":null,"c":0}', {"a_true", None, "c_0"}),
])
def test_numbers_keep_their_text(spark, text, want):
    got = rd.json_entries(spark.createDataFrame([(text,)], "value string")).collect()
    assert {r.entry for r in got} == want


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":1}\n', True), ("{}", True), ('{"a":[{"b":1}]}', True), ('{"a":"]}"}', True),
    ('{"a":1}]}', False), ('{"a":1}]{"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1}{"b":2}', False),
    ('{"a":1}],[{"b":2}', False), ('{"a":1} x}', False), ('[{"a":1}]', False), ('{"a":1},', False), ("}", False), ("", False), (None, False),
])
def test_only_one_json_object_is_valid(spark, text, valid):
    df = spark.createDataFrame([(text,)], "value string")
    assert rd.validate_json(df).first().valid == valid
    assert (rd.json_entries(df).count() > 0) == (valid and text != "{}")


@pytest.mark.parametrize("sensor, ok", [("7", True), ("+7", True), ("7\\n", False), (" 7", False), ("7.0", False), ("", False)])
def test_sensor_id_is_digits_only(spark, sensor, ok):
    text = f'{{"id":"{sensor}","num":1,"time":"2024-03-04 12:24:35.0608"}}'
    assert rd.parse_readings(spark.createDataFrame([(text,)], "value string")).count() == int(ok)


def test_parsing_starts_no_job_while_planning(spark):
    spark.sparkContext.setJobGroup("planning", "planning")
    rd.with_json(spark.range(9).groupBy((F.col("id") % 3).cast("string").alias("value")).count())
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")


def test_failing_parse_stops_whatever_is_read(spark):
    bad = spark.createDataFrame([('{"id":1}',)], "value string")
    for column in ("status", "num"):
        with pytest.raises(Exception, match="unparseable reading"):
            rd.parse_readings(bad, on_error="fail").select(column).collect()


@pytest.mark.parametrize("hot_rows", [3, 1 << 20])
def test_join_with_a_key_hot_on_either_side(spark, hot_rows):
    left = spark.createDataFrame([("a", i, i) for i in range(2)] + [("b", i, i) for i in range(9)] + [(None, 9, 9)], "k string, id int, ms bigint")
    right = spark.createDataFrame([("a", i, i) for i in range(11)] * 2 + [("b", 1, 1), (None, 9, 9)], "k string, id int, ms bigint")
    plain = sorted(map(tuple, left.join(right.withColumnRenamed("id", "r").drop("ms"), "k").select("k", "id", "r").collect()))
    assert sorted(map(tuple, skew_join(left, right.withColumnRenamed("id", "r").drop("ms"), "k", hot_rows).select("k", "id", "r").collect())) == plain
    assert history_join(left, right, "k", ["id"], hot_rows).count() == len(plain)
    near = time_bounded_join(left, right, "k", "ms", ["id"], 4, hot_rows)
    assert near.count() == sum(1 for k, i, r in plain if abs(i - r) <= 4)


def test_labelled_output_without_rows(spark, tmp_path):
    none = spark.createDataFrame([], "id int, label string")
    write_labelled(none, "label", f"{tmp_path}/out")
    assert read_labelled(spark, f"{tmp_path}/out", none.schema).count() == 0


def test_plus_sign_in_a_file_name(spark, tmp_path):
    (tmp_path / "a+b c.txt").write_text("one\n")
    assert [r.file_name for r in read_lines(spark, str(tmp_path)).collect()] == ["a+b c.txt"]


def test_late_view_counts_at_the_next_tick(spark, tmp_path):
    views = "view_id bigint, user_name string, url string, event_ms bigint"
    for i, (user, ms) in enumerate([("u", 1_000), ("v", 25_000), ("u", 2_000), ("v", 60_000), ("v", 61_000)]):
        spark.createDataFrame([(i, user, "./home", ms)], views).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(views).parquet(f"{tmp_path}/in")
        jobs.periodic_ticks(stream, f"{tmp_path}/out", f"{tmp_path}/check", 10_000, trigger={"availableNow": True}).awaitTermination()
    got = {r.at_ms: r.views for r in spark.read.parquet(f"{tmp_path}/out").where("user_name = 'u'").collect()}
    assert got[11_000] == 1 and got[31_000] == 2 and max(got.values()) == 2


def test_ticks_across_micro_batches_with_late_and_idle_users(spark, tmp_path):
    r, period, delay = random.Random(4), 10_000, 25_000
    batches = [[(i * 40 + j, r.choice(["u", "v", "w", None] if i < 4 else ["v"]), "./home", max(0, i * 30_000 + r.randrange(-60_000, 30_000)))
                for j in range(40)] for i in range(6)]
    want, first, last, counts, newest = [], {}, {}, {}, 0
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, "view_id bigint, user_name string, url string, event_ms bigint").write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema("view_id bigint, user_name string, url string, event_ms bigint").parquet(f"{tmp_path}/in")
        jobs.periodic_ticks(stream, f"{tmp_path}/out", f"{tmp_path}/check", period, delay, {"availableNow": True}).awaitTermination()
        for _, user, _, ms in batch:
            if user:
                newest = max(newest, ms)
                k = max(-((first.setdefault(user, ms) - ms) // period), last.setdefault(user, 0) + 1)
                counts[user, k] = counts.get((user, k), 0) + 1
        for user, f in first.items():
            while f + (last[user] + 1) * period <= newest - delay:
                last[user] += 1
                want.append((user, f + last[user] * period, sum(n for (u, k), n in counts.items() if u == user and k <= last[user])))
    got = spark.read.parquet(f"{tmp_path}/out").select("user_name", "at_ms", "views").collect()
    assert sorted(map(tuple, got)) == sorted(want) and {u for u, _, _ in want} == {"u", "v", "w"}


def test_rule_in_force_among_many(spark):
    r = random.Random(6)
    actions = "abcd"
    rules = [(i, r.randrange(3_000), r.choice(actions), r.choice(actions)) for i in range(2_000)]
    done = [(i, r.choice(["u", "u", "v"]), r.choice(actions), r.randrange(-5, 3_100)) for i in range(600)]
    want, last = [], {}
    for i, user, action, t in done:
        in_force = max((x for x in rules if x[1] <= t), key=lambda x: (x[1], x[0]), default=None)
        if user in last and in_force and (last[user][1], action) == in_force[2:]:
            want.append((user, i, last[user][0], in_force[0]))
        last[user] = (i, action)
    got = match_patterns(
        spark.createDataFrame(done, "action_id bigint, user_id string, action string, s int").withColumn("action_ts", F.timestamp_seconds("s")),
        spark.createDataFrame(rules, "rule_id bigint, s int, action1 string, action2 string").withColumn("valid_from", F.timestamp_seconds("s")))
    assert sorted(tuple(x)[:4] for x in got.collect()) == sorted(want) != []
