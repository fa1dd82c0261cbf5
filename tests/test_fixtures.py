"""Small hand-made inputs with known results: tokens, readings, JSON edge cases, joins and rules."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyflux.functions.text import space_tokens
from keyflux.functions.times import device_time_to_timestamp, render_device_time
from keyflux.operators import readings as rd
from keyflux.operators.joins import history_join, match_patterns
from keyflux.operators.running import latest_by_key
from keyflux.operators.windows import sliding_count_window_min_by, tumbling_min_by
from keyflux.operators.words import running_word_count, word_count

HELLO = ["hello world", "hello lake", "hello spark", "hello java"]

TOPIC = [
    (1, 0, "2022-04-20 11:57:41.0928", 88), (2, 1, "2022-04-21 11:57:42.0919", 46),
    (3, 2, "2022-04-22 11:57:42.0919", 87), (4, 3, "2022-04-23 11:57:42.0920", 90),
    (5, 0, "2022-04-24 02:18:43.0107", 41), (6, 1, "2022-04-25 02:18:43.0917", 72),
    (7, 2, "2022-04-26 02:18:43.0917", 76), (8, 3, "2022-04-27 02:18:43.0917", 84),
]


def topic_lines(spark):
    rows = [(s, '{"num":%d,"id":"%d","time":"%s"}' % (n, i, t)) for s, i, t, n in TOPIC] + [(9, "")]
    return spark.createDataFrame(rows, "msg_id bigint, value string")


def test_token_edge_cases(spark):
    cases = {"a  b ": ["a", "", "b"], " a": ["", "a"], "": [""], "  ": [], "a\tb": ["a\tb"]}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.t for r in df.select("v", space_tokens(F.col("v")).alias("t")).collect()}
    assert got == cases


def test_word_counts(spark):
    lines = spark.createDataFrame([(i + 1, s) for i, s in enumerate(HELLO)], "line_id bigint, value string")
    counts = {r.word: r["count"] for r in word_count(lines).collect()}
    assert counts == {"hello": 4, "world": 1, "lake": 1, "spark": 1, "java": 1}
    running = running_word_count(lines, "line_id", width=1).filter("word = 'hello'").orderBy("line_id")
    assert [r["count"] for r in running.collect()] == [1, 2, 3, 4]


def test_readings_parse_and_reject(spark):
    classified = rd.classify_readings(topic_lines(spark)).orderBy("msg_id").collect()
    assert [r.status for r in classified] == ["reading"] * 8 + ["not_json"]
    assert classified[0].reading_time == dt.datetime(2022, 4, 20, 11, 57, 41, 928000)
    assert rd.filter_json_equals(topic_lines(spark), "id", "2").select("msg_id").orderBy("msg_id").collect() == \
        [(3,), (7,)]
    counts = [r.key_count for r in rd.json_key_counts(topic_lines(spark)).orderBy("msg_id").collect()]
    assert counts == [3] * 8 + [0]
    entries = [r.entry for r in rd.json_entries(topic_lines(spark)).collect()]
    assert len(entries) == 24 and "num_88" in entries and "id_0" in entries


def test_render_matches_record_text(spark):
    r = rd.render_readings(rd.valid_readings(topic_lines(spark).withColumn("broker_ts", F.current_timestamp())))
    first = r.filter("msg_id = 1").first().text
    assert first == "Topic001{id=0, time=2022-04-20 11:57:41.0928, num=88}"


def test_latest_and_sliding_on_readings(spark):
    r = rd.valid_readings(topic_lines(spark).withColumn("broker_ts", F.current_timestamp()))
    latest = {x.sensor_id: x.num for x in latest_by_key(r, "sensor_id", "msg_id", ["num"]).collect()}
    assert latest == {0: 41, 1: 72, 2: 76, 3: 84}
    w4 = sliding_count_window_min_by(r, "sensor_id", "num", "msg_id", ["msg_id"], 10, 2).orderBy("sensor_id")
    assert [x.msg_id for x in w4.collect()] == [5, 2, 7, 8]


@pytest.mark.parametrize("text,expected", [
    ("2022-04-20 11:57:41.0928", dt.datetime(2022, 4, 20, 11, 57, 41, 928000)),
    ("2022-04-20 12:00:00.0005", dt.datetime(2022, 4, 20, 0, 0, 0, 5000)),
    ("2022-04-20 13:00:00.5", dt.datetime(2022, 4, 20, 13, 0, 0, 5000)),
    ("2022-04-20 00:10:00.1500", dt.datetime(2022, 4, 20, 0, 10, 1, 500000)),
    ("2022-02-30 01:00:00.0000", dt.datetime(2022, 3, 2, 1, 0, 0)),
    ("2022-04-20 01:00:00.0001xyz", dt.datetime(2022, 4, 20, 1, 0, 0, 1000)),
    ("2024-03-04 01:09:61.1500xyz", dt.datetime(2024, 3, 4, 1, 10, 2, 500000)),
    ("2022-04-20 01:00:00", None),
])
def test_device_time_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(device_time_to_timestamp(F.col("t")).alias("x")).first().x
    assert got == expected


def test_render_twelve_hour_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 4, 20, 0, 5, 6, 7000),), (dt.datetime(2022, 4, 20, 13, 0, 0),)],
                               "t timestamp")
    got = [r.x for r in df.select(render_device_time(F.col("t")).alias("x")).collect()]
    assert got == ["2022-04-20 12:05:06.0007", "2022-04-20 01:00:00.0000"]


@pytest.mark.parametrize("text,valid", [
    ("", False), (" ", False), ("{bad", False), ("12", False), ("[1]", False), ("null", False), ('"num":59', False),
    (None, False), ('{"a":1} trailing', False), ('{"a":1}{"b":2}', False), ('{"a":1}, {"b":2}', False),
    ('[{"a":1}]', False), ('{"a":1}]', False), (' {"a":{"b":[1,2]}} ', True),
    ("{}", True), ("{'a':1}", True), ("{a:1}", True), ('{"a":null}', True), ('{"a":1}\n', True),
])
def test_json_validity(spark, text, valid):
    df = spark.createDataFrame([(1, text)], "msg_id bigint, value string")
    assert rd.validate_json(df).first().valid is valid


def test_repeated_key_keeps_last_value(spark):
    df = spark.createDataFrame([(1, '{"num":1,"num":32,"id":"7","time":"2024-03-04 12:58:02.0272"}')],
                               "msg_id bigint, value string")
    r = rd.classify_readings(df).first()
    assert (r.status, r.num, r.sensor_id) == ("reading", 32, 7)
    assert rd.json_key_counts(df).first().key_count == 3


@pytest.mark.parametrize("value,status", [
    ('{"num":"74","id":7,"time":"2024-03-04 01:02:03.4"}', "reading"),
    ('{"num":"n/a","id":"7","time":"2024-03-04 01:02:03.4"}', "bad_field"),
    ('{"num":9999999999,"id":"7","time":"2024-03-04 01:02:03.4"}', "bad_field"),
    ('{"num":1,"id":"","time":"2024-03-04 01:02:03.4"}', "bad_field"),
    ('{"num":1.5,"id":"7","time":"2024-03-04 01:02:03.4"}', "bad_field"),
    ('{"num":1,"id":"7","time":"2024-03-04 01:02:03"}', "bad_field"),
    ('{"num":null,"id":"7","time":"2024-03-04 01:02:03.4"}', "bad_field"),
    ('{"num":-12,"id":"+7","time":"2024-03-04 01:02:03.4"}', "reading"),
    ("{bad", "not_json"),
])
def test_field_checks(spark, value, status):
    df = spark.createDataFrame([(1, value)], "msg_id bigint, value string")
    assert rd.classify_readings(df).first().status == status


def test_history_join_inner_only(spark):
    left = spark.createDataFrame([("a", 1000), ("b", 2000), ("c", 3000), ("a", 4000)], "k string, ts bigint")
    right = spark.createDataFrame([("a", 3000), ("b", 4000), ("a", 5000)], "k string, ts bigint")
    got = sorted(tuple(r) for r in history_join(left, right, "k", ["ts"]).collect())
    assert got == [("a", 1000, 3000), ("a", 1000, 5000), ("a", 4000, 3000), ("a", 4000, 5000), ("b", 2000, 4000)]


@pytest.mark.parametrize("pay_from,buy_from,who", [
    (0, 1, ["Bob"]), (0, 3, ["Alice", "Bob"]), (0, 4, ["Alice", "Bob"]), (0, 5, ["Alice"]), (5, 6, []),
])
def test_rule_changes(spark, pay_from, buy_from, who):
    def ts(s):
        return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)

    actions = spark.createDataFrame(
        [(1, "Alice", "login", ts(1)), (2, "Alice", "pay", ts(2)), (3, "Bob", "login", ts(3)), (4, "Bob", "buy", ts(4))],
        "action_id bigint, user_id string, action string, action_ts timestamp")
    rules = spark.createDataFrame([(1, ts(pay_from), "login", "pay"), (2, ts(buy_from), "login", "buy")],
                                  "rule_id bigint, valid_from timestamp, action1 string, action2 string")
    got = sorted(r.user_id for r in match_patterns(actions, rules, width=1).collect())
    assert got == who


def test_tumbling_windows_with_offset(spark):
    nums = [1, 5, 3, 3, 9, 8, 2, 2, 7, 6, 4, 9]
    pdf = pd.DataFrame({"seq": range(1, 13), "id": [0] * 12,
                        "time": pd.to_datetime([30000 + 2500 * i for i in range(12)], unit="ms"), "num": nums})
    df = spark.createDataFrame(pdf)
    w1 = tumbling_min_by(df, "id", "num", "seq", "time", ["seq"], "15 seconds").orderBy("window_start")
    assert [r.seq for r in w1.collect()] == [1, 7]
    w2 = tumbling_min_by(df, "id", "num", "seq", "time", ["seq"], "15 seconds", "5 seconds").orderBy("window_start")
    assert [(r.window_start.second, r.seq) for r in w2.collect()] == [(20, 1), (35, 7), (50, 11)]
