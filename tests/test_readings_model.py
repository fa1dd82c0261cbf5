"""Message classification equals a plain-Python model of the same rules on the real tables.

The model reads each value on its own with Python's json module after
quoting bare keys and turning single quotes into double quotes, keeps the
last of repeated keys, and computes device times with datetime arithmetic.
"""

import datetime as dt
import json
import re
import statistics

import pytest

from keyflux.operators import readings as rd
from keyflux.plans import batch
from tests.conftest import data_dir

# A string in double or in single quotes, or a key without quotes.
LOOSE = re.compile(r'''"(?:[^"\\]|\\.)*"|'((?:[^'\\]|\\.)*)'|([A-Za-z_$][\w$]*)(?=\s*:)''')
TIME = re.compile(r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)\.([0-9]+)")
INT = re.compile(r"^[+-]?[0-9]+$")


class Pairs(list):
    pass


class Number(str):
    """The text of a number."""


def parse(value):
    if value is None:
        return None
    t = value.strip()
    if not (t.startswith("{") and t.endswith("}")):
        return None
    t = LOOSE.sub(lambda m: m[0] if m[1] is m[2] is None else '"' + (m[1] or m[2] or "").replace('"', r'\"') + '"', t)
    try:
        obj = json.loads(t, object_pairs_hook=Pairs, parse_int=Number, parse_float=Number)
    except ValueError:
        return None
    return obj if isinstance(obj, Pairs) else None


def text_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, Pairs):
        return "{" + ",".join(f"{json.dumps(k)}:{inner(x)}" for k, x in v) + "}"
    return "[" + ",".join(map(inner, v)) + "]"


def inner(v):
    """A value as it stands inside an object or array."""
    if v is None:
        return "null"
    return json.dumps(v, ensure_ascii=False) if isinstance(v, str) and not isinstance(v, Number) else text_of(v)


def int32(text):
    if text is None or not INT.match(text):
        return None
    v = int(text)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def device_time(text):
    m = TIME.match(text) if text is not None else None
    if not m:
        return None
    y, mo, d, h, mi, s, ms = (int(x) for x in m.groups())
    months = y * 12 + mo - 1
    if not 1 <= months // 12 <= 9999:
        return None
    base = dt.datetime(months // 12, months % 12 + 1, 1)
    try:
        return base + dt.timedelta(days=d - 1, hours=0 if h == 12 else h, minutes=mi, seconds=s, milliseconds=ms)
    except OverflowError:
        return None


def model(value):
    pairs = parse(value)
    if pairs is None:
        return ("not_json", None, None, None)
    fields = dict(pairs)
    sid, num = int32(text_of(fields.get("id"))), int32(text_of(fields.get("num")))
    t = device_time(text_of(fields.get("time")))
    if sid is None or num is None or t is None:
        return ("bad_field", None, None, None)
    return ("reading", sid, num, t)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_classification_matches_model(spark, sf):
    msgs = spark.read.parquet(f"{data_dir(sf)}/reading_messages.parquet").select("msg_id", "value")
    got = {(r.msg_id, r.status, r.sensor_id, r.num, r.reading_time) for r in rd.classify_readings(msgs).collect()}
    want = {(r.msg_id, *model(r.value)) for r in msgs.collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_key_counts_and_entries_match_model(spark, sf):
    msgs = spark.read.parquet(f"{data_dir(sf)}/reading_messages.parquet").select("msg_id", "value")
    counts = {(r.msg_id, r.key_count) for r in rd.json_key_counts(msgs).collect()}
    entries = sorted((r.msg_id, r.entry_key, r.entry) for r in rd.json_entries(msgs).collect())
    want_counts, want_entries = set(), []
    for r in msgs.collect():
        pairs = parse(r.value)
        want_counts.add((r.msg_id, len({k for k, _ in pairs}) if pairs is not None else 0))
        if pairs is not None:
            last = dict(pairs)
            for k in dict.fromkeys(k for k, _ in pairs):
                v = text_of(last[k])
                want_entries.append((r.msg_id, k, None if v is None else f"{k}_{v}"))
    assert counts == want_counts
    assert entries == sorted(want_entries, key=lambda x: (x[0], x[1], x[2] or ""))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_gateway_state_equals_model(spark, sf):
    state = {}
    for r in sorted(spark.read.parquet(f"{data_dir(sf)}/gateway_messages.parquet").collect(), key=lambda r: r.msg_id):
        fields = dict(parse(r.value) or [])
        name = fields.pop("gw", None)
        if isinstance(name, str) and not isinstance(name, Number):
            state |= {(name, k): (text_of(v), r.msg_id) for k, v in fields.items()}
    got = {(r.gateway, r.field): (r.value, r.msg_id) for r in batch.gateway_latest_state(spark, data_dir(sf)).collect()}
    assert got == state and state


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_sensor_report_equals_plain_version(spark, sf):
    messages = spark.read.parquet(f"{data_dir(sf)}/reading_messages.parquet").dropDuplicates(["msg_id"])
    days, last = {}, {}
    for r in sorted(rd.valid_readings(messages).collect(), key=lambda r: (r.broker_ts, r.msg_id)):
        nums, gaps = days.setdefault((r.sensor_id, r.broker_ts.date()), ([], []))
        nums.append(r.num)
        if r.sensor_id in last:
            gaps.append((r.broker_ts - last[r.sensor_id]).total_seconds())
        last[r.sensor_id] = r.broker_ts
    want = {k: (len(n), min(n), max(n), pytest.approx(statistics.mean(n)), statistics.median(n), max(g, default=None))
            for k, (n, g) in days.items()}
    assert {tuple(r[:2]): tuple(r[2:]) for r in batch.sensor_daily_report(spark, data_dir(sf)).collect()} == want
