"""Generated inputs against small Python models: tokens, device times and running counts."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflux.functions.text import space_tokens
from keyflux.functions.times import device_time_to_timestamp
from keyflux.operators.sequence import with_position
from tests.test_readings_model import device_time


def split_on_space(line: str) -> list[str]:
    """Splitting on one space the way the word counts define it: trailing empty tokens go, '' gives ['']."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


lines = st.lists(st.text(alphabet=st.sampled_from([" ", "a", "B", "\t", "\r", "é", "東", ",", "🙂"]), max_size=12),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(lines)
def test_tokens_match_model(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, s string")
    got = {r.i: list(r.t) for r in df.select("i", space_tokens(F.col("s")).alias("t")).collect()}
    assert got == {i: split_on_space(s) for i, s in enumerate(batch)}


digits = st.integers(min_value=0, max_value=999).map(str)
times = st.builds(
    lambda y, mo, d, h, mi, s, f, tail, frac: f"{y}-{mo}-{d} {h}:{mi}:{s}" + (f".{f}{tail}" if frac else tail),
    st.integers(min_value=1990, max_value=2100).map(str), digits, digits, digits, digits, digits,
    st.text(alphabet="0123456789", min_size=1, max_size=6), st.sampled_from(["", "xyz", " ", "Z"]), st.booleans())


@settings(max_examples=15, deadline=None)
@given(st.lists(times, min_size=1, max_size=40))
def test_device_times_match_model(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", device_time_to_timestamp(F.col("s")).alias("t")).collect()}
    assert got == {i: device_time(s) for i, s in enumerate(batch)}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 60)), min_size=1,
                max_size=80),
       st.integers(min_value=1, max_value=9))
def test_positions_match_model(spark, rows, width):
    pdf = pd.DataFrame(rows, columns=["k", "o"])
    out = with_position(spark.createDataFrame(pdf), ["k"], ["o"], "n", width).toPandas()
    got = sorted(zip(out["k"], out["o"], out["n"]))
    exp = pdf.sort_values(["k", "o"], kind="stable").assign(n=lambda d: d.groupby("k").cumcount() + 1)
    assert got == sorted(zip(exp["k"], exp["o"], exp["n"]))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.integers(-3, 3)), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_count_windows_match_model(spark, rows, width):
    from keyflux.operators.windows import count_window_min_by, sliding_count_window_min_by
    pdf = pd.DataFrame([(k, i + 1, v) for i, (k, v) in enumerate(rows)], columns=["k", "o", "v"])
    df = spark.createDataFrame(pdf)
    model_blocks, model_slides = set(), set()
    for k, g in pdf.groupby("k"):
        seq = list(zip(g["v"], g["o"]))
        for b in range(len(seq) // 5):
            model_blocks.add((k, b, min(seq[5 * b:5 * b + 5])[1]))
        for n in range(2, len(seq) + 1, 2):
            model_slides.add((k, n, min(seq[max(0, n - 10):n])[1]))
    blocks = {(r.k, r.block_no, r.o) for r in count_window_min_by(df, "k", "v", "o", ["o"], 5, width).collect()}
    slides = {(r.k, r.n, r.o) for r in sliding_count_window_min_by(df, "k", "v", "o", ["o"], 10, 2, width).collect()}
    assert blocks == model_blocks
    assert slides == model_slides


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k", "k", "j", None]), st.sampled_from([0, 1, 599_999, 600_000, 600_001,
                                                                                   1_200_000, 1_799_999])),
                min_size=1, max_size=25),
       st.lists(st.tuples(st.sampled_from(["k", "j", " k"]), st.sampled_from([0, 600_000, 1_200_000, 1_200_001])),
                min_size=1, max_size=25))
def test_time_bounded_join_matches_model(spark, left, right):
    from keyflux.operators.joins import time_bounded_join
    lp = pd.DataFrame([(i, k, t) for i, (k, t) in enumerate(left)], columns=["row_id", "join_key", "event_ms"])
    rp = pd.DataFrame([(100 + i, k, t) for i, (k, t) in enumerate(right)], columns=["row_id", "join_key", "event_ms"])
    schema = "row_id long, join_key string, event_ms long"
    out = time_bounded_join(spark.createDataFrame(lp, schema), spark.createDataFrame(rp, schema), "join_key",
                            "event_ms", ["row_id"], 600_000)
    got = sorted((r.left_row_id, r.right_row_id) for r in out.collect())
    want = sorted((a.row_id, b.row_id) for a in lp.itertuples() for b in rp.itertuples()
                  if a.join_key is not None and a.join_key == b.join_key and abs(a.event_ms - b.event_ms) <= 600_000)
    assert got == want
