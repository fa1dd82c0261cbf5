"""Bucketed running aggregates equal a whole-key scan, whatever the bucket width.

Small widths cut every key into many pieces, so the offsets carried
between pieces are what is being tested.  The input is made up for the
test: one hot key holding a third of the rows, repeated rows, gaps in the
order column and a key with a single row.
"""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyflux.operators.eventtime import late_rows, window_firings
from keyflux.operators.running import cumulative_average_every, running_max_by, running_max_latest
from keyflux.operators.sequence import Measure, running, with_position, with_previous
from keyflux.operators.windows import count_window_min_by, sliding_count_window_min_by


def make_rows(seed=1, n=300):
    rng = np.random.default_rng(seed)
    keys = np.where(rng.random(n) < 0.34, "hot", rng.choice(["a", "b", "c", "d"], n))
    order = np.cumsum(rng.integers(1, 4, n))
    df = pd.DataFrame({"k": keys, "o": order.astype("int64"), "v": rng.integers(-50, 50, n).astype("int64"),
                       "t": (1_000_000 + rng.integers(-30_000, 30_000, n)).astype("int64")})
    dup = df.sample(15, random_state=seed)
    df = pd.concat([df, dup, pd.DataFrame({"k": ["solo"], "o": [5], "v": [7], "t": [1]})], ignore_index=True)
    return df.sort_values(["o"], kind="stable", ignore_index=True)


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.mark.parametrize("width", [1, 3, 17, 1 << 20, None])
def test_running_measures_match_whole_key_scan(spark, rows, width):
    df = spark.createDataFrame(rows)
    out = running(df, ["k"], ["o"], [Measure("n", "count"), Measure("s", "sum", F.col("v")),
                                     Measure("mx", "max", F.col("v")), Measure("mn", "min", F.col("v"))],
                  width, totals=["n"]).toPandas()
    exp = rows.copy()
    g = exp.groupby("k", sort=False)
    exp["n"] = g.cumcount() + 1
    exp["s"], exp["mx"], exp["mn"] = g["v"].cumsum(), g["v"].cummax(), g["v"].cummin()
    exp["n_total"] = g["v"].transform("size")
    key = ["k", "o", "n"]
    got = out.sort_values(key, ignore_index=True)
    exp = exp.sort_values(key, ignore_index=True)
    # repeated rows tie on the order column; their positions may swap, their values may not
    for c in ["k", "o", "n", "n_total"]:
        assert got[c].tolist() == exp[c].tolist()
    for c in ["s", "mx", "mn"]:
        assert got.groupby(["k", "o"])[c].apply(sorted).tolist() == exp.groupby(["k", "o"])[c].apply(sorted).tolist()


@pytest.mark.parametrize("width", [2, 9, 1 << 20, None])
def test_previous_row_crosses_pieces(spark, rows, width):
    uniq = rows.drop_duplicates("o")
    out = with_previous(spark.createDataFrame(uniq), ["k"], ["o"], ["o", "v"], "prev", width).toPandas()
    exp = uniq.copy()
    exp["po"] = exp.groupby("k")["o"].shift(1)
    got = out.assign(po=out["prev"].map(lambda r: None if r is None else r["o"])).sort_values("o")
    assert got["po"].fillna(-1).tolist() == exp.sort_values("o")["po"].fillna(-1).tolist()


@pytest.mark.parametrize("width", [1, 4, 1 << 20])
def test_exclusive_global_maximum(spark, rows, width):
    out = late_rows(spark.createDataFrame(rows), "o", "t", width).toPandas()
    mb = [rows.loc[rows["o"] < o, "t"].max() for o in rows["o"]]
    exp = rows.assign(max_before_ms=mb)
    exp = exp[exp["t"] < exp["max_before_ms"]]
    assert sorted(zip(out["o"], out["max_before_ms"])) == sorted(zip(exp["o"], exp["max_before_ms"]))


@pytest.mark.parametrize("width", [2, 1 << 20])
def test_best_row_earliest_wins_ties(spark, width):
    # made-up readings: value ties at 9 between order 2 and 5
    pdf = pd.DataFrame({"k": ["x"] * 6, "o": [1, 2, 3, 4, 5, 6], "v": [3, 9, 1, 9, 9, 2]})
    out = running_max_by(spark.createDataFrame(pdf), "k", "v", "o", ["o", "v"], width=width).toPandas()
    assert out.sort_values("o")["best_o"].tolist() == [1, 2, 2, 2, 2, 2]
    latest = running_max_latest(spark.createDataFrame(pdf), "k", "v", "o", "mx", width).toPandas()
    assert latest.sort_values("o")["mx"].tolist() == [3, 9, 9, 9, 9, 9]


def window_series():
    nums = [1, 5, 3, 3, 9, 8, 2, 2, 7, 6, 4, 9]
    return pd.DataFrame({"seq": range(1, 13), "id": [0] * 12,
                         "time": pd.to_datetime([30000 + 2500 * i for i in range(12)], unit="ms"), "num": nums})


@pytest.mark.parametrize("width", [1, 5, 1 << 20])
def test_count_windows_on_fixture_series(spark, width):
    df = spark.createDataFrame(window_series())
    blocks = count_window_min_by(df, "id", "num", "seq", ["seq"], 5, width).orderBy("block_no").toPandas()
    assert blocks["seq"].tolist() == [1, 7]
    sliding = sliding_count_window_min_by(df, "id", "num", "seq", ["seq"], 10, 2, width).orderBy("n").toPandas()
    assert sliding["n"].tolist() == [2, 4, 6, 8, 10, 12]
    assert sliding["seq"].tolist() == [1, 1, 1, 1, 1, 7]


def test_running_best_on_fixture_series(spark):
    out = running_max_by(spark.createDataFrame(window_series()), "id", "num", "seq", ["seq"], width=3)
    assert out.orderBy("seq").toPandas()["best_seq"].tolist() == [1, 2, 2, 2] + [5] * 8


@pytest.mark.parametrize("width", [3, 1 << 20])
def test_cumulative_average_keeps_the_running_sum(spark, width):
    # made-up clicks of one user: the mean runs over all clicks, not the last five
    ts = [1000, 2000, 3000, 4000, 9999, 10000, 11000, 12000, 13000, 14000]
    pdf = pd.DataFrame({"user": ["Mary"] * 10, "seq": range(1, 11), "ts": ts})
    out = cumulative_average_every(spark.createDataFrame(pdf), "user", "ts", "seq", 5, "avg", width).toPandas()
    assert out.sort_values("n")["avg"].tolist() == [3999, 7999]


def test_positions_number_repeated_rows_separately(spark):
    pdf = pd.DataFrame({"k": ["a"] * 4, "o": [1, 2, 2, 3]})
    out = with_position(spark.createDataFrame(pdf), ["k"], ["o"], "n", 1).toPandas()
    assert sorted(out["n"]) == [1, 2, 3, 4]


def test_window_firings_refire_late_rows(spark):
    # made-up clicks: Mary's window [0,10s) fires when 12 s arrives; a late 3 s row re-fires it
    pdf = pd.DataFrame({"seq": range(1, 7), "url": ["./home"] * 6,
                        "ms": [1000, 2000, 12000, 3000, 4000, 25000]})
    out = window_firings(spark.createDataFrame(pdf), "url", "seq", "ms", 10_000, width=2).toPandas()
    got = sorted(zip(out["window_start"].astype("int64") // 10**6, out["firing"], out["count"]))
    assert got == [(0, 0, 2), (0, 1, 2), (10000, 0, 1), (20000, 0, 1)]


@pytest.mark.parametrize("hot_rows", [3, 1 << 20])
def test_salted_join_equals_plain_join(spark, rows, hot_rows):
    from keyflux.operators.joins import skew_join
    big = spark.createDataFrame(rows)
    small = spark.createDataFrame(pd.DataFrame({"k": ["hot", "hot", "a", "zz"], "w": [1, 2, 3, 4]}))
    got = sorted(tuple(r) for r in skew_join(big, small, "k", hot_rows).select("k", "o", "v", "w").collect())
    want = sorted(tuple(r) for r in big.join(small, "k").select("k", "o", "v", "w").collect())
    assert got == want


def test_periodic_counts_with_split_hot_keys(spark, rows):
    from keyflux.operators.reports import periodic_counts
    df = spark.createDataFrame(rows)
    a = periodic_counts(df, "k", "t", "o", 5000, hot_rows=2).toPandas()
    b = periodic_counts(df, "k", "t", "o", 5000).toPandas()
    key = ["k", "at_ms"]
    assert a.sort_values(key, ignore_index=True).equals(b.sort_values(key, ignore_index=True))
