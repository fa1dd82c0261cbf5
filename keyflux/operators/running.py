"""Running per-key aggregates in arrival order: one output row per input row.

All of them build on :mod:`keyflux.operators.sequence`, so a hot key is
scanned in bounded pieces rather than in one task.  ``scan`` is the prefix scan
that they use; streams pass one that goes on from earlier micro-batches
(:class:`keyflux.streaming.totals.CarriedTotals`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.operators.sequence import DEFAULT_BUCKET_WIDTH, Measure, running


def running_count(df: DataFrame, key: str, order: str | list[str], name: str = "n",
                  width: int = DEFAULT_BUCKET_WIDTH, scan=running, total: bool = False) -> DataFrame:
    """Add ``name``: how many rows the key has had so far, this one included (1, 2, ...).

    With ``total`` also add ``<name>_total``, the number of all its rows.
    """
    return scan(df, [key], [order] if isinstance(order, str) else order, [Measure(name, "count")], width,
                totals=[name] if total else [])


def running_max_latest(df: DataFrame, key: str, value: str, order: str, name: str = "max_value",
                       width: int = DEFAULT_BUCKET_WIDTH, scan=running) -> DataFrame:
    """Add the position ``n`` and ``name``: the largest ``value`` of the key so far, beside the row's own fields."""
    return scan(df, [key], [order], [Measure("n", "count"), Measure(name, "max", F.col(value))], width)


def running_max_by(df: DataFrame, key: str, value: str, order: str, fields: list[str], prefix: str = "best_",
                   width: int = DEFAULT_BUCKET_WIDTH, scan=running) -> DataFrame:
    """Add ``n`` and, for each of ``fields``, ``prefix + field`` of the row with the largest ``value`` so far.

    The earlier row wins a tie.  Rows with a null ``value`` never win.
    """
    best = F.when(F.col(value).isNotNull(),
                  F.struct(F.col(value).alias("_v"), (-F.col(order)).alias("_tie"),
                           *[F.col(f).alias(f) for f in fields]))
    out = scan(df, [key], [order], [Measure("n", "count"), Measure("_kf_best", "max", best)], width)
    return out.select(*df.columns, "n", *[F.col(f"_kf_best.{f}").alias(prefix + f) for f in fields])


def cumulative_average_every(df: DataFrame, key: str, value: str, order: str, every: int = 5,
                             name: str = "avg", width: int = DEFAULT_BUCKET_WIDTH, scan=running) -> DataFrame:
    """At each key's ``every``-th, 2*``every``-th ... row: ``n`` and the floor of the mean of ``value`` over rows 1..n.

    The mean is cumulative over all rows so far; sums are exact 38-digit decimals.
    """
    total = F.col(value).cast("decimal(38,0)")
    out = scan(df, [key], [order], [Measure("n", "count"), Measure("_kf_sum", "sum", total)], width)
    s, n = F.col("_kf_sum"), F.col("n").cast("decimal(38,0)")
    floor_mean = ((s - F.pmod(s, n)) / n).cast("bigint")
    return (out.filter(F.col("n") % every == 0)
            .select(*df.columns, "n", floor_mean.alias(name)))


def latest_by_key(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """One row per key: ``cols`` of its row with the greatest ``order`` (last write wins).

    A plain aggregation with map-side combine, so a hot key costs one
    partial row per task.
    """
    row = F.struct(*[F.col(c) for c in [order, *cols]])
    return (df.groupBy(key).agg(F.max_by(row, F.col(order)).alias("_kf_last"))
            .select(key, *[F.col(f"_kf_last.{c}").alias(c) for c in [order, *cols]]))
