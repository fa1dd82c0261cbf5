"""Periodic per-key reports: cumulative counts at ticks anchored at each key's first row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.operators.joins import HOT_KEY_ROWS, skew_join
from keyflux.operators.sequence import DEFAULT_BUCKET_WIDTH, with_position


def periodic_counts(df: DataFrame, key: str, time_ms: str, order: str, period_ms: int,
                    until_ms: int | None = None, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per key, ticks at ``f + k*period_ms`` (k = 1, 2, ... while not after ``until_ms``).

    ``f`` is the time of the key's first row in ``order``.  Ticks go on
    while the key is idle; the count at a tick is the number of the key's
    rows with time at or before it, late rows included, and never resets.
    ``until_ms`` defaults to the greatest time in ``df``.  Output: ``key``,
    ``at_ms``, ``views``.

    Rows meet their key's first time through a join that splits hot keys
    over several tasks, are counted per key and tick (partial
    aggregation), and the running sum runs over at most ``span /
    period_ms`` rows per key.
    """
    if until_ms is None:
        until_ms = df.agg(F.max(time_ms)).first()[0]
        if until_ms is None:
            return df.sparkSession.createDataFrame([], f"{key} string, at_ms bigint, views bigint")
    firsts = df.groupBy(key).agg(F.min_by(F.col(time_ms), F.col(order)).alias("_f"))
    last_k = F.floor((F.lit(until_ms) - F.col("_f")) / period_ms).cast("bigint")
    first_k = F.greatest(F.lit(1).cast("bigint"),
                         F.ceil((F.col(time_ms) - F.col("_f")) / period_ms).cast("bigint"))
    per_tick = (skew_join(df.select(key, time_ms), firsts, key, hot_rows)
                .select(key, first_k.alias("_k"), last_k.alias("_last"))
                .filter(F.col("_k") <= F.col("_last"))
                .groupBy(key, "_k").agg(F.count(F.lit(1)).alias("_c")))
    ticks = (firsts.filter(last_k >= 1)
             .select(key, "_f", F.explode(F.sequence(F.lit(1).cast("bigint"), last_k)).alias("_k")))
    w = Window.partitionBy(key).orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ticks.join(per_tick, [key, "_k"], "left")
            .select(key, (F.col("_f") + F.col("_k") * period_ms).alias("at_ms"),
                    F.sum(F.coalesce(F.col("_c"), F.lit(0))).over(w).cast("bigint").alias("views")))


def periodic_report(df: DataFrame, key: str, time_ms: str, order: str, period_ms: int,
                    until_ms: int | None = None, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Click rows (running count on every row) and tick rows (cumulative counts) in one labelled table.

    Columns: ``kind`` ('click' or 'tick'), ``key``, ``at_ms``, ``views`` and
    ``order`` (null for ticks).
    """
    clicks = with_position(df.select(key, time_ms, order), [key], [order], "views", width).select(
        F.lit("click").alias("kind"), key, F.col(time_ms).alias("at_ms"), "views", order)
    ticks = periodic_counts(df, key, time_ms, order, period_ms, until_ms).select(
        F.lit("tick").alias("kind"), key, "at_ms", "views", F.lit(None).cast("bigint").alias(order))
    return clicks.unionByName(ticks)
