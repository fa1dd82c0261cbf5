"""Time windows and count windows per key.

Time windows are ``[start, end)``, aligned to the epoch (plus an optional
offset) and empty windows emit nothing.  Count windows are defined on each
key's positions 1, 2, ... in arrival order, computed skew-safely by
:mod:`keyflux.operators.sequence`; after that every window is a small
group, so the minimum is a plain aggregation with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflux.operators.sequence import DEFAULT_BUCKET_WIDTH, with_position


def _best(value: str, tie: str, fields: list[str]):
    return F.min(F.when(F.col(value).isNotNull(),
                        F.struct(F.col(value).alias("_v"), F.col(tie).alias("_tie"),
                                 *[F.col(f).alias(f) for f in fields])))


def tumbling_min_by(df: DataFrame, key: str, value: str, order: str, time: str, fields: list[str],
                    size: str = "15 seconds", offset: str | None = None) -> DataFrame:
    """Per key and tumbling window of ``time``: ``fields`` of the row with the smallest ``value``.

    The smaller ``order`` wins a tie.  ``offset`` shifts window starts from
    the epoch-aligned grid (a 15 s window with a 5 s offset starts at :05,
    :20, :35 and :50).
    """
    win = F.window(time, size, size, offset) if offset else F.window(time, size)
    out = df.groupBy(key, win.alias("w")).agg(_best(value, order, fields).alias("_b"))
    return out.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[F.col(f"_b.{f}").alias(f) for f in fields])


def tumbling_min_by_branch(df: DataFrame, key: str, value: str, order: str, time: str, fields: list[str],
                           branches: dict[str, int], size: int = 15) -> DataFrame:
    """As :func:`tumbling_min_by`, for several grids of windows in one pass, on tables and streams.

    ``branches`` maps the label of each grid to the seconds by which it is shifted, and ``size`` is in seconds.  On a stream
    a window is returned once ``time`` has passed its end by the greatest shift.  Rows with a null ``key`` move time
    on but are in no window.
    """
    shifted = F.array(*[F.struct(F.lit(label).alias("branch"), F.lit(shift).alias("_shift"),
                                 (F.col(time) - F.expr(f"INTERVAL {shift} SECONDS")).alias("_at"))
                        for label, shift in branches.items()])
    rows = df.select("*", F.inline(shifted)).withWatermark("_at", f"{max(branches.values())} seconds")
    # A filter that reads the event time stays behind the watermark, so all rows have moved time on by then.
    rows = rows.filter(F.when(F.col("_at").isNotNull(), F.col(key).isNotNull()))
    out = rows.groupBy("branch", "_shift", key, F.window("_at", f"{size} seconds").alias("w")).agg(
        _best(value, order, fields).alias("_b"))
    shift = F.make_dt_interval(secs=F.col("_shift"))
    return out.select("branch", key, (F.col("w.start") + shift).alias("window_start"), (F.col("w.end") + shift).alias("window_end"),
                      *[F.col(f"_b.{f}").alias(f) for f in fields])


def count_window_min_by(df: DataFrame, key: str, value: str, order: str, fields: list[str], size: int = 5,
                        width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per key and complete block of ``size`` consecutive rows: ``block_no`` and ``fields`` of the smallest ``value``.

    Blocks hold positions ``size*b+1 .. size*b+size``; the earliest
    position wins a tie and an incomplete last block emits nothing.
    """
    return full_blocks(block_minima(with_position(df, [key], [order], "_kf_n", width), key, value, fields, size), key, fields, size)


def block_minima(positioned: DataFrame, key: str, value: str, fields: list[str], size: int) -> DataFrame:
    """How many rows each block of ``size`` positions has, and its smallest one; positions are in ``_kf_n``."""
    block = F.floor((F.col("_kf_n") - 1) / size).cast("bigint").alias("block_no")
    return positioned.groupBy(key, block).agg(F.count(F.lit(1)).alias("_c"), _best(value, "_kf_n", fields).alias("_b"))


def full_blocks(blocks: DataFrame, key: str, fields: list[str], size: int) -> DataFrame:
    """``fields`` of the smallest row of every complete block."""
    return blocks.filter(F.col("_c") == size).select(key, "block_no", *[F.col(f"_b.{f}").alias(f) for f in fields])


def sliding_count_window_min_by(df: DataFrame, key: str, value: str, order: str, fields: list[str],
                                size: int = 10, slide: int = 2, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """At every ``slide``-th position ``n`` of a key: ``fields`` of the smallest ``value`` over positions max(1, n-size+1)..n.

    It fires early, before ``size`` rows exist.  Positions are cut into blocks of ``size``.  A window
    covers the end of one block and the beginning of the next, so its smallest row is the smaller of two running minima,
    one taken backwards and one forwards.  A row is copied at most twice, however long the window.
    """
    if slide > size:
        raise ValueError("slide must not exceed size")
    return sliding_minima(with_position(df, [key], [order], "_kf_n", width), key, value, fields, size, slide)


def sliding_minima(positioned: DataFrame, key: str, value: str, fields: list[str], size: int, slide: int,
                   fires: Column | None = None) -> DataFrame:
    """As :func:`sliding_count_window_min_by` for rows with positions in ``_kf_n``, at those rows that ``fires`` allows."""
    n = F.col("_kf_n")
    block = Window.partitionBy(key, "_kf_block").orderBy("_kf_n")
    minima = positioned.withColumn("_kf_block", F.floor((n - 1) / size)).select(
        key, n, (F.lit(True) if fires is None else fires).alias("_fires"), _best(value, "_kf_n", fields).over(block).alias("_to"),
        _best(value, "_kf_n", fields).over(block.rowsBetween(0, Window.unboundedFollowing)).alias("_from"))
    ends = minima.select(key, F.inline(F.array(
        F.struct(n.alias("n"), "_fires", F.col("_to").alias("_b")),
        F.struct((n + (size - 1)).alias("n"), F.lit(False).alias("_fires"), F.col("_from").alias("_b")))))
    out = (ends.filter(F.col("n") % slide == 0).groupBy(key, "n").agg(F.max("_fires").alias("_fires"), F.min("_b").alias("_b"))
           .filter("_fires"))
    return out.select(key, "n", *[F.col(f"_b.{f}").alias(f) for f in fields])


def tumbling_count(df: DataFrame, key: str, time: str, size: str = "10 seconds", name: str = "count",
                   slide: str | None = None) -> DataFrame:
    """Rows per key and window of ``time``: ``window_start``, ``window_end`` and ``name``.

    Windows tumble unless ``slide`` is given; a sliding window counts each
    row in ``size / slide`` windows.
    """
    win = F.window(time, size, slide) if slide else F.window(time, size)
    out = df.groupBy(key, win.alias("w")).agg(F.count(F.lit(1)).alias(name))
    return out.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), name)
