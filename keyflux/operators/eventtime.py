"""Event time, watermarks and the rows a watermark would call late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.operators.sequence import DEFAULT_BUCKET_WIDTH, Measure, running


def with_event_time(df: DataFrame, millis: str, out: str = "event_time", delay: str = "0 seconds") -> DataFrame:
    """Make the epoch-millisecond column ``millis`` the event time ``out`` with a watermark of ``delay``.

    Nothing is dropped here; on a stream, later stateful operators treat
    rows older than the watermark as late.
    """
    return df.withColumn(out, F.timestamp_millis(F.col(millis))).withWatermark(out, delay)


def with_max_before(df: DataFrame, order: str, time_ms: str, name: str = "max_before_ms",
                    width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``name``: the greatest ``time_ms`` among rows with a smaller ``order`` (null for the first).

    This is the zero-delay watermark each row meets on arrival.  It is a
    global prefix maximum, computed per bucket of ``order`` and combined
    over the (few) bucket maxima, never in one task.
    """
    return running(df, [], [order], [Measure(name, "max", F.col(time_ms))], width, exclusive=True)


def late_rows(df: DataFrame, order: str, time_ms: str, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Rows whose ``time_ms`` is behind the greatest one seen before them: adds ``max_before_ms`` and ``lag_ms``."""
    marked = with_max_before(df, order, time_ms, width=width)
    return (marked.filter(F.col(time_ms) < F.col("max_before_ms"))
            .withColumn("lag_ms", F.col("max_before_ms") - F.col(time_ms)))


def window_firings(df: DataFrame, key: str, order: str, time_ms: str, size_ms: int = 10_000,
                   width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Window counts per key as a per-row event-time timer job emits them, late re-firings included.

    Rows with a null key advance the watermark but are not counted.

    A zero-delay watermark follows the greatest event time seen in arrival
    order.  A window ``[s, s+size)`` of a key fires once the watermark
    passes its end; rows of the window that arrive after that re-open it,
    and the re-opened count fires at the next watermark advance.  Late rows
    that arrive while the watermark stands still fire together.  Output:
    ``key``, ``window_start``, ``window_end``, ``firing`` (0 for the
    on-time count, then 1, 2, ... for re-firings in arrival order) and
    ``count``.
    """
    marked = with_max_before(df, order, time_ms, width=width).filter(F.col(key).isNotNull())
    start = F.col(time_ms) - F.pmod(F.col(time_ms), F.lit(size_ms))
    late = F.coalesce(F.col("max_before_ms") >= start + size_ms, F.lit(False))
    groups = (marked.select(key, start.alias("_s"), F.when(late, F.col("max_before_ms")).alias("_mark"))
              .groupBy(key, "_s", "_mark").agg(F.count(F.lit(1)).alias("count")))
    firing = F.dense_rank().over(
        Window.partitionBy(key, "_s").orderBy(F.col("_mark").asc_nulls_first())) - 1
    return groups.select(key, F.timestamp_millis("_s").alias("window_start"),
                         F.timestamp_millis(F.col("_s") + size_ms).alias("window_end"),
                         firing.cast("int").alias("firing"), "count")
