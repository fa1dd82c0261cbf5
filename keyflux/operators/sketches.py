"""Approximate distinct counts per key and time window."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_window(df: DataFrame, key: str, item: str, time: str, size: str = "1 hour",
                               rsd: float = 0.02) -> DataFrame:
    """Per key and tumbling window: exact row count ``views`` and HyperLogLog estimate ``visitors_est``.

    A sketch takes a few bytes for each item until it reaches its full size, so many small groups need little memory.
    Sketches merge map-side, so a hot key costs one sketch per task; ``rsd`` is the relative standard deviation of the
    estimate.
    """
    log_slots = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    # Sketches pass over empty texts, but not over their hashes.
    hashed = F.when(F.col(item).isNotNull(), F.xxhash64(item))
    out = df.groupBy(key, F.window(time, size).alias("w")).agg(
        F.count(F.lit(1)).alias("views"),
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, log_slots)).cast("double").alias("visitors_est"))
    return out.select(key, F.col("w.start").alias("window_start"), "views", "visitors_est")
