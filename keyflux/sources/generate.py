"""Repeatable synthetic clicks at any scale.

Users and urls are drawn uniformly and independently from given lists.
The choice for row ``i`` depends only on the seed and ``i`` (a seeded
64-bit hash), and a list entry is found by its rank in sorted order, so the
same parameters give the same rows on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflux.session import materialize


def ranked(values: DataFrame, col: str, name: str = "rank") -> DataFrame:
    """Distinct non-null ``col`` values with their 0-based rank in sorted order.

    Ranks are exact and dense without a single-partition window: the sorted
    values are range-partitioned, each partition counts its rows, and a
    partition's offset is the sum of the counts before it (one small row
    per partition), whose size is bounded by the partition count, so it
    is broadcast.  The ranks are written out once so that every later
    use, including a streaming join, sees the same numbering.
    """
    sorted_vals = values.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(col)
    tagged = sorted_vals.select(col, F.spark_partition_id().alias("_p"),
                                F.monotonically_increasing_id().alias("_m"))
    counts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"), F.min("_m").alias("_m0"))
    offsets = counts.select("_p", "_m0", (F.sum("_c").over(Window.orderBy("_p")) - F.col("_c")).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_p").select(
        col, (F.col("_off") + F.col("_m") - F.col("_m0")).alias(name))
    return materialize(out, "ranked_" + col)


def _pick(seed: int, i, salt: str, k: int):
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), i), F.lit(k))


def _with_choices(ids: DataFrame, id_col: str, users: DataFrame, urls: DataFrame, seed: int,
                  user_count: int, url_count: int) -> DataFrame:
    i = F.col(id_col)
    picks = ids.select(i, _pick(seed, i, "user", user_count).alias("_ur"), _pick(seed, i, "url", url_count).alias("_lr"))
    return (picks.join(users.withColumnRenamed("rank", "_ur"), "_ur")
            .join(urls.withColumnRenamed("rank", "_lr"), "_lr"))


def generate_clicks(spark: SparkSession, users: DataFrame, urls: DataFrame, rows: int, seed: int,
                    start_ms: int, user_col: str = "user", url_col: str = "url") -> DataFrame:
    """``rows`` clicks: ``click_id`` 0..rows-1, ``user``, ``url`` and ``event_ms`` = start + 1000 * click_id.

    ``users`` and ``urls`` are DataFrames whose column ``user_col`` /
    ``url_col`` holds the choices (duplicates and nulls are dropped).
    """
    u = ranked(users, user_col).withColumnRenamed(user_col, "user")
    l = ranked(urls, url_col).withColumnRenamed(url_col, "url")
    ku, kl = u.count(), l.count()
    if not ku or not kl:
        return spark.createDataFrame([], "click_id bigint, user string, url string, event_ms bigint")
    ids = spark.range(rows).withColumnRenamed("id", "click_id")
    out = _with_choices(ids, "click_id", u, l, seed, ku, kl)
    return out.select("click_id", "user", "url", (F.lit(start_ms) + F.col("click_id") * 1000).alias("event_ms"))


def click_stream(spark: SparkSession, users: DataFrame, urls: DataFrame, rows_per_second: int, seed: int,
                 start_ms: int, user_col: str = "user", url_col: str = "url", paced: bool = False) -> DataFrame:
    """An unbounded click stream numbered 0, 1, 2, ... at ``rows_per_second``.

    The numbering comes from Spark's rate sources, which resume from the
    checkpoint without gaps or repeats.  ``paced`` follows the wall clock;
    otherwise each micro-batch carries exactly one second of rows.
    """
    u = ranked(users, user_col).withColumnRenamed(user_col, "user")
    l = ranked(urls, url_col).withColumnRenamed(url_col, "url")
    ku, kl = u.count(), l.count()
    if paced:
        source = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    else:
        source = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_second))
                  .option("advanceMillisPerBatch", "1000").load())
    ids = source.select(F.col("value").alias("click_id"))
    out = _with_choices(ids, "click_id", u, l, seed, ku, kl)
    return out.select("click_id", "user", "url", (F.lit(start_ms) + F.col("click_id") * 1000).alias("event_ms"))


def clock(spark: SparkSession) -> DataFrame:
    """An endless stream of ``arrival`` times, one each second, for jobs whose windows close while no rows come."""
    return spark.readStream.format("rate").option("rowsPerSecond", "1").load().select(F.col("timestamp").alias("arrival"))
