"""Joins of two keyed feeds and matching of actions against changing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.operators.sequence import DEFAULT_BUCKET_WIDTH, Measure, running, with_previous

# A key with at least this many rows on the large side of a join is split over several tasks.
HOT_KEY_ROWS = 1 << 20
# Ten minutes in microseconds: the stretch of a time line that one task scans.
TIME_LINE_PIECE = 600_000_000


def skew_join(left: DataFrame, right: DataFrame, keys: str | list[str], hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Inner equi-join on ``keys`` that splits each hot key over several tasks, whichever side it is hot on.

    A key's rows of either side are dealt by a hash into parts of about ``hot_rows``
    rows, and each part is copied once for every part of the other side, so every
    pair meets exactly once.  Keys with fewer rows on both sides have one part each
    and join as usual.  Streams join as usual: their state is kept per key by the
    stream-stream join.
    """
    keys = [keys] if isinstance(keys, str) else keys
    if left.isStreaming or right.isStreaming:
        return left.join(right, keys, "inner")
    counts = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_l"), F.lit(0).cast("bigint").alias("_r")).unionByName(
        right.groupBy(*keys).agg(F.lit(0).cast("bigint").alias("_l"), F.count(F.lit(1)).alias("_r")))
    parts = counts.groupBy(*keys).agg(F.ceil(F.max("_l") / hot_rows).alias("_l"), F.ceil(F.max("_r") / hot_rows).alias("_r"))
    hot = parts.where("_l > 0 and _r > 0 and _l + _r > 2")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(*side.columns), F.coalesce(own, F.lit(1)))
        copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, F.lit(1)) - 1))
        return side.join(hot, keys, "left").withColumn(own + "p", part).withColumn(other + "p", copies).drop("_l", "_r")

    return dealt(left, "_l", "_r").join(dealt(right, "_r", "_l"), [*keys, "_lp", "_rp"], "inner").drop("_lp", "_rp")


def _sides(left: DataFrame, right: DataFrame, key: str, cols: list[str]):
    l = left.select(F.col(key).alias("join_key"), *[F.col(c).alias(f"left_{c}") for c in cols])
    r = right.select(F.col(key).alias("join_key"), *[F.col(c).alias(f"right_{c}") for c in cols])
    return l, r


def history_join(left: DataFrame, right: DataFrame, key: str, cols: list[str],
                 hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every left row paired with every right row of an equal, non-null key, over the whole history.

    Output: ``join_key`` and ``left_<c>``, ``right_<c>`` for each of
    ``cols``.  A hot key's pairs grow with the product of both sides, so
    both sides' rows are split over several tasks (:func:`skew_join`).
    """
    l, r = _sides(left, right, key, cols)
    return skew_join(l.filter(F.col("join_key").isNotNull()), r, "join_key", hot_rows)


def time_bounded_join(left: DataFrame, right: DataFrame, key: str, time_ms: str, cols: list[str],
                      bound_ms: int, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Pairs of an equal non-null key whose ``time_ms`` values differ by at most ``bound_ms``.

    The time is part of the join key: left rows fall in buckets of
    ``bound_ms`` and each right row is offered to its own and the two
    neighbouring buckets, so a hot key splits into many small groups and
    every qualifying pair meets exactly once.  A busy bucket is split further
    (:func:`skew_join`).
    """
    cols = list(dict.fromkeys([time_ms, *cols]))
    l, r = _sides(left, right, key, cols)
    lt, rt = F.col(f"left_{time_ms}"), F.col(f"right_{time_ms}")
    l = l.withColumn("_tb", F.floor(lt / bound_ms).cast("bigint"))
    r = r.withColumn("_tb", F.explode(F.sequence(F.floor(rt / bound_ms).cast("bigint") - 1,
                                                 F.floor(rt / bound_ms).cast("bigint") + 1)))
    return (skew_join(l.filter("join_key is not null"), r, ["join_key", "_tb"], hot_rows)
            .filter(F.abs(lt - rt) <= bound_ms).drop("_tb"))


def match_patterns(actions: DataFrame, rules: DataFrame, key: str = "user_id", action: str = "action",
                   order: str = "action_id", time: str = "action_ts",
                   width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Actions whose previous and current action equal the pair of the rule in force at the current one.

    The previous action is the key's row just before in ``order``, null
    included; the rule in force is the latest by ``valid_from`` not after
    ``time``.  Output: key, ``order``, ``prev_<order>``, rule_id, action1,
    action2.
    """
    with_prev = with_previous(actions.select(key, order, action, time), [key], [order], [order, action],
                              "_prev", width)
    pairs = with_prev.filter(F.col("_prev").isNotNull()).select(
        key, order, time, F.col(f"_prev.{order}").alias(f"prev_{order}"),
        F.col(f"_prev.{action}").alias("_a1"), F.col(action).alias("_a2"))
    return match_pairs(pairs, rules, key, order, time)


def match_pairs(pairs: DataFrame, rules: DataFrame, key: str = "user_id", order: str = "action_id",
                time: str = "action_ts") -> DataFrame:
    """Keep the action pairs (``_a1`` previous, ``_a2`` current) equal to the pair of the rule in force.

    Pairs that some rule names are put on one time line with all rules, and the last rule is carried forward along
    it, so each pair meets one rule however many there are.  Of rules that share a ``valid_from``, only the one with the
    largest ``rule_id`` is ever in force.
    """
    rule = F.struct("valid_from", "rule_id", "action1", "action2")
    named = rules.select(F.col("action1").alias("_a1"), F.col("action2").alias("_a2")).distinct()
    pair = F.struct(key, order, f"prev_{order}", "_a1", "_a2")
    # At equal times the rule comes first.
    line = pairs.join(named, ["_a1", "_a2"], "left_semi").select(
        F.unix_micros(time).alias("_t"), F.lit(1).alias("_turn"), pair.alias("_pair")).unionByName(
        rules.select(F.unix_micros("valid_from").alias("_t"), F.lit(0).alias("_turn"), rule.alias("_new")), allowMissingColumns=True)
    placed = running(line, [], ["_t", "_turn"], [Measure("_rule", "max", F.col("_new"))], TIME_LINE_PIECE)
    return placed.filter("_pair is not null and _pair._a1 = _rule.action1 and _pair._a2 = _rule.action2").select(
        f"_pair.{key}", f"_pair.{order}", f"_pair.prev_{order}", "_rule.rule_id", "_rule.action1", "_rule.action2")
