"""What users go on to do after an action, and on which later days they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.operators.sequence import Measure, running, with_previous
from keyflux.session import materialize

HOUR_US = 3_600_000_000
# A user's rows are cut into stretches of so many gaps, so that few lie near the end of one.
GAPS_PER_STRETCH = 48


def _back_in_time(df: DataFrame, at_us: str, row_id: str) -> DataFrame:
    """``df`` with an order that scans each key from its last row to its first."""
    return df.withColumn("_back", -F.col(at_us)).withColumn("_back_id", -F.col(row_id))


def steps_reached(actions: DataFrame, steps: list[str], within_us: int, width_us: int = HOUR_US) -> DataFrame:
    """How far each start of a funnel gets: ``user_id, at_us, action_id, reached`` for every action ``steps[0]``.

    ``actions`` has ``user_id, action, at_us, action_id``.  A start reaches a step when its user takes all steps up to it in
    order, by ``at_us`` and ``action_id``, at most ``within_us`` after the start; other actions may lie between.  ``steps`` differ
    from one another.  Rows without a user are left out.

    Users are scanned back in time, once for each step: an action notes when the next step first follows it, and when the steps
    after that do.  The scans cut a user's actions into pieces of ``width_us``, so a busy user is spread over many tasks.
    """
    rows = _back_in_time(actions.where(F.col("action").isin(steps)), "at_us", "action_id").select(
        "user_id", "action", "_back", "_back_id", F.array().cast("array<bigint>").alias("later"))
    for step, following in reversed(list(zip(steps, steps[1:]))):
        first = F.when(F.col("action") == following, F.struct((-F.col("_back")).alias("at"), (-F.col("_back_id")).alias("id"), "later"))
        scanned = running(rows, ["user_id"], ["_back", "_back_id"], [Measure("next", "min", first)], width_us)
        # Only actions of earlier steps are still to be followed.
        rows = materialize(scanned.where(F.col("action") != following).withColumn("later", F.when(
            (F.col("action") == step) & F.col("next").isNotNull(), F.concat(F.array("next.at"), "next.later")).otherwise(
            F.col("later"))).drop("next"), "steps-reached")
    at = -F.col("_back")
    return rows.select("user_id", at.alias("at_us"), (-F.col("_back_id")).alias("action_id"),
                       (1 + F.size(F.filter("later", lambda t: t <= at + within_us))).alias("reached"))


def without_follow_up(actions: DataFrame, within_us: int, width_us: int = HOUR_US) -> DataFrame:
    """``actions`` (``user_id, at_us, action_id`` and others) that none of the same user follows within ``within_us``."""
    back = _back_in_time(actions, "at_us", "action_id")
    follow = with_previous(back, ["user_id"], ["_back", "_back_id"], ["at_us"], "_next", width_us)
    return follow.where(F.col("_next").isNull() | (F.col("_next.at_us") - F.col("at_us") > within_us)).select(actions.columns)


def next_within(views: DataFrame, user: str, at_ms: str, row_id: str, page: str, gap_ms: int) -> DataFrame:
    """How often each page follows another at most ``gap_ms`` later, and how often none does (``to_<page>`` null).

    Returns ``from_<page>, to_<page>, moves`` and ``share``, the part that these moves are of all views of the first page.
    Rows without a time follow none and are followed by none.

    A user's rows are dealt out by stretches of time, so a busy user is spread over many tasks.  The first rows of a stretch
    are also sent to the one before, where they may follow its last row; all else moves once.
    """
    width = gap_ms * GAPS_PER_STRETCH
    stretch = F.floor(F.col(at_ms) / F.lit(width)).cast("bigint")
    near_start = F.pmod(F.col(at_ms), F.lit(width)) <= gap_ms
    own = F.struct(stretch.alias("stretch"), F.lit(True).alias("own"))
    dealt = views.select(user, at_ms, row_id, page, F.explode(F.when(near_start, F.array(own, F.struct(
        (stretch - 1).alias("stretch"), F.lit(False).alias("own")))).otherwise(F.array(own))).alias("_in"))
    following = F.lead(F.struct(at_ms, page)).over(Window.partitionBy(user, "_in.stretch").orderBy(at_ms, row_id))
    moves = dealt.withColumn("_next", following).where("_in.own").groupBy(
        F.col(page).alias(f"from_{page}"),
        F.when(F.col(f"_next.{at_ms}") - F.col(at_ms) <= gap_ms, F.col(f"_next.{page}")).alias(f"to_{page}")).agg(
        F.count("*").alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy(f"from_{page}")))


def retention(visits: DataFrame) -> DataFrame:
    """How many of the users first seen on a day come back on each later day, from ``visits`` (``user, day``).

    Returns ``first_day, days_after, cohort_users, active_users, retention`` for every day up to the last of ``visits``, also
    those on which nobody came back.  Rows without a user or day are left out.
    """
    # A user's days are few, however many the visits.
    users = visits.dropna(subset=["user", "day"]).groupBy("user").agg(F.collect_set("day").alias("days"))
    seen = users.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    active = materialize(seen.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(
        F.count("*").alias("active_users")), "retention")
    last = active.agg(F.max(F.date_add("first_day", F.col("days_after")))).first()[0]
    cohorts = active.where("days_after = 0").select("first_day", F.col("active_users").alias("cohort_users"), F.explode(
        F.sequence(F.lit(0), F.date_diff(F.lit(last).cast("date"), "first_day"))).alias("days_after"))
    back = F.coalesce("active_users", F.lit(0)).cast("bigint")
    return cohorts.join(active, ["first_day", "days_after"], "left").select(
        "first_day", "days_after", "cohort_users", back.alias("active_users"), (back / F.col("cohort_users")).alias("retention"))
