"""Batch jobs over the event tables, one function per job.

Each job takes a session and the folder holding the tables and returns
its result as a DataFrame.  Jobs that produce files (labelled outputs,
clean and quarantine tables, chunks, topics, hashes) write them under a
fresh folder below ``spark.checkpoint.dir`` and return what they wrote,
read back.
"""

from __future__ import annotations

import logging
import time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflux.functions.jsonish import json_last_entries, json_string_field
from keyflux.operators import readings as rd
from keyflux.operators.eventtime import late_rows, window_firings, with_event_time
from keyflux.operators.joins import history_join, match_patterns, time_bounded_join
from keyflux.operators.journeys import next_within, retention, steps_reached
from keyflux.operators.reports import periodic_report
from keyflux.operators.routing import (gather, map_with_resource, partition_by_key, project_label, spread, tag_partition,
                                       union_all, with_side)
from keyflux.operators.running import (cumulative_average_every, latest_by_key, running_count, running_max_by,
                                       running_max_latest)
from keyflux.operators.sequence import Measure, running, with_position, with_previous
from keyflux.operators.sketches import approx_distinct_per_window
from keyflux.operators.windows import (count_window_min_by, sliding_count_window_min_by, tumbling_count,
                                       tumbling_min_by)
from keyflux.operators.words import running_word_count, tokenize, word_count
from keyflux.session import job_folder, materialize
from keyflux.sinks.files import read_labelled, write_full_chunks, write_labelled, write_table
from keyflux.sinks.hashstore import read_hash, write_hash
from keyflux.sinks.topic import publish
from keyflux.sources.generate import generate_clicks as generate_click_rows
from keyflux.tables import read_table

HOUR_MS = 3_600_000
DAY_US = 86_400_000_000
PURCHASE_STEPS = ["login", "view", "cart", "pay"]
MATCH_ID = "7"
THRESHOLD = 50
READING_FIELDS = ["msg_id", "reading_time", "num"]


# ---------------------------------------------------------------- inputs

def page_views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_views")


def views_with_user(spark: SparkSession, folder: str) -> DataFrame:
    return page_views(spark, folder).filter(F.col("user_name").isNotNull())


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reading_messages")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return rd.valid_readings(messages(spark, folder))


def parsed_once(df: DataFrame, job: str) -> DataFrame:
    """Write parsed rows once for a job whose branches all read them; parsing is the costly step."""
    return materialize(df, job + "_parsed")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


# ---------------------------------------------------------------- page views

def page_view_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's views so far, on every view in arrival order."""
    v = views_with_user(spark, folder).select("user_name", "view_id", "url")
    return running_count(v, "user_name", "view_id", "views").select("user_name", "views", "view_id", "url")


def periodic_page_view_report(spark: SparkSession, folder: str, period_ms: int = HOUR_MS) -> DataFrame:
    """Running counts on every click and cumulative totals at hourly ticks anchored at each user's first click."""
    until_ms = page_views(spark, folder).agg(F.max("event_ms")).first()[0]
    v = views_with_user(spark, folder).select("user_name", "event_ms", "view_id")
    report = periodic_report(v, "user_name", "event_ms", "view_id", period_ms, until_ms)
    out = job_folder(spark, "periodic_page_view_report")
    write_labelled(report, "kind", out)
    return read_labelled(spark, out, report.schema).select("kind", "user_name", "at_ms", "views", "view_id")


def click_time_average_every_five(spark: SparkSession, folder: str) -> DataFrame:
    """At every 5th view of a user, the floor of the mean event time of all the user's views so far."""
    v = views_with_user(spark, folder).select("user_name", "view_id", "event_ms")
    out = cumulative_average_every(v, "user_name", "event_ms", "view_id", 5, "avg_event_ms")
    return out.select("user_name", "n", "view_id", "avg_event_ms")


def url_views_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Views per url in 10-second tumbling windows of event time, written as one table."""
    v = with_event_time(page_views(spark, folder).filter(F.col("url").isNotNull()), "event_ms")
    counts = tumbling_count(v, "url", "event_time", "10 seconds", "views")
    out = job_folder(spark, "url_views_per_window")
    write_table(counts, out)
    return spark.read.parquet(out)


def sliding_url_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per url in 10-second windows of event time that slide every 5 seconds."""
    v = with_event_time(page_views(spark, folder).filter(F.col("url").isNotNull()), "event_ms")
    return tumbling_count(v, "url", "event_time", "10 seconds", "views", slide="5 seconds")


def url_views_with_late_refires(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts per url as a per-row timer job emits them, with the partial counts late rows re-fire."""
    v = page_views(spark, folder).select("view_id", "url", "event_ms")
    out = window_firings(v, "url", "view_id", "event_ms", 10_000)
    return out.withColumnRenamed("count", "views")


def buffered_chunk_writer(spark: SparkSession, folder: str, threshold: int = 10) -> DataFrame:
    """Write each user's views in chunks of exactly ten; the short tail stays in saved state."""
    v = views_with_user(spark, folder).select("user_name", "view_id", "url", "event_ms")
    pos = with_position(v, ["user_name"], ["view_id"], "pos", total=True)
    out = job_folder(spark, "buffered_chunk_writer")
    write_full_chunks(pos, "user_name", "pos", "pos_total", f"{out}/chunks", f"{out}/pending", threshold)
    return spark.read.parquet(f"{out}/chunks").select("user_name", "pos", "chunk_no", "view_id", "url", "event_ms")


def event_time_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Every view with its epoch-millisecond field as event time and a zero-delay watermark."""
    return with_event_time(page_views(spark, folder), "event_ms").select(
        "view_id", "user_name", "url", "event_ms", "event_time")


def latest_url_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """The last page each user viewed, as a last-write-wins key-value store would hold it."""
    return latest_by_key(views_with_user(spark, folder), "user_name", "view_id", ["url", "event_ms"]).select(
        "user_name", "view_id", "url", "event_ms")


def late_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views whose event time is behind the greatest one seen before them."""
    return late_rows(page_views(spark, folder), "view_id", "event_ms").select(
        "view_id", "user_name", "url", "event_ms", "max_before_ms", "lag_ms")


def spread_rows(spark: SparkSession, folder: str, partitions: int = 64) -> DataFrame:
    """Views dealt evenly over 64 partitions whatever their user."""
    return tag_partition(spread(page_views(spark, folder).select("view_id", "user_name"), partitions))


def partition_by_user(spark: SparkSession, folder: str, partitions: int = 64) -> DataFrame:
    """All views of a user in one of 64 partitions."""
    return tag_partition(partition_by_key(page_views(spark, folder).select("view_id", "user_name"),
                                          "user_name", partitions))


def gather_single_partition(spark: SparkSession, folder: str) -> DataFrame:
    """The per-user latest page, gathered into one partition."""
    latest = latest_by_key(views_with_user(spark, folder), "user_name", "view_id", ["url"])
    return tag_partition(gather(latest.select("user_name", "view_id", "url")))


def approx_unique_visitors_per_url_window(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per url and hour of event time, beside the exact view counts."""
    v = page_views(spark, folder).filter(F.col("url").isNotNull() & F.col("user_name").isNotNull())
    v = with_event_time(v, "event_ms", delay="1 hour")
    return approx_distinct_per_window(v, "url", "user_name", "event_time", "1 hour")


def generate_clicks(spark: SparkSession, folder: str, rows: int = 1_000_000, seed: int = 7,
                    start_ms: int = 1709510400000) -> DataFrame:
    """A million repeatable clicks drawn from the users and urls of the page views."""
    v = page_views(spark, folder)
    return generate_click_rows(spark, v.select(F.col("user_name").alias("user")), v.select("url"), rows, seed, start_ms)


# ---------------------------------------------------------------- joins and rules

def two_stream_history_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every left row paired with every right row of the same key, over the whole history."""
    out = history_join(read_table(spark, folder, "left_events"), read_table(spark, folder, "right_events"),
                       "join_key", ["row_id", "event_ms"])
    return out.select("join_key", "left_row_id", "left_event_ms", "right_row_id", "right_event_ms")


def two_stream_join_time_bounded(spark: SparkSession, folder: str, bound_ms: int = 600_000) -> DataFrame:
    """Pairs of the same key whose event times are at most ten minutes apart."""
    out = time_bounded_join(read_table(spark, folder, "left_events"), read_table(spark, folder, "right_events"),
                            "join_key", "event_ms", ["row_id"], bound_ms)
    return out.select("join_key", "left_row_id", "left_event_ms", "right_row_id", "right_event_ms")


def action_pattern_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts when a user's previous and current actions equal the pair of the rule in force."""
    return match_patterns(read_table(spark, folder, "user_actions"), read_table(spark, folder, "action_rules"))


# ---------------------------------------------------------------- text

def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final count of every distinct token over all lines, written as a table."""
    out = job_folder(spark, "batch_word_count")
    write_table(word_count(text_lines(spark, folder)), out)
    return spark.read.parquet(out)


def running_word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """For every token occurrence, in line and position order, its word's count so far."""
    out = running_word_count(text_lines(spark, folder).select("line_id", "value"), "line_id")
    return out.select("line_id", "pos", "word", "count")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's space-separated tokens with their positions."""
    return tokenize(text_lines(spark, folder), "value", keep=["line_id"])


# ---------------------------------------------------------------- raw messages

def validate_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Messages flagged valid or rejected, written to two outputs."""
    flagged = rd.validate_json(messages(spark, folder).select("msg_id", "value"))
    out = job_folder(spark, "validate_json_lines")
    write_labelled(flagged, "valid", out)
    return read_labelled(spark, out, flagged.schema).select("msg_id", "value", F.col("valid").cast("boolean"))


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from raw messages; rows that do not parse are dropped."""
    return rd.parse_readings(messages(spark, folder).select("msg_id", "value")).select(
        "msg_id", "sensor_id", "reading_time", "num")


def readings_clean_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every message classified; readings go to a clean table, the rest with raw value to quarantine."""
    classified = parsed_once(rd.classify_readings(messages(spark, folder).select("msg_id", "value")),
                             "readings_clean_with_quarantine")
    out = job_folder(spark, "readings_clean_with_quarantine")
    write_table(classified.filter(F.col("status") == rd.READING).select("msg_id", "sensor_id", "reading_time", "num"),
                f"{out}/clean")
    write_table(classified.filter(F.col("status") != rd.READING).select("msg_id", "status", "value"),
                f"{out}/quarantine")
    clean = spark.read.parquet(f"{out}/clean").select(
        "msg_id", F.lit(rd.READING).alias("status"), "sensor_id", "reading_time", "num")
    quarantine = spark.read.parquet(f"{out}/quarantine").select(
        "msg_id", "status", F.lit(None).cast("int").alias("sensor_id"),
        F.lit(None).cast("timestamp").alias("reading_time"), F.lit(None).cast("int").alias("num"))
    return clean.unionByName(quarantine)


def filter_json_field_equals(spark: SparkSession, folder: str, value: str = MATCH_ID) -> DataFrame:
    """Raw lines whose id field, as text, equals the given value."""
    return rd.filter_json_equals(messages(spark, folder).select("msg_id", "value"), "id", value)


def json_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct top-level keys of every message, 0 when it is not a JSON object."""
    return rd.json_key_counts(messages(spark, folder).select("msg_id", "value")).select("msg_id", "key_count")


def json_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One key_value row per top-level entry of every valid message."""
    return rd.json_entries(messages(spark, folder).select("msg_id", "value")).select("msg_id", "entry_key", "entry")


def json_line_report(spark: SparkSession, folder: str, value: str = MATCH_ID) -> DataFrame:
    """Key counts, flattened entries and matching lines from one pass, each written under its label."""
    items = rd.json_report_items(messages(spark, folder).select("msg_id", "value"), value)
    out = job_folder(spark, "json_line_report")
    write_labelled(items, "branch", out)
    return read_labelled(spark, out, items.schema).select("branch", "msg_id", "item")


def normalize_reading_times(spark: SparkSession, folder: str) -> DataFrame:
    """Device time text of every valid message with a time field, and its timestamp (null when unparseable)."""
    from keyflux.functions.times import device_time_to_timestamp
    m = rd.with_json(messages(spark, folder).select("msg_id", "value"), numbers_as_written=True).select(
        "msg_id", json_string_field(F.col("_obj"), "time").alias("time_text"))
    return rd.fence(m, ["time_text"]).filter(F.col("time_text").isNotNull()).select(
        "msg_id", "time_text", device_time_to_timestamp(F.col("time_text")).alias("reading_time"))


def render_reading_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid reading as the record text downstream consumers read."""
    return rd.render_readings(readings(spark, folder)).select("msg_id", "text")


def readings_relay_to_topic(spark: SparkSession, folder: str, servers: str | None = None) -> DataFrame:
    """Parse, render and publish valid readings to the output topic; invalid messages are set aside.

    The topic is a folder, which is read back, unless ``servers`` names Kafka; then the messages sent are returned.
    """
    classified = parsed_once(rd.classify_readings(messages(spark, folder).select("msg_id", "value")),
                             "readings_relay_to_topic")
    out = job_folder(spark, "readings_relay_to_topic")
    write_table(classified.filter(F.col("status") != rd.READING).select("msg_id", "status", "value"),
                f"{out}/rejected")
    rendered = rd.render_readings(classified.filter(F.col("status") == rd.READING)).select(
        "msg_id", F.col("text").alias("value"))
    publish(rendered, "readings-text", servers=servers, folder=None if servers else f"{out}/topics")
    published = rendered if servers else spark.read.parquet(f"{out}/topics/readings-text")
    return published.select("msg_id", F.col("value").alias("message"))


def readings_to_hash_store(spark: SparkSession, folder: str, hash_name: str = "topic001_num") -> DataFrame:
    """Each sensor's latest reading value written into a hash; returns the hash's final contents."""
    latest = latest_by_key(readings(spark, folder), "sensor_id", "msg_id", ["num"])
    out = job_folder(spark, "readings_to_hash_store")
    write_hash(latest, out, hash_name, "sensor_id", "num")
    return read_hash(spark, out, hash_name)


# ---------------------------------------------------------------- readings

def split_by_threshold(spark: SparkSession, folder: str, threshold: int = THRESHOLD) -> DataFrame:
    """Valid readings split into high (num >= 50) and low, written as two outputs."""
    sided = with_side(readings(spark, folder).select("msg_id", "sensor_id", "reading_time", "num"), "num", threshold)
    out = job_folder(spark, "split_by_threshold")
    write_labelled(sided, "side", out)
    return read_labelled(spark, out, sided.schema).select("msg_id", "sensor_id", "reading_time", "num", "side")


def label_projection(spark: SparkSession, folder: str, threshold: int = THRESHOLD) -> DataFrame:
    """High readings projected to their sensor id and a constant label."""
    return project_label(readings(spark, folder).filter(F.col("num") >= threshold), ["msg_id", "sensor_id"], "highNum")


def union_all_branches(spark: SparkSession, folder: str, threshold: int = THRESHOLD) -> DataFrame:
    """High, low and all valid readings in one union that keeps duplicates."""
    r = parsed_once(readings(spark, folder).select("msg_id", "sensor_id", "reading_time", "num"), "union_all_branches")
    return union_all(r.filter(F.col("num") >= threshold).withColumn("branch", F.lit("high")),
                     r.filter(F.col("num") < threshold).withColumn("branch", F.lit("low")),
                     r.withColumn("branch", F.lit("all")))


def readings_split_merge(spark: SparkSession, folder: str, threshold: int = THRESHOLD) -> DataFrame:
    """Low readings as (id, num, 'topic001 data') and high ones as (id, 'highNum') in one output, from one pass."""
    r = readings(spark, folder)
    high = F.col("num") >= threshold
    return r.select("msg_id", "sensor_id", F.when(~high, F.col("num")).alias("num"),
                    F.when(high, F.lit("highNum")).otherwise(F.lit("topic001 data")).alias("label"))


def readings_repartition(spark: SparkSession, folder: str, partitions: int = 16) -> DataFrame:
    """Valid readings spread evenly, grouped by sensor and gathered, each tagged with its partition."""
    r = parsed_once(readings(spark, folder).select("msg_id", "sensor_id"), "readings_repartition")
    return union_all(
        tag_partition(spread(r, partitions)).withColumn("branch", F.lit("spread")),
        tag_partition(partition_by_key(r, "sensor_id", partitions)).withColumn("branch", F.lit("by_key")),
        tag_partition(gather(r)).withColumn("branch", F.lit("single")),
    ).select("branch", "msg_id", "sensor_id", "partition_id")


def running_max_row_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """For every reading, the whole reading with the largest num its sensor has had so far."""
    r = parsed_once(readings(spark, folder).select("sensor_id", "msg_id", "reading_time", "num"),
                    "running_max_row_by_sensor")
    out = running_max_by(r, "sensor_id", "num", "msg_id", READING_FIELDS)
    return out.select("sensor_id", "n", "msg_id", "best_msg_id", F.col("best_reading_time").alias("best_time"),
                      "best_num")


def running_max_latest_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """For every reading, its own id and time with the largest num its sensor has had so far."""
    r = parsed_once(readings(spark, folder).select("sensor_id", "msg_id", "reading_time", "num"),
                    "running_max_latest_by_sensor")
    out = running_max_latest(r, "sensor_id", "num", "msg_id", "max_num")
    return out.select("sensor_id", "n", "msg_id", "reading_time", "max_num")


def tumbling_min_reading(spark: SparkSession, folder: str, offset: str | None = None) -> DataFrame:
    """Per sensor and 15-second window of arrival time, the reading with the smallest num."""
    r = readings(spark, folder)
    out = tumbling_min_by(r, "sensor_id", "num", "msg_id", "broker_ts", READING_FIELDS, "15 seconds", offset)
    return out.select("sensor_id", "window_start", "window_end", *READING_FIELDS)


def offset_tumbling_min_reading(spark: SparkSession, folder: str) -> DataFrame:
    """As the 15-second minimum, with windows starting 5 seconds past each 15-second mark."""
    return tumbling_min_reading(spark, folder, "5 seconds")


def count_window_min_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the smallest reading of each complete block of five."""
    r = parsed_once(readings(spark, folder), "count_window_min_reading")
    return count_window_min_by(r, "sensor_id", "num", "msg_id", READING_FIELDS, 5).select(
        "sensor_id", "block_no", *READING_FIELDS)


def sliding_count_window_min_reading(spark: SparkSession, folder: str) -> DataFrame:
    """At every second reading of a sensor, the smallest of its last ten."""
    r = parsed_once(readings(spark, folder), "sliding_count_window_min_reading")
    return sliding_count_window_min_by(r, "sensor_id", "num", "msg_id", READING_FIELDS, 10, 2).select(
        "sensor_id", "n", *READING_FIELDS)


def reading_window_minimums(spark: SparkSession, folder: str) -> DataFrame:
    """Four window branches over valid readings, each written to its own labelled output."""
    r = parsed_once(readings(spark, folder), "reading_window_minimums")
    t15 = tumbling_min_by(r, "sensor_id", "num", "msg_id", "broker_ts", READING_FIELDS, "15 seconds")
    t15o = tumbling_min_by(r, "sensor_id", "num", "msg_id", "broker_ts", READING_FIELDS, "15 seconds", "5 seconds")
    c5 = count_window_min_by(r, "sensor_id", "num", "msg_id", READING_FIELDS, 5)
    c10 = sliding_count_window_min_by(r, "sensor_id", "num", "msg_id", READING_FIELDS, 10, 2)
    branches = union_all(
        t15.select(F.lit("tumble15").alias("branch"), "sensor_id", F.unix_millis("window_start").alias("slot"),
                   *READING_FIELDS),
        t15o.select(F.lit("tumble15_off5").alias("branch"), "sensor_id", F.unix_millis("window_start").alias("slot"),
                    *READING_FIELDS),
        c5.select(F.lit("count5").alias("branch"), "sensor_id", F.col("block_no").alias("slot"), *READING_FIELDS),
        c10.select(F.lit("count10_slide2").alias("branch"), "sensor_id", F.col("n").alias("slot"), *READING_FIELDS))
    out = job_folder(spark, "reading_window_minimums")
    write_labelled(branches, "branch", out)
    return read_labelled(spark, out, branches.schema).select("branch", "sensor_id", "slot", *READING_FIELDS)


def worker_tagged_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid reading's sensor id as text and the index of the task that mapped it.

    Every task opens an audit record before its first row and closes it
    after its last, also when the task fails; closing logs how many rows
    the task mapped.
    """
    r = readings(spark, folder).select("msg_id", "sensor_id")

    def open_audit(task: int) -> dict:
        return {"task": task, "rows": 0, "opened": time.time()}

    def tag(batch: pd.DataFrame, state: dict, task: int) -> pd.DataFrame:
        state["rows"] += len(batch)
        return pd.DataFrame({"msg_id": batch["msg_id"], "sensor_text": batch["sensor_id"].astype("Int64").astype(str),
                             "worker": task})

    def close_audit(state: dict) -> None:
        logging.getLogger("keyflux.tasks").info("task %d mapped %d rows in %.3f s", state["task"], state["rows"],
                                                time.time() - state["opened"])

    return map_with_resource(r, open_audit, tag, close_audit, "msg_id bigint, sensor_text string, worker int")


def user_view_sessions(spark: SparkSession, folder: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Each user's visits: runs of views with no silence above ``gap_ms`` between them, by event time.

    Views at most a gap apart belong to one visit, so they are first combined by slots of time of that length.  Even the
    busiest user has at most one row for each slot, so both scans and the visits share one shuffle by user.
    """
    order = ["event_ms", "view_id"]
    views = read_table(spark, folder, "page_views").select("user_name", "url", *order).where("user_name is not null")
    place = F.struct(*order)
    slots = views.groupBy("user_name", F.floor(F.col("event_ms") / (gap_ms + 1)).alias("slot")).agg(
        F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms"), F.count("*").alias("views"),
        F.min_by("url", place).alias("entry_url"), F.max_by("url", place).alias("exit_url"))
    timed = with_previous(slots, ["user_name"], ["slot"], ["last_ms"], "before", width=None)
    starts = F.when(F.col("first_ms") - F.col("before.last_ms") <= gap_ms, F.lit(0)).otherwise(F.lit(1))
    visits = running(timed, ["user_name"], ["slot"], [Measure("visit", "sum", starts)], width=None)
    return visits.groupBy("user_name", "visit").agg(
        F.timestamp_millis(F.min("first_ms")).alias("session_start"), F.timestamp_millis(F.max("last_ms")).alias("session_end"),
        F.sum("views").alias("views"), F.min_by("entry_url", "slot").alias("entry_url"),
        F.max_by("exit_url", "slot").alias("exit_url")).drop("visit")


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of both feeds with the number of rows of the other feed that share its key.

    Rows without a partner are also written to an output of their own.
    """
    left, right = (read_table(spark, folder, t).select("row_id", "join_key", "event_ms") for t in ("left_events", "right_events"))

    def counted(rows: DataFrame, others: DataFrame, feed: str) -> DataFrame:
        partners = others.where("join_key is not null").groupBy("join_key").agg(F.count("*").alias("partners"))
        return rows.join(partners, "join_key", "left").select(
            F.lit(feed).alias("feed"), "row_id", "join_key", "event_ms", F.coalesce("partners", F.lit(0)).cast("bigint").alias("partners"))

    out = job_folder(spark, "feed_reconciliation")
    every = counted(left, right, "left").unionByName(counted(right, left, "right"))
    write_table(every, f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    write_table(rows.where("partners = 0"), f"{out}/unmatched")
    return rows


def daily_top_pages(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """The most viewed urls of each UTC day; urls with equal views share a place."""
    day = F.timestamp_millis("event_ms").cast("date").alias("day")
    views = read_table(spark, folder, "page_views").where("url is not null").groupBy(day, "url").agg(F.count("*").alias("views"))
    place = F.rank().over(Window.partitionBy("day").orderBy(F.desc("views")))
    return views.withColumn("place", place).where(F.col("place") <= places).select("day", "place", "url", "views")


def page_transitions(spark: SparkSession, folder: str, gap_ms: int = 1_800_000) -> DataFrame:
    """How often each page follows another within a visit, and how often a visit ends there (``to_url`` null).

    A view belongs to its user's current visit if it comes at most ``gap_ms`` after the view before, by event time.
    """
    views = read_table(spark, folder, "page_views").where("user_name is not null and url is not null").dropDuplicates(["view_id"])
    return next_within(views, "user_name", "event_ms", "view_id", "url", gap_ms)


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on a UTC day, how many view a page on each later day."""
    return retention(page_views(spark, folder).select(
        F.col("user_name").alias("user"), F.timestamp_millis("event_ms").cast("date").alias("day")))


def purchase_funnel(spark: SparkSession, folder: str, within_us: int = DAY_US) -> DataFrame:
    """For each UTC day, how many logins, and how many users, go on to view, fill a cart and pay within ``within_us``."""
    actions = read_table(spark, folder, "user_actions").select("user_id", "action", "action_id", F.unix_micros("action_ts").alias("at_us"))
    starts = steps_reached(actions, PURCHASE_STEPS, within_us)
    numbers = range(1, len(PURCHASE_STEPS) + 1)
    users = starts.groupBy(F.timestamp_micros("at_us").cast("date").alias("day"), "user_id").agg(
        *[F.count_if(F.col("reached") >= s).alias(f"logins_{s}") for s in numbers])
    days = users.groupBy("day").agg(*[F.struct(
        F.lit(s).alias("step"), F.lit(name).alias("action"), F.sum(f"logins_{s}").alias("logins"),
        F.count_if(F.col(f"logins_{s}") > 0).alias("users")).alias(f"step_{s}") for s, name in zip(numbers, PURCHASE_STEPS)])
    return days.select("day", F.inline(F.array(*[f"step_{s}" for s in numbers])))


def sensor_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's readings on each UTC day: how many, their range, mean and median, and the longest silence before one.

    Redelivered messages count once.  A silence may have begun on an earlier day; a sensor's first reading ends none.
    """
    day_us = 86_400_000_000
    r = rd.valid_readings(messages(spark, folder).dropDuplicates(["msg_id"])).select(
        "sensor_id", "num", "msg_id", F.unix_micros("broker_ts").alias("at_us"))
    r = with_previous(parsed_once(r, "sensor_daily_report"), ["sensor_id"], ["at_us", "msg_id"], ["at_us"], "before", day_us)
    return r.groupBy("sensor_id", F.date_from_unix_date(F.floor(F.col("at_us") / day_us).cast("int")).alias("day")).agg(
        F.count("*").alias("readings"), F.min("num").alias("min_num"), F.max("num").alias("max_num"), F.avg("num").alias("mean_num"),
        F.median("num").alias("median_num"), (F.max(F.col("at_us") - F.col("before.at_us")) / 1_000_000).alias("longest_silence_s"))


def gateway_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """The last value of every field that each gateway reported, and the message that set it.

    Status messages are partial: fields that one lacks keep their value, and a JSON null sets null.  Messages that are not one
    JSON object with a gateway's name in ``gw`` are set aside with their text; true, false, an object or an array is no name.
    """
    parsed = rd.with_json(read_table(spark, folder, "gateway_messages").select("msg_id", "value"), numbers_as_written=True)
    gateway = json_string_field(F.col("_obj"), "gw")
    parsed = parsed_once(parsed.select("msg_id", "value", json_last_entries(F.col("_obj")).alias("fields"),
                                       F.when(~gateway.rlike(r"\A(true\z|false\z|\{|\[)"), gateway).alias("gateway")), "gateway_latest_state")
    write_table(parsed.where("gateway is null").select("msg_id", "value"), f"{job_folder(spark, 'gateway_latest_state')}/rejected")
    fields = parsed.where("gateway is not null").select("gateway", "msg_id", F.inline("fields")).where("key != 'gw'")
    latest = fields.groupBy("gateway", F.col("key").alias("field")).agg(F.max_by(F.struct("value", "msg_id"), "msg_id").alias("last"))
    return latest.select("gateway", "field", "last.value", "last.msg_id")
