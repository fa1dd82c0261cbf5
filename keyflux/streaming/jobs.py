"""Streaming jobs: each takes a stream of raw table rows, starts a query and returns it.

Every job writes to ``out`` and keeps its progress and state under
``checkpoint``; stopping a job and starting it again with the same
checkpoint resumes without loss or repeat.  ``trigger`` is passed to
``DataStreamWriter.trigger`` (for example ``{"availableNow": True}``).
Jobs whose results depend on each key's order scan a micro-batch like a
table and carry totals or a few rows of each key on to the next
(:mod:`keyflux.streaming.totals`), so a hot key is spread over tasks.
Each micro-batch reads and writes what is carried for all keys, so prefer few large ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from keyflux.operators import readings as rd
from keyflux.operators.eventtime import with_event_time
from keyflux.operators.joins import history_join, match_pairs, skew_join
from keyflux.operators.journeys import without_follow_up
from keyflux.operators.running import (cumulative_average_every, latest_by_key, running_count, running_max_by,
                                       running_max_latest as with_running_max)
from keyflux.operators.sequence import with_previous
from keyflux.operators.windows import block_minima, full_blocks, sliding_minima, tumbling_count, tumbling_min_by_branch
from keyflux.operators.words import LINE_BUCKET_WIDTH, tokenize, word_count
from keyflux.session import ship_package, use_rocksdb_state
from keyflux.sinks.hashstore import write_hash
from keyflux.sinks.topic import publish
from keyflux.sources.files import line_splits, numbered_lines
from keyflux.streaming import processors as p
from keyflux.streaming.totals import PIECE_WIDTH, CarriedRows, CarriedTotals


# Offsets of a partition whose seen records are kept together in state.
OFFSET_BLOCK = 1 << 16


def _start(df: DataFrame, out: str, checkpoint: str, trigger: dict | None, mode: str = "append",
           partition_by: list[str] | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
              .outputMode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _foreach(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None,
             mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _stateful(df: DataFrame, key: str | list[str], processor, schema: str) -> DataFrame:
    use_rocksdb_state(df.sparkSession)
    ship_package(df.sparkSession)
    return df.groupBy(key).applyInPandasWithState(
        processor, schema, processor.state_schema, "append", GroupStateTimeout.NoTimeout)


def _start_carrying(rows: DataFrame, step: Callable[[DataFrame, CarriedTotals, CarriedRows], tuple[DataFrame, DataFrame | None]],
                    out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Apply ``step`` to each micro-batch with what is carried on under ``checkpoint``: totals of keys and waiting rows.

    ``step`` returns the results, which go to ``out`` under their batch id, and the rows that wait on.  A replayed batch
    replaces its own.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        scan, waiting = CarriedTotals(f"{checkpoint}/totals", batch_id), CarriedRows(f"{checkpoint}/waiting", batch_id)
        try:
            results, rest = step(batch, scan, waiting)
            _write_batch(results, batch_id, out)
            if rest is not None:
                waiting.save(rest)
            if scan.after is not None:
                scan.save()
        finally:
            scan.release()
            batch.unpersist()

    return _foreach(rows, write, checkpoint, trigger)


def _start_running(rows: DataFrame, operator: Callable[[DataFrame, CarriedTotals], DataFrame], out: str, checkpoint: str,
                   trigger: dict | None) -> StreamingQuery:
    """Apply a running operator to each micro-batch, going on from the totals of earlier ones."""
    return _start_carrying(rows, lambda batch, scan, _: (operator(batch, scan), None), out, checkpoint, trigger)


def _valid_readings(messages: DataFrame) -> DataFrame:
    return rd.parse_readings(messages.select("msg_id", "value")).select("msg_id", "sensor_id", "reading_time", "num")


# ---------------------------------------------------------------- raw records and readings

def land_raw(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every record with its topic coordinates, unchanged, to a raw landing table."""
    cols = ["msg_id", "topic", "kafka_partition", "kafka_offset", "msg_key", "value"]
    return _start(records.select(*[c for c in cols if c in records.columns]), out, checkpoint, trigger)


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch under its id; a replayed batch replaces its own files."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def ingest_readings(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                    ids: tuple[str, ...] = ("msg_id",)) -> StreamingQuery:
    """Classify each micro-batch; readings go to ``out/clean``, other rows with raw value to ``out/quarantine``.

    ``ids`` names the columns that identify a message in both tables.  Each batch is written
    under its batch id and a replayed batch replaces its own files, so every input row lands exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = rd.classify_readings(batch.select(*ids, "value"))
        classified.persist()
        try:
            _write_batch(classified.filter(F.col("status") == rd.READING).select(*ids, "sensor_id", "reading_time", "num"),
                         batch_id, f"{out}/clean")
            _write_batch(classified.filter(F.col("status") != rd.READING).select(*ids, "status", "value"),
                         batch_id, f"{out}/quarantine")
        finally:
            classified.unpersist()

    return _foreach(messages, write, checkpoint, trigger)


def first_deliveries(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Topic records without redeliveries: one record for each topic, partition and offset, whenever copies arrive.

    A partition's offsets are taken in blocks of ``block``, so a busy partition is spread over many tasks.
    State is a few ranges of offsets for each block (:class:`keyflux.streaming.processors.FirstDeliveries`)
    and never has to be forgotten.
    """
    cols = ["topic", "kafka_partition", "kafka_offset", "msg_key", "value"]
    blocks = records.select(*cols, F.floor(F.col("kafka_offset") / block).alias("_block"))
    return _stateful(blocks, ["topic", "kafka_partition", "_block"], p.FirstDeliveries("kafka_offset", cols),
                     "topic string, kafka_partition int, kafka_offset long, msg_key string, value string")


def ingest_topic_readings(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Typed readings straight from topic records, each record once however often it is delivered.

    Readings go to ``out/clean`` and all other records, with their topic coordinates and raw value, to ``out/quarantine``.
    """
    return ingest_readings(first_deliveries(records), out, checkpoint, trigger, ("topic", "kafka_partition", "kafka_offset"))


def json_report(messages: DataFrame, out: str, checkpoint: str, value: str = "7",
                trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's key_count, entry and match rows once, under ``out/batch_id=N/branch=B``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (rd.json_report_items(batch.select("msg_id", "value"), value).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "branch")
         .parquet(out))

    return _foreach(messages, write, checkpoint, trigger)


def relay_readings(messages: DataFrame, topic: str, checkpoint: str, rejects: str, servers: str | None = None,
                   folder: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish each valid reading's record text to ``topic``; invalid messages go to ``rejects``.

    A replayed batch replaces its messages in a topic folder; Kafka may get them again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = rd.classify_readings(batch.select("msg_id", "value"))
        classified.persist()
        try:
            rendered = rd.render_readings(classified.filter(F.col("status") == rd.READING)).select(
                "msg_id", F.col("text").alias("value"))
            publish(rendered, topic, servers=servers, folder=folder, batch_id=batch_id)
            (classified.filter(F.col("status") != rd.READING).select("msg_id", "status", "value")
             .withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(rejects))
        finally:
            classified.unpersist()

    return _foreach(messages, write, checkpoint, trigger)


def hash_store(messages: DataFrame, path: str, name: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Set field ``id`` of hash ``name`` below ``path`` to ``num`` for the latest valid reading of each sensor in every micro-batch.

    Each micro-batch is a part of the hash and later parts win, so replaying one leaves the hash unchanged.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        latest = latest_by_key(_valid_readings(batch), "sensor_id", "msg_id", ["num"])
        write_hash(latest, path, name, "sensor_id", "num", batch_id)

    return _foreach(messages, write, checkpoint, trigger)


def running_max_latest(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each valid reading's position, id, time and its sensor's greatest num so far."""
    return _start_running(_valid_readings(messages), lambda batch, scan: with_running_max(
        batch, "sensor_id", "num", "msg_id", "max_num", scan=scan).select("sensor_id", "n", "msg_id", "reading_time", "max_num"),
        out, checkpoint, trigger)


def running_max_row(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each valid reading's position and the reading with its sensor's greatest num so far."""
    return _start_running(_valid_readings(messages), lambda batch, scan: running_max_by(
        batch, "sensor_id", "num", "msg_id", ["msg_id", "reading_time", "num"], scan=scan).select(
        "sensor_id", "n", "msg_id", "best_msg_id", F.col("best_reading_time").alias("best_time"), "best_num"),
        out, checkpoint, trigger)


def count_window_min(messages: DataFrame, out: str, checkpoint: str, size: int = 5,
                     trigger: dict | None = None) -> StreamingQuery:
    """The smallest reading of each complete block of ``size`` per sensor, emitted when the block fills.

    Of an open block, its row count and smallest reading wait.
    """
    fields = ["msg_id", "reading_time", "num"]

    def step(batch: DataFrame, scan: CarriedTotals, waiting: CarriedRows) -> tuple[DataFrame, DataFrame]:
        placed = running_count(batch, "sensor_id", "msg_id", "_kf_n", scan=scan)
        parts = waiting.added_to(block_minima(placed, "sensor_id", "num", fields, size))
        blocks = parts.groupBy("sensor_id", "block_no").agg(F.sum("_c").alias("_c"), F.min("_b").alias("_b"))
        return full_blocks(blocks, "sensor_id", fields, size), blocks.filter(F.col("_c") < size)

    return _start_carrying(_valid_readings(messages), step, out, checkpoint, trigger)


def sliding_count_window_min(messages: DataFrame, out: str, checkpoint: str, size: int = 10, slide: int = 2,
                             trigger: dict | None = None) -> StreamingQuery:
    """At every ``slide``-th reading of a sensor, the smallest of its last ``size``.

    A sensor's last readings wait, up to twice ``size``.
    """
    fields = ["msg_id", "reading_time", "num"]

    def step(batch: DataFrame, scan: CarriedTotals, waiting: CarriedRows) -> tuple[DataFrame, DataFrame]:
        placed = running_count(batch, "sensor_id", "msg_id", "_kf_n", scan=scan)
        rows = waiting.added_to(placed.withColumn("_part", F.floor((F.col("_kf_n") - 1) / size)).withColumn("_new", F.lit(True)))
        # The last two blocks of each sensor, named block by block, so that a hot sensor's rows needn't meet.
        last = rows.groupBy("sensor_id").agg(F.max("_part").alias("_last")).select(
            "sensor_id", F.explode(F.array(F.col("_last"), F.col("_last") - 1)).alias("_part"))
        rest = rows.join(last, ["sensor_id", "_part"], "left_semi").withColumn("_new", F.lit(False))
        return sliding_minima(rows, "sensor_id", "num", fields, size, slide, F.col("_new")), rest

    return _start_carrying(_valid_readings(messages), step, out, checkpoint, trigger)


def tumbling_min(messages: DataFrame, clock: DataFrame, out: str, checkpoint: str, size: int = 15,
                 branches: dict[str, int] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """The smallest reading of each sensor in each ``size`` seconds of arrival time, one labelled output for each branch.

    ``branches`` maps labels to the seconds by which their windows are shifted: plain windows and windows
    shifted by 5 seconds unless given.  Messages arrive at their ``broker_ts``, or are stamped as they are read where
    the source has none.  A window is written once time has passed its end.  Time passes with the
    messages and with ``clock``, a stream of ``arrival`` times (:func:`keyflux.sources.generate.clock`), which
    closes the last windows when no more readings come.  Open windows are kept in Spark's checkpointed state.
    """
    arrival = F.col("broker_ts") if "broker_ts" in messages.columns else F.current_timestamp()
    readings = rd.parse_readings(messages.select("msg_id", "value", arrival.alias("arrival"))).select(
        "msg_id", "sensor_id", "reading_time", "num", "arrival")
    rows = readings.unionByName(clock.select("arrival"), allowMissingColumns=True)
    res = tumbling_min_by_branch(rows, "sensor_id", "num", "msg_id", "arrival", ["msg_id", "reading_time", "num"],
                                 branches or {"tumble15": 0, "tumble15_off5": 5}, size)
    return _start(res, out, checkpoint, trigger, partition_by=["branch"])


# ---------------------------------------------------------------- page views

def running_view_count(views: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each view with its user's running view count; one counter per user is kept."""
    v = views.filter(F.col("user_name").isNotNull()).select("user_name", "view_id", "url")
    return _start_running(v, lambda batch, scan: running_count(batch, "user_name", "view_id", "views", scan=scan).select(
        "user_name", "views", "view_id", "url"), out, checkpoint, trigger)


def click_time_average(views: DataFrame, out: str, checkpoint: str, every: int = 5,
                       trigger: dict | None = None) -> StreamingQuery:
    """At every ``every``-th view of a user, the floor of the mean event time of all their views so far."""
    v = views.filter(F.col("user_name").isNotNull()).select("user_name", "view_id", "event_ms")
    return _start_running(v, lambda batch, scan: cumulative_average_every(
        batch, "user_name", "event_ms", "view_id", every, "avg_event_ms", scan=scan).select(
        "user_name", "n", "view_id", "avg_event_ms"), out, checkpoint, trigger)


def chunk_writer(views: DataFrame, out: str, checkpoint: str, threshold: int = 10,
                 trigger: dict | None = None) -> StreamingQuery:
    """Write each user's views in chunks of exactly ``threshold``; the rows of a short tail wait until their chunk is full.

    A chunk is never written twice or in part.  It is full once its user has had as many views as its last place.
    """
    v = views.filter(F.col("user_name").isNotNull()).select("user_name", "view_id", "url", "event_ms")
    full = F.coalesce(F.col("pos_total") >= (F.col("chunk_no") + 1) * threshold, F.lit(False))

    def step(batch: DataFrame, scan: CarriedTotals, waiting: CarriedRows) -> tuple[DataFrame, DataFrame]:
        placed = running_count(batch, "user_name", "view_id", "pos", scan=scan, total=True).select(
            "user_name", "pos", F.floor((F.col("pos") - 1) / threshold).cast("bigint").alias("chunk_no"), "view_id", "url", "event_ms",
            "pos_total")
        totals = scan.after.select("user_name", F.col("pos").alias("pos_total"))
        rows = waiting.added_to(placed, lambda earlier: earlier.drop("pos_total").join(totals, "user_name", "left"))
        rows = scan.keep(rows.withColumn("_full", full).drop("pos_total"))
        return rows.filter("_full").drop("_full"), rows.filter("not _full").drop("_full")

    return _start_carrying(v, step, out, checkpoint, trigger)


def url_view_windows(views: DataFrame, out: str, checkpoint: str, delay: str = "60 seconds",
                     size: str = "10 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Views per url and window of event time, each window appended once the watermark passes its end.

    Rows behind the watermark (greatest event time minus ``delay``) may be dropped.
    """
    v = with_event_time(views.select("url", "event_ms"), "event_ms", delay=delay).filter(F.col("url").isNotNull())
    return _start(tumbling_count(v, "url", "event_time", size, "views"), out, checkpoint, trigger)


def periodic_ticks(views: DataFrame, out: str, checkpoint: str, period_ms: int = 3_600_000, delay_ms: int = 0,
                   trigger: dict | None = None) -> StreamingQuery:
    """Per user, cumulative view counts at ticks anchored at the user's first view, driven by event-time timers.

    A tick is due, also for an idle user, once event time less ``delay_ms`` has reached it.  Late views count at their
    user's next tick.  Of each user the first view's time, the tick last written and the counts up to it and at later
    ticks wait.
    """
    by_tick = Window.partitionBy("user_name").orderBy("tick")

    def step(batch: DataFrame, scan: CarriedTotals, waiting: CarriedRows) -> tuple[DataFrame, DataFrame]:
        rows = waiting.added_to(batch.selectExpr(
            "user_name", "view_id", "event_ms", "event_ms as newest_ms", "1L as views", "bigint(null) as tick",
            "bigint(null) as first_ms", "bigint(null) as written"))
        newest = F.lit(rows.agg(F.max("newest_ms")).first()[0]).cast("bigint")
        users = rows.groupBy("user_name").agg(
            F.coalesce(F.max("first_ms"), F.min_by("event_ms", "view_id")).alias("first_ms"),
            F.coalesce(F.max("written"), F.lit(0)).alias("written"))
        users = users.withColumn("due", F.greatest("written", F.floor((newest - delay_ms - F.col("first_ms")) / period_ms)))
        tick = F.coalesce("tick", F.greatest(F.ceil((F.col("event_ms") - F.col("first_ms")) / period_ms), F.col("written") + 1))
        counts = skew_join(rows.select("user_name", "event_ms", "tick", "views"), users, "user_name").groupBy(
            "user_name", "first_ms", "written", "due", tick.alias("tick")).agg(F.sum("views").alias("views"))

        # A count holds until the next tick at which views were added.
        spans = counts.select(
            "user_name", "first_ms", F.sum("views").over(by_tick).alias("views"), F.greatest("tick", F.col("written") + 1).alias("lo"),
            F.least("due", F.lead("tick").over(by_tick) - 1).alias("hi")).where("lo <= hi")
        ticks = spans.withColumn("tick", F.explode(F.sequence("lo", "hi"))).select(
            "user_name", (F.col("first_ms") + F.col("tick") * period_ms).alias("at_ms"), "views")
        rest = counts.groupBy("user_name", "first_ms", F.col("due").alias("written"), F.greatest("tick", "due").alias("tick")).agg(
            F.sum("views").alias("views")).withColumn("newest_ms", newest)
        return ticks, rest

    return _start_carrying(views.filter(F.col("user_name").isNotNull()).select("user_name", "view_id", "event_ms"), step, out,
                           checkpoint, trigger)


# ---------------------------------------------------------------- text

def running_word_count(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Every token occurrence with its word's count so far; one counter per word is kept."""
    tokens = tokenize(lines.select("line_id", "value"), "value", keep=["line_id"], token="word")
    return _start_running(tokens, lambda batch, scan: running_count(
        batch, "word", ["line_id", "pos"], "count", LINE_BUCKET_WIDTH, scan).select(
        "line_id", "pos", "word", "count"), out, checkpoint, trigger)


def land_lines(spark: SparkSession, folder: str, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the lines of every new text file under ``folder``: ``file_name``, ``line_no`` and ``value``.

    Many tasks share a large file, as in :func:`keyflux.sources.files.read_lines`: a micro-batch holds whole files, so their
    lines are numbered there.  Files are taken up once, also across restarts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _write_batch(numbered_lines(batch, folder), batch_id, out)
        finally:
            batch.unpersist()

    return _foreach(line_splits(spark.readStream, folder), write, checkpoint, trigger)


def word_totals(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running totals per word in Spark's aggregation state; each batch's updated totals go to ``out/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))

    return _foreach(word_count(lines.select("value")), write, checkpoint, trigger, mode="update")


def read_word_totals(spark, out: str) -> DataFrame:
    """Current total of every word: its latest update."""
    return (spark.read.parquet(out).groupBy("word")
            .agg(F.max_by("count", "batch_id").alias("count")))


# ---------------------------------------------------------------- joins and rules

def two_stream_join(left: DataFrame, right: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Inner join of two keyed streams over full history; each pair is appended once, when its later row arrives."""
    res = history_join(left, right, "join_key", ["row_id", "event_ms"]).select(
        "join_key", "left_row_id", "left_event_ms", "right_row_id", "right_event_ms")
    return _start(res, out, checkpoint, trigger)


def two_stream_join_within(left: DataFrame, right: DataFrame, out: str, checkpoint: str, bound: str = "1 day",
                           delay: str = "10 minutes", parts: int = 4, trigger: dict | None = None) -> StreamingQuery:
    """Pairs of two keyed streams whose event times differ by at most ``bound``, each appended once.

    Rows may be up to ``delay`` behind the greatest event time of their stream; later ones may find no partners.  Once both
    streams have moved on by more than ``bound`` and ``delay``, a row is forgotten, so state holds a
    stretch of time and not the history.  A key's left rows are dealt over ``parts`` tasks, which keeps a hot key
    from filling one, and each right row is copied to all of them: pass the smaller stream on the right.
    """
    def side(rows: DataFrame, name: str, part) -> DataFrame:
        timed = with_event_time(rows.filter(F.col("join_key").isNotNull()), "event_ms", f"{name}_time", delay)
        return timed.select("join_key", part.alias("_part"), f"{name}_time", F.col("row_id").alias(f"{name}_row_id"),
                            F.col("event_ms").alias(f"{name}_event_ms"))

    l = side(left, "left", F.pmod(F.col("row_id"), F.lit(parts)).cast("int")).alias("l")
    r = side(right, "right", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).alias("r")
    near = F.expr(f"l.join_key = r.join_key AND l._part = r._part AND left_time >= right_time - INTERVAL {bound} "
                  f"AND left_time <= right_time + INTERVAL {bound}")
    res = l.join(r, near).select("l.join_key", "left_row_id", "left_event_ms", "right_row_id", "right_event_ms")
    return _start(res, out, checkpoint, trigger)


def action_alerts(actions: DataFrame, rules_path: str, out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Alert on each user's consecutive action pair equal to the rule in force; rules are re-read every batch.

    Each user's last action waits for the next one, so pairs span micro-batches and restarts.
    """
    cols = ["user_id", "action_id", "action", "action_ts"]

    def step(batch: DataFrame, scan: CarriedTotals, waiting: CarriedRows) -> tuple[DataFrame, DataFrame]:
        rows = waiting.added_to(batch.withColumn("new", F.lit(True)))
        paired = with_previous(rows, ["user_id"], ["action_id"], ["action_id", "action"], "prev", PIECE_WIDTH)
        pairs = paired.filter("new and prev is not null").select(
            "user_id", "action_id", "action_ts", F.col("prev.action_id").alias("prev_action_id"),
            F.col("prev.action").alias("_a1"), F.col("action").alias("_a2"))
        last = latest_by_key(rows, "user_id", "action_id", ["action", "action_ts"]).withColumn("new", F.lit(False))
        return match_pairs(pairs, batch.sparkSession.read.parquet(rules_path)), last

    return _start_carrying(actions.select(*cols).filter(F.col("user_id").isNotNull()), step, out, checkpoint, trigger)


def abandoned_carts(actions: DataFrame, out: str, checkpoint: str, within_s: int = 86_400, delay_s: int = 600,
                    trigger: dict | None = None) -> StreamingQuery:
    """Alert once on every cart that its user neither adds to nor pays for within ``within_s``: ``user_id, action_id, cart_ts``.

    An alert is due when event time, less ``delay_s`` for rows that come out of order, has passed its deadline.  Carts wait until
    they are settled or due, and so do all actions of the last ``delay_s``, since an earlier cart may still arrive.
    """
    def step(batch: DataFrame, scan: CarriedTotals, waiting: CarriedRows) -> tuple[DataFrame, DataFrame]:
        rows = waiting.added_to(batch)
        newest = rows.agg(F.max("at_us")).first()[0]
        passed = F.lit(newest).cast("bigint") - delay_s * 1_000_000
        left = without_follow_up(rows.filter(F.col("action").isin("cart", "pay", "buy")), within_s * 1_000_000).filter("action = 'cart'")
        is_due = F.col("at_us") + within_s * 1_000_000 < passed
        recent = rows.filter(F.col("at_us") >= passed)
        alerts = left.filter(is_due).select("user_id", "action_id", F.timestamp_micros("at_us").alias("cart_ts"))
        return alerts, recent.unionByName(left.filter(~is_due & (F.col("at_us") < passed)))

    return _start_carrying(actions.select("user_id", "action_id", "action", F.unix_micros("action_ts").alias("at_us")),
                           step, out, checkpoint, trigger)


def click_stream(clicks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a generated click stream to a table."""
    return _start(clicks, out, checkpoint, trigger)
