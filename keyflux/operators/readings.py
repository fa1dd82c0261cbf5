"""Validation and typing of raw device-reading messages.

A message value is a loosely written JSON object such as
``{"num":61,"id":"7","time":"2024-03-04 12:24:35.0608"}``.  A valid
reading has ``id`` and ``num`` holding 32-bit integers (a JSON number or a
string of optional sign and digits) and ``time`` holding device clock text
(see :mod:`keyflux.functions.times`).  Every operator here is a projection
or filter: nothing shuffles, and the JSON text is parsed once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.functions.jsonish import (int32_from_text, json_field, json_key_count, json_last_entries,
                                       json_object)
from keyflux.functions.times import device_time_to_timestamp, render_device_time

READING = "reading"
NOT_JSON = "not_json"
BAD_FIELD = "bad_field"


def fence(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pass ``cols`` through a one-row generator so that later operators read them as plain columns.

    The optimizer substitutes a projected expression into every later
    reference and into filters pushed below it; for costly expressions
    (JSON parsing, time arithmetic) that repeats the work per reference.
    A generator's output is never substituted, so each row computes the
    fenced columns once, in a projection with common-subexpression
    elimination.
    """
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))


def with_json(df: DataFrame, col: str = "value", out: str = "_obj", numbers_as_written: bool = False) -> DataFrame:
    """Add the parsed object of ``col`` as a map column (null when the text is not one JSON object).

    Each row is parsed once, however many fields, checks and filters read
    the map afterwards (see :func:`fence`).
    """
    return fence(df.withColumn(out, json_object(F.col(col), numbers_as_written)), [out])


def validate_json(df: DataFrame, col: str = "value") -> DataFrame:
    """Add ``valid``: true when ``col`` holds exactly one JSON object (loose syntax allowed)."""
    return with_json(df, col).withColumn("valid", F.col("_obj").isNotNull()).drop("_obj")


def classify_readings(df: DataFrame, col: str = "value") -> DataFrame:
    """Add ``status``, ``sensor_id``, ``reading_time`` and ``num`` to every row; never fails on a bad row.

    ``status`` is ``not_json`` when the text is not one JSON object,
    ``bad_field`` when id, num or time is missing, null or malformed, and
    ``reading`` otherwise.  The typed columns are null unless ``reading``.
    """
    parsed = with_json(df, col)
    obj = F.col("_obj")
    texts = fence(parsed.select(*df.columns, obj.isNotNull().alias("_json"), json_field(obj, "id").alias("_sid"),
                                json_field(obj, "num").alias("_num"), json_field(obj, "time").alias("_rt")),
                  ["_json", "_sid", "_num", "_rt"])
    typed = fence(texts.select(*df.columns, "_json", int32_from_text(F.col("_sid")).alias("_sid"),
                               int32_from_text(F.col("_num")).alias("_num"),
                               device_time_to_timestamp(F.col("_rt")).alias("_rt")),
                  ["_sid", "_num", "_rt"])
    ok = F.col("_sid").isNotNull() & F.col("_num").isNotNull() & F.col("_rt").isNotNull()
    status = (F.when(~F.col("_json"), F.lit(NOT_JSON))
              .when(ok, F.lit(READING)).otherwise(F.lit(BAD_FIELD)))
    return (typed.withColumn("status", status)
            .withColumn("sensor_id", F.when(ok, F.col("_sid")))
            .withColumn("reading_time", F.when(ok, F.col("_rt")))
            .withColumn("num", F.when(ok, F.col("_num")))
            .drop("_json", "_sid", "_num", "_rt"))


def parse_readings(df: DataFrame, col: str = "value", on_error: str = "drop") -> DataFrame:
    """Typed readings (``sensor_id``, ``reading_time``, ``num``) from raw messages.

    ``on_error`` decides what happens to rows that do not parse: ``drop``
    removes them, ``keep`` keeps them with null typed fields and ``fail``
    stops the job at the first one.
    """
    classified = classify_readings(df, col)
    if on_error == "keep":
        return classified
    if on_error == "fail":
        # The check sits in every typed column, so it runs whichever of them a job reads.
        stop = F.raise_error(F.concat(F.lit("unparseable reading: "), F.coalesce(F.col(col), F.lit("null"))))
        good = F.col("status") == READING
        return classified.select(*[F.when(good, F.col(c)).otherwise(stop).alias(c) if c in (
            "status", "sensor_id", "reading_time", "num") else F.col(c) for c in classified.columns])
    if on_error != "drop":
        raise ValueError(f"on_error must be drop, keep or fail, not {on_error!r}")
    return classified.filter(F.col("status") == READING)


def valid_readings(messages: DataFrame) -> DataFrame:
    """The valid readings of ``reading_messages``: msg_id, broker_ts, sensor_id, reading_time, num."""
    return (parse_readings(messages.select("msg_id", "broker_ts", "value"))
            .select("msg_id", "broker_ts", "sensor_id", "reading_time", "num"))


def filter_json_equals(df: DataFrame, field: str, value: str, col: str = "value") -> DataFrame:
    """Rows whose JSON ``field``, as text, equals ``value`` exactly; invalid lines and missing fields drop."""
    whole = value.removeprefix("-").isdecimal()
    parsed = with_json(df, col, numbers_as_written=not whole)
    return parsed.filter(json_field(F.col("_obj"), field) == F.lit(value)).drop("_obj")


def json_key_counts(df: DataFrame, col: str = "value") -> DataFrame:
    """Add ``key_count``: distinct top-level keys of ``col``, 0 for text that is not a JSON object."""
    return with_json(df, col).withColumn("key_count", json_key_count(F.col("_obj"))).drop("_obj")


def json_entries(df: DataFrame, col: str = "value", sep: str = "_") -> DataFrame:
    """One row per distinct top-level key: ``entry_key`` and ``entry`` = key + sep + value text."""
    parsed = with_json(df, col, numbers_as_written=True)
    exploded = parsed.select(*df.columns, F.explode(json_last_entries(F.col("_obj"))).alias("_e"))
    return (exploded.withColumn("entry_key", F.col("_e.key"))
            .withColumn("entry", F.concat(F.col("_e.key"), F.lit(sep), F.col("_e.value")))
            .drop("_e"))


def render_readings(df: DataFrame, template: str = "Topic001") -> DataFrame:
    """Add ``text``: ``Topic001{id=.., time=.., num=..}``, the record text downstream consumers read."""
    text = F.concat(F.lit(template + "{id="), F.col("sensor_id").cast("string"),
                    F.lit(", time="), render_device_time(F.col("reading_time")),
                    F.lit(", num="), F.col("num").cast("string"), F.lit("}"))
    return df.withColumn("text", text)


def json_report_items(df: DataFrame, value: str) -> DataFrame:
    """The three report branches of every message from one parse: ``branch``, ``msg_id``, ``item``.

    'key_count' rows hold each message's distinct key count as text (0 for
    text that is not a JSON object), 'entry' rows hold ``key_value`` for
    each top-level entry, and 'match' rows hold the raw text of messages
    whose ``id`` field equals ``value``.
    """
    parsed = with_json(df.select("msg_id", "value"), "value", "_o", numbers_as_written=True)
    o = F.col("_o")
    key_count = F.array(F.struct(F.lit("key_count").alias("branch"), json_key_count(o).cast("string").alias("item")))
    entries = F.coalesce(F.transform(json_last_entries(o), lambda e: F.struct(
        F.lit("entry").alias("branch"), F.concat(e["key"], F.lit("_"), e["value"]).alias("item"))),
        F.array().cast("array<struct<branch:string,item:string>>"))
    match = F.when(json_field(o, "id") == F.lit(value),
                   F.array(F.struct(F.lit("match").alias("branch"), F.col("value").alias("item")))).otherwise(
        F.array().cast("array<struct<branch:string,item:string>>"))
    items = parsed.select("msg_id", F.explode(F.concat(key_count, entries, match)).alias("_b"))
    return items.select(F.col("_b.branch").alias("branch"), "msg_id", F.col("_b.item").alias("item"))
