"""Record decoding, per-task resources, labelled outputs, hashes and topic folders."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from keyflux.sinks.files import read_labelled, write_labelled
from keyflux.sinks.topic import publish
from keyflux.sources.files import read_lines
from keyflux.sources.kafka import kafka_records
from keyflux.streaming import jobs


def test_kafka_records_keep_coordinates(spark):
    raw = spark.createDataFrame(
        [(None, bytearray(b'{"num":1}'), "device-readings", 2, 17, dt.datetime(2024, 3, 4, 1, 2, 3))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    r = kafka_records(raw).first()
    assert (r.topic, r.kafka_partition, r.kafka_offset, r.msg_key, r.value) == ("device-readings", 2, 17, None,
                                                                               '{"num":1}')


def test_labelled_outputs_and_topic_folder(spark):
    out = tempfile.mkdtemp(prefix="keyflux-labels-")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "id long, label string")
    write_labelled(df, "label", f"{out}/labels")
    assert {"label=a", "label=b"} <= set(os.listdir(f"{out}/labels"))
    assert sorted(tuple(r) for r in read_labelled(spark, f"{out}/labels", df.schema).collect()) == [(1, "a"), (2, "b"), (3, "a")]
    publish(df.select("id", F.col("label").alias("value")), "t", folder=f"{out}/topics")
    assert spark.read.parquet(f"{out}/topics/t").count() == 3


def test_read_lines_positions_and_terminators(spark):
    root = tempfile.mkdtemp(prefix="keyflux-lines-")
    os.makedirs(os.path.join(root, "d"))
    with open(os.path.join(root, "d", "a.txt"), "w", newline="") as fh:
        fh.write("one\r\ntwo\rthree\n\n  \nlast")
    with open(os.path.join(root, "b.txt"), "w", newline="") as fh:
        fh.write("x\n")
    with open(os.path.join(root, "empty.txt"), "w", newline="") as fh:
        fh.write("")
    got = sorted((r.file_name, r.line_no, r.value) for r in read_lines(spark, root).collect())
    assert got == [("b.txt", 1, "x"), ("d/a.txt", 1, "one"), ("d/a.txt", 2, "two"), ("d/a.txt", 3, "three"),
                   ("d/a.txt", 4, ""), ("d/a.txt", 5, "  "), ("d/a.txt", 6, "last")]


def test_read_lines_numbers_lines_across_splits(spark):
    root = tempfile.mkdtemp(prefix="keyflux-split-lines-")
    lines = [("w" * (i % 37)) + f" line {i}" for i in range(3000)]
    terminators = ["\n", "\r\n", "\r"]
    with open(os.path.join(root, "big.txt"), "w", newline="") as fh:
        fh.write("".join(l + terminators[i % 3] for i, l in enumerate(lines)))
    with open(os.path.join(root, "small.txt"), "w", newline="") as fh:
        fh.write("a\n\nb")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_lines(spark, root)
        assert df.rdd.getNumPartitions() > 5
        got = sorted((r.file_name, r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted([("big.txt", i + 1, l) for i, l in enumerate(lines)] +
                  [("small.txt", 1, "a"), ("small.txt", 2, ""), ("small.txt", 3, "b")])
    assert got == want


def test_large_files_on_a_stream_are_numbered_once(spark, tmp_path):
    lines = [("w" * (i % 37)) + f" line {i}" for i in range(3000)]
    os.makedirs(tmp_path / "in")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        for name, text in (("big.txt", "\n".join(lines)), ("a.txt", "one\r\ntwo\n\n"), (None, None)):
            if name:
                (tmp_path / "in" / name).write_text(text, newline="")
            jobs.land_lines(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/check", {"availableNow": True}).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = sorted((r.file_name, r.line_no, r.value) for r in spark.read.parquet(f"{tmp_path}/out").collect())
    assert got == [("a.txt", 1, "one"), ("a.txt", 2, "two"), ("a.txt", 3, ""), *(("big.txt", i + 1, l) for i, l in enumerate(lines))]
