"""Token counts of documents in flat token files.

A flat file holds the token ids of many documents one after another, with a
separator id after each and no index.  It is read in blocks.  A vectorised
search finds the separators of each block; a prefix scan over the blocks of a file
then tells every block how many documents and tokens came before it, and where the
last separator was, which completes documents that run across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.operators.sequence import Measure, running
from keyflux.session import materialize

BLOCK_TOKENS = 1 << 18


def read_token_blocks(spark: SparkSession, path: str, id_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The files under ``path`` as blocks ``file, block, ids``.

    Spark hands over a file as a whole, so a file may hold 2 GB at most.
    """
    size = id_bytes * block_tokens
    return spark.read.format("binaryFile").load(path).select(
        F.col("path").alias("file"), "content",
        F.explode(F.expr(f"sequence(0L, greatest(length - 1, 0) div {size})")).alias("block")).select(
        "file", "block", F.expr(f"substring(content, cast(block * {size} + 1 as int), {size})").alias("ids"))


def _mark_ends(separator: int, id_bytes: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [np.frombuffer(b.as_py() or b"", f"<u{id_bytes}") for b in batch.column("ids")]
            yield pa.RecordBatch.from_pydict({
                "file": batch.column("file"), "block": batch.column("block"),
                "tokens": pa.array([len(b) for b in blocks], pa.int64()),
                "ends": pa.array([np.flatnonzero(b == separator) for b in blocks], pa.list_(pa.int64())),
            })
    return mark


def document_token_counts(blocks: DataFrame, separator: int, id_bytes: int = 2) -> DataFrame:
    """Token counts of all documents in flat files given as rows ``file, block, ids``.

    ``ids`` holds little-endian unsigned ids of ``id_bytes`` bytes and ``block``
    numbers a file's blocks in order; blocks may differ in length.  Returns a row for
    each document: ``file``, ``document`` (its number in the file, from 0), ``block`` and
    ``end_in_block`` (where its separator lies, counted from 0 among the block's
    separators), ``start`` (tokens and separators before it) and ``tokens`` (without the
    separator).  Tokens after a file's last separator form a last document whose
    ``block`` and ``end_in_block`` are null.  Two separators in a row enclose an
    empty document.  Null ids are an empty block; rows with a null file or block are
    ignored; each block must appear once.  Other columns are ignored.
    """
    marks = materialize(blocks.select("file", "block", "ids").where("file is not null and block is not null").mapInArrow(
        _mark_ends(separator, id_bytes), "file string, block bigint, tokens bigint, ends array<bigint>"), "token-counts")
    counted = marks.select("file", "block", "tokens", F.size("ends").cast("bigint").alias("n_ends"),
                           F.try_element_at("ends", F.lit(-1)).alias("last_end"))
    placed = running(counted, ["file"], ["block"], [Measure("before", "sum", F.col("tokens")), Measure(
        "documents", "sum", F.col("n_ends"))], exclusive=True).withColumn("open_after", F.col("before") + F.col("last_end") + 1)
    placed = materialize(running(placed, ["file"], ["block"], [Measure("open_from", "max", F.col("open_after"))],
                                 exclusive=True), "token-counts")

    ended = marks.select("file", "block", "ends").join(
        placed.select("file", "block", "before", "documents", "open_from"), ["file", "block"]).select(
        "*", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") > 0, F.col("before") + F.try_element_at("ends", F.col("k")) + 1).otherwise(
        F.coalesce("open_from", F.lit(0)))
    ended = ended.select("file", (F.col("documents") + F.col("k")).alias("document"), "block",
                         F.col("k").alias("end_in_block"), start.alias("start"),
                         (F.col("before") + F.col("end") - start).alias("tokens"))
    files = placed.groupBy("file").agg(F.sum("tokens").alias("all"), F.sum("n_ends").alias("document"),
                                       F.coalesce(F.max("open_after"), F.lit(0)).alias("start"))
    unended = files.where("all > start").select(
        "file", "document", F.lit(None).cast("bigint").alias("block"), F.lit(None).cast("int").alias("end_in_block"),
        "start", (F.col("all") - F.col("start")).alias("tokens"))
    return ended.unionByName(unended)
