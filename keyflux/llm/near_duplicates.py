"""Near-duplicate documents: a Hamming join over MinHash signatures, confirmed on whole shingle sets.

A document is the set of its distinct runs of five words.  Its signature holds
32 MinHash values, which differ between two documents in about as large a
share of places as their sets differ.  The signature is cut into eight chunks
of four values.  If two signatures differ in at most 15 places, some chunk
differs in at most one (pigeonhole), so each chunk is indexed four times, each
time leaving one value out.  All pairs within that distance thus share a
bucket; a pair of sets with a similarity of 0.75 misses every chunk about twice
in 100,000 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.hashing import mix, multipliers, shingle_sets, slot_minima, small_batches
from keyflux.llm.links import (
    PARITY_SCHEMA,
    bucket_pairs,
    connected_components,
    join_crowds,
    list_column,
    parity_column,
    shared_entries,
    similar_pairs,
)
from keyflux.session import materialize

CHUNKS, CHUNK_SLOTS = 8, 4
MOST_APART = 2 * CHUNKS - 1
SHINGLE_WORDS = 5


def chunk_buckets(signature: np.ndarray) -> np.ndarray:
    """For each signature (a row), its chunks' hashes with each one of the values left out."""
    values = signature.astype(np.uint64).reshape(len(signature), CHUNKS, CHUNK_SLOTS)
    weighted = mix(values + np.uint64(1)) * multipliers(CHUNKS * CHUNK_SLOTS, 29).reshape(CHUNKS, CHUNK_SLOTS)
    total = weighted.sum(axis=2, dtype=np.uint64)[:, :, None]
    left_out = multipliers(CHUNKS * CHUNK_SLOTS, 31).reshape(1, CHUNKS, CHUNK_SLOTS)
    return mix(total - weighted + left_out).reshape(len(signature), -1).view(np.int64)


def slot_codes(signature: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers for each signature, holding the lowest four bits of its 32 values."""
    low = (signature.astype(np.uint64) & np.uint64(15)).reshape(len(signature), 2, 16)
    return (low << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = list(shingle_sets(batch.column("text"), SHINGLE_WORDS))
        sizes = np.array([len(s) for s in sets], np.int64)
        buckets, codes = np.zeros((0, CHUNKS * CHUNK_SLOTS), np.int64), np.zeros((len(sets), 2), np.int64)
        if sizes.sum():
            filled = sizes > 0
            starts = (np.cumsum(sizes) - sizes)[filled]
            signature = slot_minima(np.concatenate(sets), starts, CHUNKS * CHUNK_SLOTS)
            buckets, codes[filled] = chunk_buckets(signature), slot_codes(signature)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_shingles": sizes,
            "sum_hash": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "xor_hash": np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], np.uint64).view(np.int64),
            "code_a": codes[:, 0],
            "code_b": codes[:, 1],
            "buckets": list_column(buckets.ravel(), np.where(sizes > 0, CHUNKS * CHUNK_SLOTS, 0)),
        })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = list(shingle_sets(batch.column("text"), SHINGLE_WORDS))
        values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        sizes = np.array([len(s) for s in sets], np.int64)
        yield pa.RecordBatch.from_pydict({
            "item": batch.column("doc_id"), "n": sizes, "parity": parity_column(values, sizes),
            "shingles": list_column(values.view(np.int64), sizes),
        })


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose texts are near-equal: ``doc_id, n_shingles, component_id, kept`` for every row.

    Words are runs of characters other than white space, with A-Z as a-z; a text
    of fewer than five words counts as one shingle.  Two documents are linked if
    their sets overlap in at least ``percent`` of their union.  ``component_id``
    is the smallest id that links reach, and ``kept`` marks the document of that
    id.  A document without words, or with a null text, has no shingles and is
    its own component.  Rows with a null id have a null component and are kept.
    Rows that share an id are one node: what any of them links to is reached by
    all.  Other columns are ignored.
    """
    signed = materialize(docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id bigint, n_shingles bigint, sum_hash bigint, xor_hash bigint, code_a bigint, code_b bigint, "
               "buckets array<bigint>"), "near-duplicates")
    content = ["n_shingles", "sum_hash", "xor_hash"]
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    # Joins with whole texts or sets are merge joins at every size, so that a small run shows what a large one costs.
    # Equal sets form one class, named by its smallest id; only classes are compared.
    classes = materialize(filled.groupBy(content).agg(F.min("doc_id").alias("class_id")), "near-duplicates")
    entries = signed.join(classes, content).where("doc_id = class_id").select(
        F.col("doc_id").alias("item"), F.col("n_shingles").alias("size"), F.explode("buckets").alias("bucket"))
    shared = shared_entries(entries)
    # One hub for each size will do, since join_crowds finds what it misses.
    pairs = materialize(bucket_pairs(shared, hubs_per_step=1), "near-duplicates")

    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = materialize(docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi").mapInArrow(
        _sets, f"{PARITY_SCHEMA}, shingles array<bigint>"), "near-duplicates")
    parities, sets = sets.select("item", "n", "parity"), sets.select("item", "shingles")
    links = similar_pairs(pairs, sets, percent)
    # Rows of one id with different texts belong to several classes, which their id ties together.
    ties = filled.join(classes, content).where("doc_id <> class_id").groupBy("doc_id").agg(
        F.min("class_id").alias("a"), F.max("class_id").alias("b")).where("a <> b").select("a", "b")
    groups = materialize(connected_components(links.union(ties)), "near-duplicates")

    # Members of crowds that their hubs did not link are held against the crowd; all of these have their sets ready.
    codes = filled.select(F.col("doc_id").alias("item"), "code_a", "code_b").distinct()
    groups = join_crowds(shared, groups, codes, parities, lambda ends: sets, percent, MOST_APART)

    placed = classes.join(groups, F.col("class_id") == F.col("item"), "left").select(
        *content, F.coalesce("component", "class_id").alias("reached"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("reached", "doc_id"))
    return signed.select("doc_id", *content).join(placed, content, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` without those that are near-equal to a document of a smaller id.

    One document of each group of :func:`near_duplicate_groups` stays, with all
    its columns; rows with a null id stay.
    """
    gone = near_duplicate_groups(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(gone.hint("merge"), "doc_id", "left_anti")
