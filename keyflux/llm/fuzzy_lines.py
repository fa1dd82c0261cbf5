"""Remove lines that nearly repeat an earlier line of the corpus.

A line is the set of its runs of twelve characters.  MinHash signatures are cut
into ten bands of three values; lines that agree in a band are compared on
their whole sets.  Lines with a similarity of 0.75 share a band 99.6% of the time,
those with 0.85 all but once in 100,000 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.hashing import mix, multipliers, slot_minima, small_batches
from keyflux.llm.links import (
    PARITY_SCHEMA,
    SMALL_BUCKET,
    bucket_pairs,
    connected_components,
    join_crowds,
    list_column,
    parity_rows,
    shared_entries,
)
from keyflux.llm.near_duplicates import slot_codes
from keyflux.session import materialize

BANDS, BAND_SLOTS = 10, 3
# Lines with a similarity of 0.75 differ in more of their 30 values about once in 100,000 times.
MOST_APART = 17
RUN_CHARS = 12
LEAST_CHARS = 20
_GROUP_CHARS = 1 << 17
_CHAR_VALUES = mix(np.arange(1, (1 << 16) + 1, dtype=np.uint64))


def plain_line(line: str) -> str:
    """``line`` in lower case with single spaces."""
    return " ".join(line.lower().split())


def line_hash(plain: str) -> int:
    return xxhash.xxh3_64_intdigest(plain) - (1 << 63)


def run_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of twelve characters in ``lines`` (each at least that long), and where each line's begin."""
    k = [np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64)) for n in (1, 2, 4, 8)]
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    one = _CHAR_VALUES[chars & 0xFFFF] + (chars >> 16)
    two = one[:-1] * k[0] + one[1:]
    four = two[:-2] * k[1] + two[2:]
    runs = (four[:-8] * k[2] + four[4:-4]) * k[2] + four[8:]
    sizes = np.array([len(s) for s in lines])
    starts = np.cumsum(sizes) - sizes
    # Runs that reach into the next line are left out.
    inside = np.ones(len(runs), bool)
    for back in range(1, RUN_CHARS):
        inside[starts[1:] - back] = False
    own = sizes - RUN_CHARS + 1
    return runs[inside], np.cumsum(own) - own


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line; its bands and codes stand only beside its first copy in a group of documents."""
    def rows(places: list[tuple], fresh: dict[str, int]) -> pa.RecordBatch:
        bands, codes = np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
        if fresh:
            minima = slot_minima(*run_hashes(list(fresh)), BANDS * BAND_SLOTS).astype(np.uint64)
            codes = slot_codes(np.pad(minima, ((0, 0), (0, 32 - BANDS * BAND_SLOTS))))
            weighted = mix(minima + np.uint64(1)) * multipliers(BANDS * BAND_SLOTS, 37)
            bands = mix(weighted.reshape(-1, BANDS, BAND_SLOTS).sum(axis=2, dtype=np.uint64)
                        + multipliers(BANDS, 41)).ravel().view(np.int64)
        doc_id, row_key, line_no, line, is_first = zip(*places) if places else ((),) * 5
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(doc_id, pa.int64()), "row_key": pa.array(row_key, pa.int64()),
            "line_no": pa.array(line_no, pa.int32()), "line": pa.array(line, pa.int64()),
            "bands": list_column(bands, np.where(np.array(is_first, bool), BANDS, 0)),
            "codes": list_column(codes.ravel(), np.where(np.array(is_first, bool), 2, 0)),
        })

    for batch in small_batches(batches):
        places, fresh, size = [], {}, 0
        for doc_id, row_key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row_key", "text"))):
            for line_no, line in enumerate(text.split("\n")):
                if len(plain := plain_line(line)) < LEAST_CHARS:
                    continue
                is_first = plain not in fresh
                places.append((doc_id, row_key, line_no, fresh.setdefault(plain, line_hash(plain)), is_first))
                size += len(plain) * is_first
                if size >= _GROUP_CHARS:
                    yield rows(places, fresh)
                    places, fresh, size = [], {}, 0
        yield rows(places, fresh)


def _run_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct runs of each line."""
    for batch in small_batches(batches):
        lines = [plain_line(line) for line in batch.column("text").to_pylist()]
        runs, starts = run_hashes(lines) if lines else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        sets = [np.unique(s) for s in np.split(runs, starts[1:])] if lines else []
        yield pa.RecordBatch.from_pydict({
            "item": batch.column("item"),
            "shingles": list_column(np.concatenate(sets or [runs]).view(np.int64), np.array([len(s) for s in sets], np.int64)),
        })


def _run_parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parities of each line's runs."""
    return parity_rows(_run_sets(batches))


def _resemble(percent: int):
    """A function that tells whether lines side by side overlap in at least ``percent`` of their runs."""
    def group(pairs: list[tuple[str, str]]) -> Iterator[bool]:
        lines = list({line for pair in pairs for line in pair})
        runs, starts = run_hashes([plain_line(line) for line in lines])
        sets = {line: np.unique(s) for line, s in zip(lines, np.split(runs, starts[1:]))}
        for a, b in pairs:
            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            yield 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both)

    def resemble(left: pd.Series, right: pd.Series) -> pd.Series:
        # Hashes take many times the text's size, so only a few lines are hashed together.
        out, pairs, size = [], [], 0
        for a, b in zip(left, right):
            pairs.append((a, b))
            size += len(a) + len(b)
            if size >= _GROUP_CHARS:
                out.extend(group(pairs))
                pairs, size = [], 0
        if pairs:
            out.extend(group(pairs))
        return pd.Series(out, dtype=bool)

    return F.pandas_udf(resemble, "boolean")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def repeated_lines(docs: DataFrame, percent: int = 75) -> DataFrame:
    """All lines that occur more than once or nearly repeat one another, grouped.

    Returns ``doc_id``, ``line_no`` (from 0), ``kept``, the ``kept_doc_id`` and ``kept_line_no`` of the
    line that its group keeps, and ``row_key``, a hash of the row's id and text.  Groups are the
    connected components of lines whose sets overlap in at least ``percent`` of their
    union; each keeps its first line by ``doc_id`` (null first) and ``line_no``.

    Case and white space do not count.  Lines of fewer than 20 characters say too
    little and belong to no group; so do null and empty texts.  Rows equal in id and
    text count as one.
    """
    keyed = _keyed(docs.select("doc_id", "text").where("text is not null"))
    lines = materialize(keyed.select("doc_id", "row_key", "text").mapInArrow(
        _line_rows, "doc_id bigint, row_key bigint, line_no int, line bigint, bands array<bigint>, "
                    "codes array<bigint>"), "fuzzy-lines")
    # Dealt out once, the entries serve both the search for shared buckets and the join with them.
    entries = lines.select(F.col("line").alias("item"), F.lit(1).alias("size"), F.explode("bands").alias("bucket")).repartition(
        "bucket")
    shared = shared_entries(entries)
    # One hub will do, since join_crowds finds what it misses.
    pairs = materialize(bucket_pairs(shared, hubs_per_step=1), "fuzzy-lines")

    # Joins with texts are merge joins at every size, so that a small run shows what a large one costs.
    compared = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()
    wanted = lines.select("line", "row_key", "line_no").join(compared.hint("merge"), "line").groupBy("line").agg(
        F.min(F.struct("row_key", "line_no")).alias("at")).groupBy("at.row_key").agg(
        F.collect_list(F.struct("line", "at.line_no")).alias("wanted"))
    # A one-element array binds the lines to a name, so that the text is split once.
    found = F.transform(F.array(F.split("text", "\n")), lambda own: F.transform("wanted", lambda w: F.struct(
        w["line"].alias("item"), F.get(own, w["line_no"]).alias("text"))))
    texts = materialize(keyed.join(wanted.hint("merge"), "row_key").select(F.inline(F.get(found, F.lit(0)))).dropDuplicates(
        ["item"]), "fuzzy-lines")
    links = pairs.join(texts.select(F.col("item").alias("a"), F.col("text").alias("in_a")), "a").join(
        texts.select(F.col("item").alias("b"), F.col("text").alias("in_b")), "b").where(
        _resemble(percent)("in_a", "in_b")).select("a", "b")

    # Lines of a crowd that its hub did not link are held against the crowd; all of these have their texts ready.
    crowd = materialize(shared.where(F.col("members") > SMALL_BUCKET).select("item").distinct(), "fuzzy-lines")
    codes = lines.where("size(codes) > 0").select(
        F.col("line").alias("item"), F.col("codes")[0].alias("code_a"), F.col("codes")[1].alias("code_b")).join(
        crowd, "item", "left_semi").distinct()
    parities = texts.join(crowd, "item", "left_semi").mapInArrow(_run_parities, PARITY_SCHEMA)
    # Texts are chosen before they become sets, which take eight times the space.
    groups = join_crowds(
        shared, materialize(connected_components(links), "fuzzy-lines"), materialize(codes, "fuzzy-lines"),
        materialize(parities, "fuzzy-lines"), lambda ends: texts.join(ends, "item", "left_semi").mapInArrow(
            _run_sets, "item bigint, shingles array<bigint>"), percent, MOST_APART)

    placed = lines.select("doc_id", "row_key", "line_no", "line").join(
        groups.withColumnRenamed("item", "line"), "line", "left").select(
        "doc_id", "row_key", "line_no", F.coalesce("component", "line").alias("group"))
    place = F.struct("doc_id", "row_key", "line_no")
    kept = placed.groupBy("group").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        "not first <=> last").select("group", "first")
    return placed.join(kept, "group").select(
        "doc_id", "line_no", F.col("first").eqNullSafe(place).alias("kept"), F.col("first.doc_id").alias("kept_doc_id"),
        F.col("first.line_no").alias("kept_line_no"), "row_key")


def _without_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    return pd.Series([text if n is None else "\n".join(
        s for i, s in enumerate(text.split("\n")) if i not in n) for text, n in zip(
        texts, (None if g is None else set(g) for g in gone))])


def drop_repeated_lines(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` with each group of :func:`repeated_lines` cut down to its kept line.

    Other columns and lines stay as they are.
    """
    gone = repeated_lines(docs, percent).where("not kept").groupBy(F.col("row_key").alias("_gone_key")).agg(
        F.collect_set("line_no").alias("_gone"))
    cut = F.pandas_udf(_without_lines, "string")("text", "_gone")
    return docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(gone.hint("merge"), F.col("_key") == F.col("_gone_key"), "left").select(
        *[F.when(F.col("_gone").isNull(), F.col("text")).otherwise(cut).alias("text") if c == "text" else c for c in docs.columns])
