"""How far the word use of each source lies from the other sources, and from its whole language.

A source's text in one language is a group.  A term's weight in a group depends only on how
often it occurs there, its count level, so two groups are compared by their joint table: how many
terms have this level in the one and that level in the other.  Terms are taken in small
blocks.  A block's one-hot matrix has a row for each term and an indicator column for each group and
level, zero included; the matrix times its transpose holds the joint tables of all pairs of groups.
Their cells are priced in whole numbers, so results are exact in any order of summing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflux.llm.hashing import small_batches
from keyflux.session import materialize

UNIT = 1_000_000_000
LEAST_DOCS = 3
TOP_TERMS = 200
BLOCK_TERMS = 128
TILE_COLUMNS = 2048
HELD_TERMS = 1 << 17

# Bytes of terms, with A-Z as a-z; all others, the ASCII ones but letters, become blanks.
_TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))

COUNTS = "lang string, source string, term string, count bigint, docs bigint"
DISTANCES = "lang string, source string, item string, value bigint"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            n = len(terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                 pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64()),
                 pa.array(map(docs[lang, source].__getitem__, terms), pa.int64())], [c.split()[0] for c in COUNTS.split(", ")])
        counts.clear()
        docs.clear()

    for batch in small_batches(batches):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms = text.encode().translate(_TERM_BYTES).split(b" ")
            counts[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from held()
    yield from held()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count`` and ``docs``, the documents with the term, over rows ``lang, source, text`` without nulls."""
    parts = docs.select("lang", "source", "text").mapInArrow(_count_terms, COUNTS).where("term != ''")
    return parts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _weight(count: int, total: int, terms: int) -> int:
    return 1 + UNIT * (count + 1) // (total + terms)


def _tiles(columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``TILE_COLUMNS`` one-hot columns, given the first column of each group and the end."""
    at = 0
    while at < len(columns) - 1:
        end = max(at + 1, int(np.searchsorted(columns, columns[at] + TILE_COLUMNS, side="right")) - 1)
        yield int(columns[at]), int(columns[end])
        at = end


def joint_distances(levels: np.ndarray, totals: list[int], terms: int) -> np.ndarray:
    """Distance of each group (row) to each group (column) over a block of terms.

    ``levels`` holds the count of each term (row) in each group (column), ``totals`` the groups' counts over all
    ``terms`` terms of the language.
    """
    groups, columns, weights, ones = [], [0], [], []
    for g in range(levels.shape[1]):
        counts, which = np.unique(levels[:, g], return_inverse=True)
        ones.append(which[:, None] == np.arange(len(counts)))
        weights += [_weight(int(c), totals[g], terms) for c in counts]
        groups += [g] * len(counts)
        columns.append(columns[-1] + len(counts))
    # Sums of at most a few hundred ones are exact in single precision.
    one_hot = np.concatenate(ones, axis=1).astype(np.float32)
    groups, weights = np.array(groups), np.array(weights, np.int64)
    out = np.zeros((len(totals), len(totals)), np.int64)
    for a, b in _tiles(np.array(columns)):
        for c, d in _tiles(np.array(columns)):
            joint = one_hot[:, a:b].T @ one_hot[:, c:d]
            i, j = np.nonzero(joint)
            p, q = weights[a + i], weights[c + j]
            np.add.at(out, (groups[a + i], groups[c + j]), joint[i, j].astype(np.int64) * ((p - q) * (p - q) // q))
    return out


def _block_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            lang, terms = batch.column("lang")[i].as_py(), batch.column("terms")[i].as_py()
            groups = batch.column("groups")[i].values
            sources, totals = groups.field("source").to_pylist(), groups.field("total").to_pylist()
            place = {source: k for k, source in enumerate(sources)}
            block = batch.column("block")[i].values
            counts, sizes = block.flatten(), block.value_lengths().to_numpy(zero_copy_only=False)
            levels = np.zeros((len(block), len(sources)), np.int64)
            levels[np.repeat(np.arange(len(block)), sizes), [place[s] for s in counts.field("source").to_pylist()]] = (
                counts.field("count").to_numpy(zero_copy_only=False))
            value = joint_distances(levels, totals, terms)
            a, b = np.nonzero(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(a), pa.string()), pa.array([sources[k] for k in a], pa.string()),
                 pa.array([sources[k] for k in b], pa.string()), pa.array(value[a, b])], [c.split()[0] for c in DISTANCES.split(", ")])


def _weight_column(count: Column, total: Column, terms: Column) -> Column:
    # Decimals, as a count times the unit may take more than 64 bits.
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", scaled, (total + terms).cast("decimal(20,0)")) + 1


def source_divergence(docs: DataFrame) -> DataFrame:
    """Rank, for every source in every language, the other sources and its own terms by how far word use differs.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls count as empty texts.  Terms are runs of ASCII letters
    and other characters beyond ASCII, with A-Z as a-z.  A language keeps the V terms that at least three of its
    documents hold.  A term occurring ``count`` times among a group's N kept terms weighs
    ``p = 1 + floor(10^9 * (count + 1) / (N + V))``, and its distance from weight q elsewhere is ``floor((p - q)^2 / q)``.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has each other source of the language with the
    distance over all kept terms, 0 where there are none.  Part ``term`` has the 200 terms that
    the source uses more than its language does, by their distance.  Greater values rank first, then items in the
    order of their UTF-8 bytes.  Repeated rows count again, other columns are ignored, and an empty table
    gives none.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = term_counts(docs)
    kept = materialize(counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("count"), F.collect_list(F.struct("source", "count")).alias("counts"))
        .where(F.col("docs") >= LEAST_DOCS).drop("docs"), "kept-terms")

    uses = kept.select("lang", "term", F.col("count").alias("lang_count"), F.inline("counts"))
    totals = uses.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    groups = materialize(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                         .fillna(0, ["total", "terms", "lang_total"]), "source-totals")

    blocks = max(1, kept.count() // BLOCK_TERMS)
    blocked = kept.groupBy("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("b")).agg(F.collect_list("counts").alias("block"))
    by_lang = groups.groupBy("lang", "terms").agg(F.collect_list(F.struct("source", "total")).alias("groups"))
    distances = blocked.join(by_lang, "lang").select("lang", "terms", "groups", "block").mapInArrow(
        _block_distances, DISTANCES).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = pairs.join(distances, ["lang", "source", "item"], "left").fillna(0, ["value"])

    used = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), _weight_column(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        _weight_column(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("q")).where("p > q")
    terms = used.select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= TOP_TERMS))
