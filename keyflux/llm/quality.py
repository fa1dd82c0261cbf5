"""Document quality scores learned from preference pairs (the Bradley-Terry model).

A document's score is a weighted sum of features of its text.  Weights are
chosen so that in pairs of a good and a poor document the good one tends to score
higher: logistic loss on the difference of their features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.hashing import small_batches, text_bytes, word_hashes
from keyflux.session import materialize

ACCEPTED = 0.3
# Labelled rows are paired within blocks of about so many, each row at least so many times.
BLOCK_ROWS, PAIRS_OF_A_ROW = 8192, 20
# Shares of a text's bytes: lower-case and other letters, capitals, digits, blanks, line breaks, ends of sentences, other marks.
_KINDS = np.full(256, 6)
_KINDS[97:123] = _KINDS[128:] = 0
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[[32, 9]] = 3
_KINDS[[10, 13]] = 4
_KINDS[[44, 46, 63]] = 5


@dataclass
class QualityModel:
    """Weights of standardized features; ``cut`` is the score from which documents are accepted."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float


def text_features(column: pa.Array) -> np.ndarray:
    """One row of features for each text: kinds of characters, word lengths, repetition and size.

    Null and empty texts have features too: all zero.
    """
    data, bounds = text_bytes(column)
    words, ends = word_hashes(data, bounds)
    rows = np.zeros((len(column), 12))
    for i, (lo, hi, a, b) in enumerate(zip(bounds[:-1], bounds[1:], ends[:-1], ends[1:])):
        if hi == lo:
            continue
        shares = np.bincount(_KINDS[data[lo:hi]], minlength=7) / (hi - lo)
        own, n = words[a:b], max(b - a, 1)
        rows[i, :7] = np.sqrt(shares)
        rows[i, 7] = np.log1p((hi - lo) / n)
        rows[i, 8] = len(np.unique(own)) / n ** 0.85
        rows[i, 9] = np.sqrt((own[1:] == own[:-1]).mean()) if n > 1 else 0
        rows[i, 10] = np.log1p(n)
        rows[i, 11] = np.log1p(n) ** 2
    return np.hstack([rows, rows[:, :10] ** 2])


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = text_features(batch.column("text"))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "features": pa.array(list(rows), pa.list_(pa.float64()))})


def _blocks(rows: pa.Table) -> pa.Table:
    """The rows of a block as one row, in an order of their own."""
    x = rows.column("features").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    good = rows.column("good").to_numpy().astype(bool)
    order = np.lexsort([*x.T, good])
    return pa.table({"block": rows.column("block")[:1], "good": pa.array([good[order]]), "features": pa.array([x[order].ravel()])})


def _pair_gaps(x: np.ndarray, good: np.ndarray, seed: int) -> np.ndarray:
    """Differences between good and poor rows in random pairs, in which every row takes part."""
    best, worst = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(best) or not len(worst):
        return x[:0]
    rng, n = np.random.default_rng(seed), max(len(best), len(worst))
    return np.concatenate([x[np.resize(rng.permutation(best), n)] - x[np.resize(rng.permutation(worst), n)]
                           for _ in range(PAIRS_OF_A_ROW)])


def _slopes(blocks: DataFrame, center: np.ndarray, scale: np.ndarray, w: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of pairs in all blocks, and the sums of their loss's first and second derivatives at ``w``."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            for block, good, features in zip(*(batch.column(c) for c in ("block", "good", "features"))):
                good = good.values.to_numpy(zero_copy_only=False)
                x = (features.values.to_numpy().reshape(len(good), -1) - center) / scale
                gap = _pair_gaps(x, good, block.as_py())
                lost = 1 / (1 + np.exp(np.clip(gap @ w, -30, 30)))
                curve = (gap * (lost * (1 - lost))[:, None]).T @ gap
                yield pa.RecordBatch.from_pydict({"block": [block.as_py()], "sums": [np.r_[len(gap), gap.T @ lost, curve.ravel()]]})

    each = blocks.mapInArrow(sums, "block bigint, sums array<double>").select("block", F.posexplode("sums").alias("i", "v"))
    total = np.array([r.v for r in each.groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()])
    return int(total[0]), total[1:len(w) + 1], total[len(w) + 1:].reshape(len(w), len(w))


def fit_quality_model(docs: DataFrame, labels: DataFrame, penalty: float = 1e-3) -> QualityModel | None:
    """Learn from all documents whose ``quality`` label is 1 (good) or 0 (poor).

    Every labelled document takes part in pairs of a good and a poor one.  The acceptance cut is the score quantile at
    the share of poor documents.  Null labels, ids without a text and unlabelled documents are ignored.  Returns None if
    no good or no poor document is left.

    Documents are paired in blocks of bounded size, whose derivatives Spark adds up for each step of Newton's method.  If
    one kind is rare, its documents are copied to several blocks, so that no block is without it.
    """
    marks = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good"))
    # Features meet the labels, not texts, which take many times the space.  The merge join shows in a small run what a large one costs.
    rows = materialize(docs.select("doc_id", "text").mapInArrow(_feature_rows, "doc_id bigint, features array<double>").join(
        marks.hint("merge"), "doc_id").select("good", "features"), "quality-features")
    counts = {r.good: r.n for r in rows.groupBy("good").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return None
    total = sum(counts.values())
    moments = rows.select(F.posexplode("features").alias("i", "v")).groupBy("i").agg(
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("std")).orderBy("i").collect()
    center, scale = np.array([r["mean"] for r in moments]), np.array([r["std"] for r in moments]) + 1e-9

    n_blocks = math.ceil(total / BLOCK_ROWS)
    copies = {kind: min(n_blocks, math.ceil(n_blocks * BLOCK_ROWS / 8 / n)) for kind, n in counts.items()}
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("good"), copies[True]).otherwise(copies[False]) - 1))
    blocks = materialize(rows.select("good", "features", copy.alias("copy")).select(
        F.pmod(F.xxhash64("features") + F.col("copy"), F.lit(n_blocks)).alias("block"), "good", "features").groupBy(
        "block").applyInArrow(_blocks, "block bigint, good array<boolean>, features array<double>"), "quality-blocks")
    w = np.zeros(len(center))
    for _ in range(25):  # Newton's method on the penalized loss
        n, slope, curve = _slopes(blocks, center, scale, w)
        step = np.linalg.solve(curve / n + penalty * np.eye(len(w)), slope / n - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break

    def scores(features: pd.Series) -> pd.Series:
        return pd.Series(((np.stack(features) - center) / scale) @ w if len(features) else [], dtype=float)

    score = F.pandas_udf(scores, "double")("features")
    cut = rows.select(score.alias("score")).agg(F.percentile_approx("score", counts[False] / total, 100_000)).first()[0]
    return QualityModel(center, scale, w, cut)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from a score of 0.3) to every row.

    The score at the model's cut is 0.3.  Scores rest on the whole text alone;
    null texts score as empty ones.  Without a model every score is 0.5.
    Columns named ``score`` or ``predicted`` are replaced.
    """
    docs = docs.drop("score", "predicted")
    if model is None:
        return docs.withColumn("score", F.lit(0.5)).withColumn("predicted", F.lit(1))

    def score(texts: pd.Series) -> pd.Series:
        x = (text_features(pa.array(texts, pa.string(), from_pandas=True)) - model.center) / model.scale
        above = np.clip(x @ model.weights - model.cut, -30, 30)
        return pd.Series(1 / (1 + (1 / ACCEPTED - 1) * np.exp(-above)))

    return docs.withColumn("score", F.pandas_udf(score, "double")("text")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int"))
