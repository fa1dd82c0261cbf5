"""Remove passages that repeat across documents, found as runs of sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.session import materialize

LEAST_SENTENCES, LEAST_WORDS, LONGEST_SENTENCE = 2, 20, 25
# Long sentences are cut after the word of least hash among so many on either side, and at the latest after so many words.
CUT_REACH, LONGEST_PART = 4, 48
_SENTENCE = 2, 20, 25
# Long sentences are cut after one pair of words in so many, and at the latest after so many words.
CUT_EVERY, LONGEST_PART = 8, 48
_SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+")
_WORD = re.compile(r"\s*\S+\s*")


def _parts(sentence: str) -> Iterator[str]:
    """Cut a long sentence where its words say so, so that equal passages are cut alike wherever they begin."""
    words = _WORD.findall(sentence)
    plain = [w.strip().lower() for w in words]
    hashes = [xxhash.xxh3_64_intdigest(f"{a} {b}") for a, b in zip(["", *plain], plain)]
    start = 0
    for i, h in enumerate(hashes, 1):
        is_least = h < min(hashes[max(0, i - 1 - CUT_REACH):i - 1], default=h + 1) and h <= min(hashes[i:i + CUT_REACH], default=h)
        if is_least or i - start == LONGEST_PART or i == len(words):
            yield "".join(words[start:i])
            start = i


def sentences(text: str) -> list[str]:
    """Cut ``text`` after its full stops, question and exclamation marks and line breaks; nothing is lost.

    A sentence of more than 25 words is cut into parts, at places that depend only on the words there.
    """
    out = []
    for s in _SENTENCE.findall(text):
        out.extend(_parts(s) if len(s) > 2 * LONGEST_SENTENCE and len(s.split()) > LONGEST_SENTENCE else [s])
    return out


def sentence_runs(text: str) -> Iterator[tuple[int, int, int]]:
    """``(first sentence, number of sentences, hash)`` of the run that starts at each sentence.

    A run is the shortest one of at least two sentences and 20 words.  Case and
    white space do not count.
    """
    words = [s.lower().split() for s in sentences(text)]
    plain = [" ".join(w) for w in words]
    sizes = [len(w) for w in words]
    end = total = 0
    for at in range(len(plain)):
        while end < len(plain) and (end - at < LEAST_SENTENCES or total < LEAST_WORDS):
            total += sizes[end]
            end += 1
        if end - at < LEAST_SENTENCES or total < LEAST_WORDS:
            return
        if sizes[at]:
            yield at, end - at, xxhash.xxh3_64_intdigest(" ".join(plain[at:end])) - (1 << 63)
        total -= sizes[at]


def _run_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lo in range(0, len(batch), 500):
            part = batch.iloc[lo:lo + 500]
            rows = [(doc_id, key, *run) for doc_id, key, text in zip(part["doc_id"], part["row_key"], part["text"])
                    for run in sentence_runs(text)]
            out = pd.DataFrame(rows, columns=["doc_id", "row_key", "at", "n", "span"])
            yield out.astype({"doc_id": "Int64"})


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, gone in zip(texts, spans):
        if gone is None or not len(gone):
            rows.append((text, 0))
            continue
        covered = {i for s in gone for i in range(s["at"], s["at"] + s["n"])}
        rows.append(("".join(s for i, s in enumerate(sentences(text)) if i not in covered), len(covered)))
    return pd.DataFrame(rows, columns=["text", "removed"])


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """Remove from every ``text`` the sentences of passages that occur earlier in the corpus.

    A passage is a run of consecutive sentences (see :func:`sentence_runs`).  Its first
    occurrence, by ``doc_id`` (null first) and place, stays; sentences that any
    other occurrence covers go.  Returns the rows with their other columns and
    ``removed``, the number of sentences taken out.  Null and empty texts are left as
    they are.  Rows equal in both id and text count as one and lose the same
    sentences.
    """
    keyed = docs.drop("removed").withColumn("_key", F.xxhash64("doc_id", "text"))
    runs = materialize(keyed.where("text is not null").select("doc_id", F.col("_key").alias("row_key"), "text").mapInPandas(
        _run_rows, "doc_id bigint, row_key bigint, at int, n int, span bigint"), "repeated-spans")
    place = F.struct("doc_id", "row_key", "at")
    first = runs.groupBy("span").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        "not first <=> last").select("span", "first")
    # Joins with spans and texts are merge joins at every size, so that a small run shows what a large one costs.
    gone = runs.join(first.hint("merge"), "span").where(~F.col("first").eqNullSafe(place)).groupBy(F.col("row_key").alias("_gone_key")).agg(
        F.collect_set(F.struct("at", "n")).alias("_gone"))
    cut = keyed.join(gone.hint("merge"), F.col("_key") == F.col("_gone_key"), "left").withColumn("_cut", F.pandas_udf(_cut, "text string, removed int")("text", "_gone"))
    names = [c for c in docs.columns if c != "removed"]
    return cut.select(*[F.col("_cut.text").alias("text") if c == "text" else F.col(c) for c in names], "_cut.removed")
