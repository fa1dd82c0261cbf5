"""Find benchmark items inside documents, allowing a share of edits.

An item that occurs with at most ``k`` edits, cut into ``k + 1`` pieces, has one
piece that occurs unchanged (pigeonhole).  So one pass over a text finds all
exact pieces of all items, and Myers' bit-parallel edit distance confirms the
items around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_SHARE = 0.08
BLOCK_CHARS = 4_000_000
LEAST_CHARS = 24
FOUND = "array<struct<item_id: bigint, distance: int>>"
_BREAKS = re.compile(r"[\W_]+")


def plain_words(text: str) -> str:
    """Letters and digits of ``text`` in lower case, anything between them as one space."""
    return _BREAKS.sub(" ", text.lower()).strip()


def edit_budget(length: int, share: float = ERROR_SHARE) -> int:
    return int(length * share)


def pieces(item: str, share: float = ERROR_SHARE) -> Iterator[tuple[int, str]]:
    """``item`` cut into one more piece than its edit budget, as ``(start, piece)``."""
    n = edit_budget(len(item), share) + 1
    for i in range(n):
        lo, hi = i * len(item) // n, (i + 1) * len(item) // n
        yield lo, item[lo:hi]


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``pattern`` and any part of ``text``, and where that part ends."""
    m = len(pattern)
    full, top = (1 << m) - 1, 1 << (m - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    rises, falls, distance = full, 0, m
    best, end = m, 0
    for j, c in enumerate(text, 1):
        equal = places.get(c, 0)
        across = equal | falls
        down = (((equal & rises) + rises) ^ rises) | equal
        grow, shrink = falls | ~(down | rises) & full, rises & down
        if grow & top:
            distance += 1
        elif shrink & top:
            distance -= 1
        grow, shrink = grow << 1 & full, shrink << 1 & full
        rises, falls = shrink | ~(across | grow) & full, grow & across
        if distance < best:
            best, end = distance, j
    return best, end


class ItemFinder:
    """Finds a fixed list of ``(item_id, plain text)`` items in texts."""

    def __init__(self, items: list[tuple[int, str]], share: float = ERROR_SHARE):
        self.items, self.share = items, share
        found: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(items):
            for start, piece in pieces(text, share):
                found.setdefault(piece, []).append((k, start))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in found.items():
            self.pieces.add_word(piece, (len(piece), uses))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """``(item_id, distance)`` of every item that occurs in ``text`` within its edit budget."""
        text, best, tried = plain_words(text), {}, {}
        for last, (width, uses) in self.pieces.iter(text):
            for k, start in uses:
                item = self.items[k][1]
                budget = edit_budget(len(item), self.share)
                begin = last + 1 - width - start
                # The next piece of an item already tried places it at the same spot.
                if best.get(k) == 0 or tried.get(k) == begin:
                    continue
                tried[k] = begin
                distance, _ = best_match(item, text[max(0, begin - budget): begin + len(item) + budget])
                if distance <= budget and distance < best.get(k, budget + 1):
                    best[k] = distance
        return [(self.items[k][0], d) for k, d in sorted(best.items())]


def _item_search(items, share: float):
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(items.value, share)
        for batch in texts:
            yield pd.Series([[{"item_id": i, "distance": d} for i, d in finder.find(t)] if t else [] for t in batch])

    return F.pandas_udf(find, FOUND)


def with_items_found(docs: DataFrame, items: DataFrame, share: float = ERROR_SHARE) -> DataFrame:
    """Add ``items_found``, an array of ``(item_id, distance)``, to every row of ``docs``.

    ``items`` has ``item_id`` and ``text``.  Texts are compared as lower-case
    words with single spaces between them; an item counts as found if a part of the
    document's whole text is within ``share`` of its length in edits.  Items of
    fewer than 24 such characters say too little to be looked for; they and
    null items are left out.  Null and empty documents hold no item.

    Tasks hold the items in blocks of about ``BLOCK_CHARS`` characters, one pass
    over the documents' text for each block, so any number of items fits in memory.
    """
    plain = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "))
    wanted = items.select("item_id", "text", F.length(plain).alias("size")).dropna().where(F.col("size") >= LEAST_CHARS)
    blocks = -(-(wanted.agg(F.sum("size")).first()[0] or 0) // BLOCK_CHARS)
    docs, found = docs.drop("items_found"), []
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").distinct().collect()
        shared = docs.sparkSession.sparkContext.broadcast(
            [(r["item_id"], text) for r in rows if len(text := plain_words(r["text"])) >= LEAST_CHARS])
        found.append(_item_search(shared, share)("text"))
    none = F.array().cast(FOUND)
    return docs.withColumn("items_found", F.concat(none, *found))


def drop_contaminated(docs: DataFrame, items: DataFrame, share: float = ERROR_SHARE) -> DataFrame:
    """The rows of ``docs`` in which :func:`with_items_found` finds no item."""
    return with_items_found(docs, items, share).where(F.size("items_found") == 0).drop("items_found")
