"""Rearrange texts so that a model learns to fill in a missing middle.

A text is seen as units: a word with the white space before it, and white space at the very end.  Two
cuts between units part it into prefix, middle and suffix.  To find a cut, the text's
UTF-8 bytes are taken in fixed blocks, and a Fenwick tree over the blocks holds how
many units end and how many code points begin in them.  Descending the tree finds the
block of a cut and all that comes before it; only that block is then searched.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.llm.hashing import SPACES, small_batches

BLOCK_BYTES = 1 << 12
SLICE_BLOCKS = 1 << 8
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

REARRANGED = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def _marks(data: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """For bytes ``start`` to ``end``: whether a unit ends after each, and whether a code point begins with it."""
    part = data[start:end + 1]
    space = _IS_SPACE[part]
    if end >= len(data):
        # The text's last byte ends a unit, be it a word or white space.
        ends = np.concatenate([~space[:-1] & space[1:], [True]])
    else:
        ends = ~space[:-1] & space[1:]
    return ends, (part[:end - start] & 0xC0) != 0x80


class UnitTree:
    """Counts of units and code points over fixed blocks of a text's bytes, as a Fenwick tree."""

    def __init__(self, data: bytes):
        self.data = np.frombuffer(data, np.uint8)
        blocks = -(-len(data) // BLOCK_BYTES)
        counts = np.zeros((blocks + 1, 2), np.int64)
        for first in range(0, blocks, SLICE_BLOCKS):
            start, end = first * BLOCK_BYTES, min((first + SLICE_BLOCKS) * BLOCK_BYTES, len(data))
            cuts = np.arange(0, end - start, BLOCK_BYTES)
            counts[first + 1:first + 1 + len(cuts)] = np.stack(
                [np.add.reduceat(m, cuts, dtype=np.int64) for m in _marks(self.data, start, end)], axis=1)
        total = np.cumsum(counts, axis=0)
        node = np.arange(blocks + 1)
        # A node sums the blocks that its lowest set bit spans, itself the last.
        self.tree = total - total[node - (node & -node)]
        self.units, self.chars = map(int, total[-1])

    def cut(self, units: int) -> tuple[int, int]:
        """The bytes and the code points that the first ``units`` units take up."""
        if units == 0:
            return 0, 0
        block = chars = 0
        left = units
        for step in (1 << k for k in reversed(range(len(self.tree).bit_length()))):
            if block + step < len(self.tree) and self.tree[block + step, 0] < left:
                block += step
                left -= int(self.tree[block, 0])
                chars += int(self.tree[block, 1])
        start = block * BLOCK_BYTES
        ends, begins = _marks(self.data, start, min(start + BLOCK_BYTES, len(self.data)))
        size = int(np.flatnonzero(ends)[left - 1]) + 1
        return start + size, chars + int(begins[:size].sum())


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange about ``percent`` of the texts of ``docs`` (``doc_id``, ``text``); the others stay as they are.

    Returns a row for each row of ``docs``: ``doc_id``; ``n``, its units; ``form``; ``prefix_chars`` and ``middle_chars`` in code
    points; and ``output``.  The forms are ``plain`` (the text itself, without lengths), ``psm`` (prefix,
    suffix, middle) and ``spm`` (suffix, prefix, middle), in which a mark stands before each part.

    A null text is empty.  Empty texts, and those that hold a mark, stay plain, so every output can be undone
    (:func:`restored_text`).  Form and cuts depend on ``seed`` and ``doc_id`` alone: rows of equal
    id and text get equal outputs, and null ids count as one id.  Other columns are ignored.
    """
    def rearrange(doc_id: int | None, text: str) -> tuple:
        draw = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        one, other, changed, order = struct.unpack(">4I", draw[:16])
        data = text.encode()
        tree = UnitTree(data)
        if not text or changed % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
            return doc_id, tree.units, PLAIN, None, None, text
        first, last = sorted((one % (tree.units + 1), other % (tree.units + 1)))
        (a, a_chars), (b, b_chars) = tree.cut(first), tree.cut(last)
        prefix, middle, suffix = data[:a].decode(), data[a:b].decode(), data[b:].decode()
        if order % 100 < suffix_first_percent:
            form, output = SUFFIX_FIRST, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        else:
            form, output = PREFIX_FIRST, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
        return doc_id, tree.units, form, a_chars, b_chars - a_chars, output

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        names = [c.split()[0] for c in REARRANGED.split(", ")]
        for batch in small_batches(batches):
            rows = [rearrange(doc_id, text.as_py() or "")
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(run, REARRANGED)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text of a rearranged ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)

    def joined(*places: int) -> Column:
        return F.concat(*[F.get(parts, F.lit(i)) for i in places])

    return (F.when(F.col(form) == PREFIX_FIRST, joined(1, 3, 2)).when(F.col(form) == SUFFIX_FIRST, joined(2, 3, 1))
            .otherwise(F.col(output)))
