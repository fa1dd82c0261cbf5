"""Pack tokenized documents into fixed-length training sequences by harmonic classes.

A sequence holds 1024 tokens.  Pieces as long as half, a third, a quarter ...
of it form classes, and a sequence is filled with as many pieces of one class as
fit: two halves, three thirds.  Documents are cut into pieces of those lengths, so
sequences fill up whatever the order of the documents, and every task fills its own.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyflux.llm.hashing import small_batches

CAPACITY = 1024
END_OF_DOCUMENT = 0
# A piece may leave a class's slot empty by one part in this many before it is cut for a smaller one.
SLACK = 32
# Has the first id after those of the rank file; it is told from ordinary text only where asked for.
SPECIAL_TOKEN = "<|endoftext|>"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")


def load_encoder(ranks_file: str):
    """A byte-level BPE encoder from a rank file: one base64 token and its id on each line."""
    import tiktoken

    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={SPECIAL_TOKEN: len(ranks)})


def slot_sizes(capacity: int = CAPACITY) -> list[int]:
    """The whole sequence, then its half, third ... down to a sixteenth, then halves of that, largest first."""
    sizes = [capacity // parts for parts in range(1, 17)]
    while sizes[-1] > 1:
        sizes.append(sizes[-1] // 2)
    return sizes


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> Iterator[tuple[int, int]]:
    """Cut a document into ``(length, slot size)`` pieces that fill their slots nearly or wholly."""
    sizes = slot_sizes(capacity)
    while tokens:
        at = next(i for i, size in enumerate(sizes) if size <= tokens)
        above = sizes[at - 1] if at else 0
        if above and tokens >= above - above // SLACK:
            yield tokens, above
            return
        yield sizes[at], sizes[at]
        tokens -= sizes[at]


class SequenceFiller:
    """Deals pieces into sequences: one open sequence for each slot size, and mixed ones at the end."""

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_id, offset)
            offset += piece[2]
        self.next_id += 1

    def add(self, piece: tuple, slot: int) -> Iterator[tuple]:
        """Take a piece ``(doc_id, start, length, ...)``; once its sequence is full, return all its pieces with places."""
        waiting = self.open.setdefault(slot, [])
        waiting.append(piece)
        if len(waiting) == self.capacity // slot:
            yield from self._close(self.open.pop(slot))

    def finish(self) -> Iterator[tuple]:
        """Place what waits in unfilled sequences, longest pieces first, into as few as first fit finds."""
        rest = sorted((p for pieces in self.open.values() for p in pieces), key=lambda p: -p[2])
        bins: list[tuple[int, list[tuple]]] = []
        for piece in rest:
            k = next((i for i, (used, _) in enumerate(bins) if used + piece[2] <= self.capacity), len(bins))
            used, pieces = bins[k] if k < len(bins) else (0, [])
            bins[k:k + 1] = [(used + piece[2], [*pieces, piece])]
        for _, pieces in bins:
            yield from self._close(pieces)
        self.open = {}


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    A document's tokens are its text's ids and a closing 0; a null text is
    empty, so its only token is the 0.  ``<|endoftext|>`` in a text is one token.  Returns one row for each piece: its document,
    ``start`` within it and ``length``, the CRC-32 of its ids as little-endian
    32-bit numbers, the document's ``doc_tokens``, and its ``sequence_id`` and
    ``offset`` there.  Rows with equal or null ids are packed like any others.
    ``ranks_file`` must be readable by every executor.

    Sequences of different tasks have different ids, as each task counts on from its
    partition's number times 2^40.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = load_encoder(ranks_file)
        filler = SequenceFiller(TaskContext.get().partitionId() << 40, capacity)
        names = [c.split()[0] for c in PIECES.split(", ")]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 7, names)

        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encoder.encode(text.as_py() or "", allowed_special="all"), END_OF_DOCUMENT], "<u4")
                start = 0
                for length, slot in cut_lengths(len(ids), capacity):
                    crc = zlib.crc32(ids[start:start + length].tobytes())
                    rows.extend(filler.add((doc_id, start, length, crc, len(ids)), slot))
                    start += length
            yield table(rows)
        yield table(list(filler.finish()))

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
