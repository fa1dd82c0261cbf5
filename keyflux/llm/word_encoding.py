"""Byte-pair encoding of whole texts through a table of distinct words, and decoding through a table of pieces.

Most words of a corpus repeat, so each distinct word is encoded once.  Texts are cut at
blanks and line feeds and gathered into blocks of a few million words.  A block keeps its
texts as numbers of its own distinct words.  The distinct words of all blocks form one table, dealt
into slots by a hash of the word, so that equal words meet.  Each slot is encoded and joined back to the
blocks, where the numbers turn into ids, in their old places.  Words, numbers and ids travel
compressed, and texts never do.

No token spans a blank, and the tokenizer treats the text between two blanks alike wherever
it stands, so the ids are those of the whole text.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.hashing import small_batches
from keyflux.session import job_folder

BLOCK_WORDS = 1 << 22

BLOCKS = ("block bigint, doc_ids array<bigint>, lengths array<int>, places binary, n_words int, slots binary, "
          "words array<struct<slot int, n int, packed binary>>")
BLOCK_FIELDS = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("places", pa.binary()),
    ("n_words", pa.int32()), ("slots", pa.binary()),
    ("words", pa.list_(pa.struct([("slot", pa.int32()), ("n", pa.int32()), ("packed", pa.binary())])))])
ENCODED = "block bigint, slot int, n int, counts binary, n_ids int, ids binary"


def load_tokenizer(tokenizer_file: str):
    """The tokenizer of a JSON file, without truncation and padding.

    Raises ``ValueError`` where the file names a decoder of its own, as texts are put together here as
    pieces with blanks between them.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    if tokenizer.decoder is not None:
        raise ValueError(f"{tokenizer_file} names a decoder; only pieces joined by blanks are supported")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes of equal weight side by side, compressed."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * count, "zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4")[:, 0]


def _packed_words(words: list[str]) -> bytes:
    """Words as one compressed text, a line each; its size in front."""
    lines = "\n".join(words).encode()
    return len(lines).to_bytes(8, "little") + pa.compress(lines, "zstd", asbytes=True)


def _unpacked_words(packed: bytes) -> list[str]:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True).decode().split("\n")


def _block_row(block: int, doc_ids: list[int], texts: list[np.ndarray], words: list[str], slots: int) -> pa.RecordBatch:
    slot_of = np.fromiter((zlib.crc32(w.encode()) % slots for w in words), np.uint32, len(words))
    order = np.argsort(slot_of, kind="stable")
    used, starts = np.unique(slot_of[order], return_index=True)
    dealt = [{"slot": slot, "n": len(some), "packed": _packed_words([words[i] for i in some])}
             for slot, some in zip(used.tolist(), np.split(order, starts[1:]))]
    return pa.RecordBatch.from_pylist([{
        "block": block, "doc_ids": doc_ids, "lengths": [len(t) for t in texts], "places": _packed(np.concatenate(texts)),
        "n_words": len(words), "slots": _packed(slot_of), "words": dealt}], BLOCK_FIELDS)


def _number_words(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 40
    doc_ids, texts, numbers = [], [], defaultdict()

    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            if not texts:
                numbers = defaultdict()
                numbers.default_factory = numbers.__len__
            words = (text.as_py() or "").replace("\n", " ").split(" ")
            doc_ids.append(doc_id)
            texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield _block_row(block, doc_ids, texts, list(numbers), slots)
                doc_ids, texts, size, block = [], [], 0, block + 1
    if texts:
        yield _block_row(block, doc_ids, texts, list(numbers), slots)


def encode_words(words: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of packed words, given as rows ``block, slot, n, packed``; each distinct word of a slot is encoded once."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        slot, known = None, {}
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["slot"] != slot:
                    slot, known = row["slot"], {}
                words = _unpacked_words(row["packed"])
                new = [w for w in words if w not in known]
                known.update(zip(new, (e.ids for e in tokenizer.encode_batch_fast(new, add_special_tokens=False))))
                ids = [known[w] for w in words]
                flat = np.array([i for some in ids for i in some], np.uint32)
                rows.append((row["block"], slot, row["n"], _packed(np.array([len(i) for i in ids])), len(flat), _packed(flat)))
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                                             [c.split()[0] for c in ENCODED.split(", ")])

    return words.repartition("slot").sortWithinPartitions("slot").mapInArrow(encode, ENCODED)


def _put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).drop_columns(["doc_ids", "lengths"]).to_pylist()[0]
            doc_ids, lengths = (batch.column(c)[i].values for c in ("doc_ids", "lengths"))
            word_ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
            places = _unpacked(row["places"], int(word_ends[-1]))
            # Slot by slot, and within a slot in the order of their numbers, the words' ids follow one another.
            known = sorted(row["known"], key=lambda k: k["slot"])
            all_ids = np.concatenate([_unpacked(k["ids"], k["n_ids"]) for k in known])
            in_order = np.concatenate([_unpacked(k["counts"], k["n"]) for k in known]).astype(np.int64)
            order = np.argsort(_unpacked(row["slots"], row["n_words"]), kind="stable")
            begins, counts = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
            begins[order], counts[order] = np.cumsum(in_order) - in_order, in_order

            for some in range(0, len(doc_ids), 500):
                ends = word_ends[some:some + 500]
                start = word_ends[some - 1] if some else 0
                here = places[start:ends[-1]]
                n = counts[here]
                after = np.cumsum(n)
                flat = all_ids[np.repeat(begins[here] - after + n, n) + np.arange(after[-1])]
                offsets = np.concatenate([[0], after[ends - start - 1]])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.slice(some, 500), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))],
                    ["doc_id", "ids"])


def _stored_by_block(blocks: DataFrame, buckets: int) -> DataFrame:
    """Write ``blocks`` in buckets by ``block`` and read them back, so that a join on it leaves them where they are."""
    spark = blocks.sparkSession
    path = job_folder(spark, "words-of-blocks")
    table = "words_of_blocks_" + path.rsplit("/", 1)[1]
    blocks.write.bucketBy(buckets, "block").option("path", path).saveAsTable(table)
    stored = spark.table(table)
    # Only the name goes; the files belong to the path.
    spark.sql(f"DROP TABLE {table}")
    return stored


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The token ids of every text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``ids`` (array of int) for each row of ``docs``.  A null or empty text has no ids.  The strings of
    special tokens in a text turn into those tokens.  Rows with equal or null ids are encoded like any
    others, and other columns are ignored.  ``tokenizer_file`` must be readable by every executor.
    """
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _stored_by_block(docs.select("doc_id", "text").mapInArrow(lambda batches: _number_words(batches, slots), BLOCKS), slots)
    encoded = encode_words(blocks.select("block", F.inline("words")), tokenizer_file)
    known = encoded.groupBy("block").agg(F.collect_list(F.struct("slot", "n", "counts", "n_ids", "ids")).alias("known"))
    return blocks.drop("words").join(known.hint("merge"), "block").drop("block").mapInArrow(
        _put_back, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the text of the ids, for every row of ``encoded`` (``doc_id``, ``ids``).

    Each id is joined with its piece.  The table of pieces is as large as the tokenizer's vocabulary, whatever the
    input, so every task holds it and no ids are shuffled.  Special tokens are kept.  Null or no ids give an empty text; an id that the
    tokenizer doesn't know stops the job.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_tokenizer(tokenizer_file).get_vocab(with_added_tokens=True)
        pieces = [None] * (max(known.values()) + 1)
        for piece, number in known.items():
            pieces[number] = piece
        pieces = pa.array(pieces, pa.string())
        for batch in small_batches(batches, 100):
            ids = batch.column("ids").fill_null([])
            offsets = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])
            found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces.take(ids.flatten()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pc.binary_join(found, " ")], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, decoded string")
