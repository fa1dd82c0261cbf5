"""Named jobs over a folder that holds ``documents``, ``labels`` and ``benchmark``, one function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.decontamination import with_items_found
from keyflux.llm.fuzzy_lines import repeated_lines
from keyflux.llm.infilling import fill_in_middle, restored_text
from keyflux.llm.language_id import fit_language_model, predict_languages
from keyflux.llm.near_duplicates import near_duplicate_groups
from keyflux.llm.packing import pack_documents
from keyflux.llm.quality import fit_quality_model, score_quality
from keyflux.llm.repeated_spans import drop_repeated_spans
from keyflux.llm.shards import shard_documents
from keyflux.llm.source_divergence import source_divergence
from keyflux.llm.word_encoding import decode_documents, encode_documents
from keyflux.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def ranks_file() -> str:
    """The byte-level BPE rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def fold(folds: int) -> Column:
    """A document's fold, from 0, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; every fifth fold is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold(5) == 0
    model = fit_quality_model(docs.where(~held_out), read_table(spark, sf_dir, "labels"))
    return score_quality(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def documents_without_repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without passages that occur in an earlier one, and how many sentences went."""
    return drop_repeated_spans(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All lines that repeat or nearly repeat, each with the line kept in its place."""
    return repeated_lines(read_table(spark, sf_dir, "documents")).drop("row_key")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of equal count."""
    return shard_documents(read_table(spark, sf_dir, "documents"))


def benchmark_items_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the number of edits between them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = with_items_found(docs, read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", F.explode("items_found").alias("item")).select("doc_id", "item.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near-equal documents."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), ranks_file())


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; every fourth fold is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold(4) == 2
    model = fit_language_model(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def _sha256(text: str | Column) -> Column:
    """The hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(F.encode(text, "UTF-8"), 256)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text that they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    encoded = encode_documents(read_table(spark, sf_dir, "documents"), tokenizer)
    return decode_documents(encoded, tokenizer).select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                          _sha256("decoded").alias("decoded_sha256"))


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each source's word use lies from the other sources of its language, and by which terms."""
    return source_divergence(read_table(spark, sf_dir, "documents"))


def infilling_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged for filling in the middle, as digests of the output and of the text restored from it."""
    return fill_in_middle(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", _sha256("output").alias("output_sha256"),
        _sha256(restored_text()).alias("restored_sha256"))
