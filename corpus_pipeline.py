"""From raw documents to packed training sequences, one stage after another.

``STAGES`` lists the stages in order.  Each takes a session, the documents that the stage
before kept and the folder of tables; all but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.decontamination import drop_contaminated
from keyflux.llm.fuzzy_lines import drop_repeated_lines
from keyflux.llm.jobs import ranks_file
from keyflux.llm.language_id import UNKNOWN, fit_language_model, predict_languages
from keyflux.llm.near_duplicates import drop_near_duplicates
from keyflux.llm.packing import pack_documents
from keyflux.session import materialize
from keyflux.tables import read_table

SURE_LANGUAGE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language fits better than all others together."""
    model = fit_language_model(docs)
    return predict_languages(docs, model).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= SURE_LANGUAGE)).select(docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier one, and documents of which no text is left."""
    return drop_repeated_lines(docs).where(F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.length("text").cast("bigint")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal ones."""
    return drop_near_duplicates(docs).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs, ranks_file())


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("benchmark", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
