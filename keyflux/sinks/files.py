"""Table and folder sinks: plain tables, labelled outputs and chunked writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_labelled(df: DataFrame, label: str, path: str) -> None:
    """Write each value of ``label`` to its own folder ``path/label=<value>`` in one pass over the input.

    The input is read once and every branch is produced by the same job, so
    several outputs cost one scan.  Re-running replaces the labels written.
    """
    df.write.mode("overwrite").partitionBy(label).parquet(path)


def read_labelled(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a labelled output, written with columns ``schema``; without any rows it is an empty table."""
    return spark.read.schema(schema).parquet(path)


def write_full_chunks(df: DataFrame, shard: str, pos: str, total: str, path: str, state_path: str,
                      threshold: int = 10) -> None:
    """Write each shard's rows in chunks of exactly ``threshold``; keep the short tail as saved state.

    ``pos`` is the 1-based position of a row in its shard and ``total`` the
    shard's row count.  Rows of full chunks get ``chunk_no`` and go to
    ``path``; the last ``total mod threshold`` rows of each shard go to
    ``state_path`` to be prepended to the shard's next input.
    """
    full = F.col(pos) <= F.col(total) - F.pmod(F.col(total), F.lit(threshold))
    chunked = df.withColumn("chunk_no", F.floor((F.col(pos) - 1) / threshold).cast("bigint"))
    write_table(chunked.filter(full).drop(total), path)
    write_table(chunked.filter(~full).drop(total, "chunk_no"), state_path)
