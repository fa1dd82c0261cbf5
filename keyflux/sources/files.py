"""Text files as rows of lines with their file and position."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader


def _root_path(spark: SparkSession, folder: str) -> str:
    """The path part of ``folder`` as the file system qualifies it, ending in a slash."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath().rstrip("/") + "/"


def _relative(path: F.Column, root: F.Column) -> F.Column:
    # A plus sign in a file name is not an escaped blank.
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    at = F.instr(decoded, root)
    return F.coalesce(F.when(at > 0, decoded.substr(at + F.length(root), F.lit(1 << 30))), decoded)


def line_splits(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Lines of every file under ``folder`` with the file and the split of it that they were read in."""
    return reader.option("recursiveFileLookup", "true").text(folder).select(
        "value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"))


def numbered_lines(lines: DataFrame, folder: str) -> DataFrame:
    """``file_name``, ``line_no`` and ``value`` of :func:`line_splits`, which must hold whole files as they were read.

    A line's number is its index within its split plus the line counts of the same file's
    earlier splits, taken from a small table with one row per split.
    """
    raw = lines.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    splits = raw.groupBy("_path", "_block", "_part").agg(F.min("_row").alias("_first"),
                                                          F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_part", "_first",
                            F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    numbered = raw.join(offsets, ["_path", "_block", "_part"])
    return numbered.select(
        _relative(F.col("_path"), F.lit(_root_path(lines.sparkSession, folder))).alias("file_name"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"), "value")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file under ``folder``: ``file_name`` (relative path), ``line_no`` and ``value``.

    Blank lines and lines of spaces are kept; a line ends at LF, CR or CRLF
    and the terminator is not part of ``value``.  Files are read in splits like any text input, so a large file is
    spread over many tasks.  Streams of files are landed by :func:`keyflux.streaming.jobs.land_lines`.
    """
    return numbered_lines(line_splits(spark.read, folder), folder)
