"""Word counts over text lines, split on single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.functions.text import space_tokens
from keyflux.operators.sequence import with_position

# Lines per piece of a running word count; a line holds at most a few thousand tokens.
LINE_BUCKET_WIDTH = 1 << 12


def tokenize(df: DataFrame, col: str = "value", keep: list[str] = (), token: str = "token") -> DataFrame:
    """One row per token of ``col``: ``keep`` columns, ``pos`` (0-based) and ``token``."""
    return df.select(*keep, F.posexplode(space_tokens(F.col(col))).alias("pos", token))


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """Final count of every distinct token: ``word``, ``count``.  Partial counts combine before the shuffle."""
    return tokenize(df, col, token="word").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(df: DataFrame, order: str, col: str = "value",
                       width: int = LINE_BUCKET_WIDTH) -> DataFrame:
    """For every token occurrence, in (``order``, pos) order: ``order``, ``pos``, ``word`` and its ``count`` so far.

    A common word is counted in pieces of ``width`` lines, so it never
    lands in one task.
    """
    tokens = tokenize(df, col, keep=[order], token="word")
    return with_position(tokens, ["word"], [order, "pos"], "count", width)
