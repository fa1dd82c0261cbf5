"""Tokenising text lines the way the word counts do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of ``line`` split on the single space U+0020 only.

    Empty tokens before or between spaces stay, trailing ones go; an empty
    line gives one empty token and a line of only spaces gives none.  Tabs,
    carriage returns and other white space stay inside tokens; case,
    punctuation and Unicode are unchanged.
    """
    trimmed = F.rtrim(line)  # removes trailing U+0020 only
    return F.when(line == F.lit(""), F.array(F.lit(""))).otherwise(
        F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1)))
