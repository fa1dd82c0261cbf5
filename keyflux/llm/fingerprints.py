"""Bottom-k sketches of texts: column expressions for fingerprints, likeness and distinct counts.

A sketch holds the ``K`` smallest hashes of a text's distinct runs of five
words.  Equal texts have equal sketches, and the sketch of several parts
together is the K smallest values of their sketches, so parts can be sketched
apart and merged.  A text with fewer runs is held whole, and what is computed from
its sketch is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K = 256
SHINGLE_WORDS = 5
HASH_BITS = 48


def sketch(text: Column | str) -> Column:
    """The sketch of a text column as a sorted ``array<bigint>``.

    Words are runs of characters other than white space, in lower case; fewer than
    five words count as one run.  Null, empty and blank texts have an empty sketch.
    """
    plain = F.btrim(F.lower(text), F.lit(" \t\n\x0b\x0c\r"))
    # A one-element array binds the words to a name, so that the text is split once.
    words = F.array(F.split(plain, r"[ \t-\r]+"))

    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))), lambda i:
                           F.shiftrightunsigned(F.xxhash64(*[F.get(w, i + j) for j in range(SHINGLE_WORDS)]), 64 - HASH_BITS))

    found = F.get(F.transform(words, hashes), F.lit(0))
    return F.when(F.length(plain) > 0, F.slice(F.sort_array(F.array_distinct(found)), 1, K)).otherwise(
        F.array().cast("array<bigint>"))


def merged(a: Column | str, b: Column | str) -> Column:
    """The sketch of two parts together, from the sketches of both."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, K)


def resemblance(a: Column | str, b: Column | str) -> Column:
    """Estimated share of runs that two texts have in common, of all runs in either; 1 for two empty sketches."""
    both = merged(a, b)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_runs(a: Column | str) -> Column:
    """Estimated number of distinct runs in a text: exact below ``K``."""
    a = F.col(a) if isinstance(a, str) else a
    spread = (K - 1) * float(1 << HASH_BITS) / (F.try_element_at(a, F.lit(K)) + 1)
    return F.when(F.size(a) < K, F.size(a).cast("double")).otherwise(spread)


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the runs of ``a`` that ``b`` holds too; 1 where ``a`` is empty."""
    share = resemblance(a, b) * distinct_runs(merged(a, b)) / distinct_runs(a)
    a = F.col(a) if isinstance(a, str) else a
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(share, F.lit(1.0)))


def fingerprint(a: Column | str) -> Column:
    """A sketch as text: its values in base64, eight characters each; the empty sketch gives an empty text."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), "")))
