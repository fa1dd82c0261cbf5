"""Per-key prefix computations in arrival order that stay balanced under key skew.

Running counts, sums and maxima per key are prefix scans over the key's
rows in arrival order.  ``Window.partitionBy(key)`` would send all rows of
a key to one task, and one key may hold a third of a table.  Instead each
key's rows are cut into *pieces* by a bucket of the order column
(``floor(order / width)``): a piece never holds more than ``width``
consecutive arrivals, whatever the key.

1. Rows are shuffled once by ``(key, bucket)`` and scanned within the
   piece (a window that stays in one sort).
2. Each piece's totals are aggregated with map-side combine into a
   *pieces* table (one row per non-empty key and bucket).
3. A window over the pieces of a key gives the totals of all earlier
   pieces; a hot key has at most ``order range / width`` pieces.
4. The offsets join back on ``(key, bucket)``; the row side is already
   partitioned on those columns, so only the small side moves.

Where every key is known to have few rows, whatever the size of the table, ``width=None``
scans each key whole: one shuffle by key, one read of the input and no pieces to join.

On a stream each micro-batch is scanned like a table, and the totals of earlier
micro-batches enter as one more piece before all others (``before``).

Order columns are assumed to be arrival sequences (dense, rising
integers), which is what bounds a piece.  Rows with a null key or a null
first order column belong to no sequence and are skipped; callers filter
them first where they matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20
BUCKET = "_kf_bucket"
# Comes before the bucket of any order value.
FIRST_BUCKET = -(2 ** 63)
# The last bucket in which the key has rows.
LAST_BUCKET = "_kf_last_bucket"

_PIECE_AGG = {"count": lambda e: F.count(F.lit(1)), "sum": F.sum, "max": F.max, "min": F.min}
_ACROSS = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Measure:
    """A running aggregate: ``kind`` is count, sum, max or min of ``expr`` (ignored for count)."""

    name: str
    kind: str
    expr: Column | None = None


def order_bucket(order: str, width: int) -> Column:
    return F.floor(F.col(order) / F.lit(width)).cast("bigint")


def _present(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows with a non-null key and order."""
    present = F.col(order[0]).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.filter(present)


def _partitioned(df: DataFrame, keys: list[str], order: list[str], width: int) -> DataFrame:
    """Rows with a non-null key and order, tagged with their bucket.

    The input is read twice: once for the piece scans (shuffled by key and
    bucket) and once, pruned to the key, order and measure columns, for the
    piece totals, which combine map-side before their small shuffle.  Jobs
    whose input is costly to compute write it out first.
    """
    return _present(df, keys, order).withColumn(BUCKET, order_bucket(order[0], width))


def _local_window(keys, order, exclusive):
    w = Window.partitionBy(*keys).orderBy(*[F.col(o) for o in order])
    if exclusive:
        return w.rangeBetween(Window.unboundedPreceding, -1)
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _combine(kind: str, local: Column, before: Column) -> Column:
    if kind in ("count", "sum"):
        return F.coalesce(local, F.lit(0)) + F.coalesce(before, F.lit(0))
    return F.greatest(local, before) if kind == "max" else F.least(local, before)


def _pieces(staged: DataFrame, keys: list[str], measures: list[Measure], before: DataFrame | None) -> DataFrame:
    """One row of totals for each key and bucket; ``before`` stands in front of a key's first bucket."""
    pieces = staged.groupBy(*keys, BUCKET).agg(
        *[_PIECE_AGG[m.kind](m.expr).alias(f"_kf_p_{m.name}") for m in measures])
    if before is None:
        return pieces
    return pieces.unionByName(before.select(
        *keys, F.lit(FIRST_BUCKET).alias(BUCKET), *[F.col(m.name).alias(f"_kf_p_{m.name}") for m in measures]))


def piece_offsets(df: DataFrame, keys: list[str], order: list[str], measures: list[Measure], width: int,
                  totals: list[str] = (), before: DataFrame | None = None) -> DataFrame:
    """One row for each key and bucket with the measures over all earlier pieces of the key.

    Names in ``totals`` also get ``<name>_total``, the measure over all pieces.  ``before`` holds totals of earlier rows
    (:func:`totals_after`), on which the measures go on.
    """
    pieces = _pieces(_partitioned(df, keys, order, width), keys, measures, before)
    w_before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys)
    return pieces.select(
        *keys, BUCKET,
        *[_ACROSS[m.kind](f"_kf_p_{m.name}").over(w_before).alias(f"_kf_o_{m.name}") for m in measures],
        *[_ACROSS[m.kind](f"_kf_p_{m.name}").over(w_all).alias(f"{m.name}_total")
          for m in measures if m.name in totals],
        F.max(BUCKET).over(w_all).alias(LAST_BUCKET))


def totals_after(offsets: DataFrame, keys: list[str], measures: list[Measure]) -> DataFrame:
    """Totals of every key in ``offsets``, in a column for each measure, to pass on as the next ``before``.

    ``offsets`` are :func:`piece_offsets` with the totals of all measures.
    """
    return offsets.filter(F.col(BUCKET) == F.col(LAST_BUCKET)).select(
        *keys, *[F.col(f"{m.name}_total").alias(m.name) for m in measures])


def running(df: DataFrame, keys: list[str], order: list[str], measures: list[Measure],
            width: int | None = DEFAULT_BUCKET_WIDTH, exclusive: bool = False, totals: list[str] = (),
            offsets: DataFrame | None = None) -> DataFrame:
    """Add one column per measure holding its value over the key's rows up to this one.

    ``order`` lists the columns that order rows within a key; the first is
    bucketed.  With ``exclusive`` the frame holds rows with a strictly
    smaller (single, integer) order value instead of rows up to and
    including this one.  Names in ``totals`` also get ``<name>_total``,
    the measure over all of the key's rows.  ``offsets`` are the :func:`piece_offsets` of
    the same rows and ``width``, for a caller that has them already.
    """
    for m in measures:
        if m.kind not in _PIECE_AGG:
            raise ValueError(f"unknown measure kind {m.kind!r}")
    if width is None:
        w, w_all = _local_window(keys, order, exclusive), Window.partitionBy(*keys)
        return _present(df, keys, order).select(
            *df.columns,
            *[_combine(m.kind, _PIECE_AGG[m.kind](m.expr).over(w), F.lit(None)).alias(m.name) for m in measures],
            *[_PIECE_AGG[m.kind](m.expr).over(w_all).alias(f"{m.name}_total") for m in measures if m.name in totals])
    staged = _partitioned(df, keys, order, width)
    w_local = _local_window([*keys, BUCKET], order, exclusive)
    local = staged.select(
        "*", *[_PIECE_AGG[m.kind](m.expr).over(w_local).alias(f"_kf_l_{m.name}") for m in measures])
    if offsets is None:
        offsets = piece_offsets(df, keys, order, measures, width, totals)
    joined = local.join(offsets, on=[*keys, BUCKET], how="inner")
    out = joined.select(
        *[c for c in df.columns],
        *[_combine(m.kind, F.col(f"_kf_l_{m.name}"), F.col(f"_kf_o_{m.name}")).alias(m.name) for m in measures],
        *[F.col(f"{m.name}_total") for m in measures if m.name in totals])
    return out


def with_position(df: DataFrame, keys: list[str], order: list[str], name: str = "n",
                  width: int = DEFAULT_BUCKET_WIDTH, total: bool = False) -> DataFrame:
    """Add ``name``: the 1-based position of each row among its key's rows in ``order``.

    Rows that tie on ``order`` (repeated deliveries) take positions of their own.
    """
    return running(df, keys, order, [Measure(name, "count")], width, totals=[name] if total else [])


def with_previous(df: DataFrame, keys: list[str], order: list[str], cols: list[str], name: str = "prev",
                  width: int | None = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``name``: a struct of ``cols`` from the key's previous row in ``order``, null for the first row."""
    row = F.struct(*[F.col(c) for c in cols])
    if width is None:
        return _present(df, keys, order).withColumn(name, F.lag(row).over(Window.partitionBy(*keys).orderBy(*order)))
    staged = _partitioned(df, keys, order, width)
    w_local = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(o) for o in order])
    local = staged.select("*", F.lag(row).over(w_local).alias("_kf_lag"))
    pieces = staged.groupBy(*keys, BUCKET).agg(
        F.max_by(row, F.struct(*[F.col(o) for o in order])).alias("_kf_last"))
    offsets = pieces.select(
        *keys, BUCKET, F.lag("_kf_last").over(Window.partitionBy(*keys).orderBy(BUCKET)).alias("_kf_prev_piece"))
    joined = local.join(offsets, on=[*keys, BUCKET], how="inner")
    return joined.select(*df.columns, F.coalesce("_kf_lag", "_kf_prev_piece").alias(name))
