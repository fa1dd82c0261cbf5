"""What is carried from one micro-batch to the next, so that a hot key needs no single task: totals and waiting rows.

A micro-batch is scanned by the same operators as a table, which cut each key's rows into pieces
(:mod:`keyflux.operators.sequence`).  Only the totals of every key are kept between
micro-batches.  They lie beside the stream's checkpoint: the totals of the keys that a
micro-batch changed, and every few micro-batches the totals of all keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.operators.sequence import FIRST_BUCKET, LAST_BUCKET, Measure, piece_offsets, running, totals_after

# After so many micro-batches the totals of all keys are written together.
FULL_EVERY = 10
# A hot key's rows in a micro-batch are cut into pieces of at most so many arrivals.
PIECE_WIDTH = 1 << 16


class CarriedTotals:
    """The prefix scan of one micro-batch, for the ``scan`` argument of the running operators.

    It reads only what earlier micro-batches wrote and :meth:`save` replaces what this one wrote, so a replayed micro-batch
    gives the same rows and totals again.  Folders of ``path`` older than the last full one are no longer read.
    The rows and the new totals come from the same pieces, which are kept until :meth:`release`.
    """

    def __init__(self, path: str, batch_id: int, width: int = PIECE_WIDTH):
        self.path, self.batch_id, self.width = path, batch_id, width
        self.after: DataFrame | None = None
        self.kept: list[DataFrame] = []

    def _before(self, df: DataFrame, keys: list[str]) -> DataFrame | None:
        if self.batch_id == 0:
            return None
        full = (self.batch_id - 1) // FULL_EVERY * FULL_EVERY
        folders = [f"{self.path}/full/{full}", *(f"{self.path}/changed/{b}" for b in range(full + 1, self.batch_id))]
        saved = df.sparkSession.read.parquet(*folders)
        names = [c for c in saved.columns if c not in keys and c != "saved_by"]
        latest = saved.groupBy(*keys).agg(F.max_by(F.struct(*names), "saved_by").alias("t"))
        return latest.select(*keys, "t.*")

    def __call__(self, df: DataFrame, keys: list[str], order: list[str], measures: list[Measure], width: int,
                 totals: list[str] = ()) -> DataFrame:
        width = min(width, self.width)
        offsets = piece_offsets(df, keys, order, measures, width, [m.name for m in measures], self._before(df, keys))
        if self.batch_id % FULL_EVERY:  # only keys with rows in this micro-batch
            offsets = offsets.filter(F.col(LAST_BUCKET) > FIRST_BUCKET)
        offsets = self.keep(offsets)
        self.after = totals_after(offsets, keys, measures)
        return running(df, keys, order, measures, width, totals=totals, offsets=offsets)

    def keep(self, rows: DataFrame) -> DataFrame:
        """``rows``, computed once for everything that this micro-batch writes from them."""
        self.kept.append(rows.persist())
        return self.kept[-1]

    def release(self) -> None:
        """Free what was kept."""
        while self.kept:
            self.kept.pop().unpersist()

    def save(self) -> None:
        """Write the totals after this micro-batch."""
        kind = "changed" if self.batch_id % FULL_EVERY else "full"
        # Few files, whatever the number of partitions that the pieces lie in.
        self.after.withColumn("saved_by", F.lit(self.batch_id)).hint("rebalance").write.mode("overwrite").parquet(
            f"{self.path}/{kind}/{self.batch_id}")


class CarriedRows:
    """Rows that wait for later micro-batches, at most a few for each key.

    Each micro-batch reads what the one before left and writes all that waits after it, so replaying one changes nothing.
    """

    def __init__(self, path: str, batch_id: int):
        self.path, self.batch_id = path, batch_id

    def added_to(self, rows: DataFrame, renewed: Callable[[DataFrame], DataFrame] = lambda waiting: waiting) -> DataFrame:
        """``rows`` and those that wait, after ``renewed`` has brought these up to date."""
        if self.batch_id == 0:
            return rows
        return rows.unionByName(renewed(rows.sparkSession.read.schema(rows.schema).parquet(f"{self.path}/{self.batch_id - 1}")))

    def save(self, rows: DataFrame) -> None:
        """Let ``rows`` wait, and none but them."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{self.batch_id}")
