"""Stateful per-key functions for redelivered records on streams.

Each is called through ``applyInPandasWithState`` once per key and micro-batch
with that key's rows (in chunks, in no particular order) and its state
from Spark's state store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState


def _saved(state: GroupState, default: tuple) -> tuple:
    return tuple(state.get) if state.exists else default


class FirstDeliveries:
    """Passes on each record's first delivery, told by its offset; later ones are dropped, however late they come.

    Called for one block of consecutive offsets of one partition.  State holds the offsets seen
    as ranges, so a block whose records have all arrived is a single range.
    """

    state_schema = "firsts array<long>, lasts array<long>"

    def __init__(self, offset: str, out_cols: list[str]):
        self.offset, self.out_cols = offset, out_cols

    def __call__(self, key, rows, state: GroupState) -> Iterator[pd.DataFrame]:
        firsts, lasts = (np.array(x, "int64") for x in _saved(state, ([], [])))
        for pdf in rows:
            pdf = pdf.drop_duplicates(self.offset)
            at = pdf[self.offset].to_numpy("int64")
            # A range covers an offset when it is the last to begin by it and hasn't ended before it.
            covered = np.searchsorted(firsts, at, side="right") > np.searchsorted(lasts, at, side="left")
            yield pdf.loc[~covered, self.out_cols]
            firsts, lasts = np.concatenate([firsts, at[~covered]]), np.concatenate([lasts, at[~covered]])
            order = np.argsort(firsts)
            firsts, lasts = firsts[order], lasts[order]
            gap = firsts[1:] > lasts[:-1] + 1
            firsts, lasts = firsts[np.append(True, gap)[:len(firsts)]], lasts[np.append(gap, True)[:len(lasts)]]
        state.update((firsts.tolist(), lasts.tolist()))
