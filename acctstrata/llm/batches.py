"""Handling sorted partitions a few groups at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``key``, cut anew so that none divides a group."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or kept and kept[-1][key].iloc[-1] != keys[-1]:
            yield pd.concat([*kept, batch.iloc[:cut]], ignore_index=True)
            kept = []
        kept.append(batch.iloc[cut:])
    if kept:
        yield pd.concat(kept, ignore_index=True)
