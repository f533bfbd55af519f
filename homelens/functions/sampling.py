"""Seeded fixed-size day samples.

The activity band is fitted on a sample of ``round(fraction * n)`` of a home's ``n``
active days (Python rounding, half to even). The sample is the first ``k`` entries of
the permutation that NumPy's legacy ``RandomState(seed)`` draws for ``n`` items: the
Mersenne Twister with legacy integer seeding, shuffled Fisher-Yates from the last
position down. The positions depend only on ``n``, so Spark calls this once per home
with one integer and never ships the home's events to Python.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sample_size(n: int, fraction: float) -> int:
    return int(round(fraction * n))


def permutation_positions(n: int, fraction: float = 0.3, seed: int = 1) -> list[int]:
    """Zero-based positions of the sampled days, in draw order."""
    k = sample_size(n, fraction)
    if k <= 0:
        return []
    return [int(p) for p in np.random.RandomState(seed).permutation(n)[:k]]


def sample_positions(n_days: Column | str, fraction: float = 0.3, seed: int = 1) -> Column:
    """ARRAY<INT> of sampled day positions for a per-home day count."""

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def _positions(n: pd.Series) -> pd.Series:
        cache: dict[int, list[int]] = {}
        out = []
        for value in n:
            key = int(value)
            if key not in cache:
                cache[key] = permutation_positions(key, fraction, seed)
            out.append(cache[key])
        return pd.Series(out)

    return _positions(F.col(n_days) if isinstance(n_days, str) else n_days)
