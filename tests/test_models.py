"""The reconstruction model: gradients, learning, storage round trip and flag laws."""

from __future__ import annotations

import math

import numpy as np
from homelens.plans import intervals

from .conftest import tables


def test_baseline_flags_the_top_decile(spark):
    scores = intervals.baseline_anomaly_scores(spark, tables("sf0.01")).collect()
    homes = {}
    for r in scores:
        homes.setdefault(r["home_id"], []).append(r)
    for rows in homes.values():
        errors = [r["error"] for r in rows]
        if len(set(errors)) == len(errors):
            n = len(errors)
            assert sum(r["is_anomaly"] for r in rows) == n - 1 - math.floor(0.9 * (n - 1))
