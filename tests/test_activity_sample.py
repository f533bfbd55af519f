"""The sampled activity queries against a plain pandas computation of the same rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from homelens.plans import activity

from .conftest import tables

RULES = {
    "marquee_text": ["State", "Control", "W", "°C"],
    "marquee_text_2": ["Luminosidad", "red", "vecinos"],
    "marquee_text_3": ["-"],
}


def pandas_levels(folder: str) -> pd.DataFrame:
    ev = pd.read_parquet(f"{folder}/activity_events.parquet")
    ev = ev[ev.event_time.notna() & ev.event_id.notna()].drop_duplicates(["home_id", "seq"])
    noise = np.zeros(len(ev), dtype=bool)
    for column, needles in RULES.items():
        text = ev[column]
        for needle in needles:
            noise |= (text.notna() & text.fillna("").str.contains(needle, regex=False)).to_numpy()
    ev = ev[~noise].assign(day=lambda d: d.event_time.dt.date)
    out = []
    for home, group in ev.groupby("home_id"):
        daily = group.groupby("day").size().sort_index()
        sample = daily.sample(frac=0.3, random_state=1)
        lower = sample.mean() - 0.5 * sample.std()
        upper = sample.mean() + 0.5 * sample.std()
        for day, n in daily.items():
            level = "alto" if n > upper else "bajo" if n < lower else "medio"
            out.append((home, day, int(n), level))
    return pd.DataFrame(out, columns=["home_id", "day", "activity", "level"])


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_report_matches_pandas(spark, table_set):
    folder = tables(table_set)
    expected = sorted(map(tuple, pandas_levels(folder).itertuples(index=False, name=None)))
    got = sorted(tuple(r) for r in activity.activity_report(spark, folder).collect())
    assert got == expected


def test_level_shares_sum_to_one_hundred(spark):
    shares = activity.activity_level_shares(spark, tables("odd")).toPandas()
    assert (shares.groupby("home_id").size() == 3).all()
    assert np.allclose(shares.groupby("home_id").pct.sum(), 100.0)
    assert list(shares.sort_values(["home_id", "level_rank"]).level[:3]) == ["alto", "medio", "bajo"]


def test_bands_use_the_sampled_days(spark):
    folder = tables("odd")
    sampled = activity.sampled_days(spark, folder).toPandas()
    bands = activity.activity_bands(spark, folder).toPandas().set_index("home_id")
    for home, group in sampled.groupby("home_id"):
        assert bands.loc[home, "sample_size"] == len(group)
        assert np.isclose(bands.loc[home, "mean"], group.activity.mean())
        if len(group) > 1:
            assert np.isclose(bands.loc[home, "sd"], group.activity.std())
    assert (sampled.groupby("home_id").draw.min() == 1).all()
