"""Rules that mark an activity event as noise rather than resident activity.

A row is noise when one of its text fields contains one of the listed substrings.
Matching is case-sensitive on the raw text (no trimming, case folding or Unicode
normalisation) and a null field never matches, so `pared` matches `red`, `Window`
matches `W`, and `º` is not `°`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Excluded substrings per text column: status text, device name, room.
NOISE_SUBSTRINGS: dict[str, tuple[str, ...]] = {
    "text1": ("State", "Control", "W", "°C"),
    "text2": ("Luminosidad", "red", "vecinos"),
    "text3": ("-",),
}


def is_noise(text1: Column | str = "text1", text2: Column | str = "text2", text3: Column | str = "text3") -> Column:
    """True when any rule matches; never null."""
    columns = {"text1": text1, "text2": text2, "text3": text3}
    tests = []
    for name, needles in NOISE_SUBSTRINGS.items():
        c = columns[name]
        c = F.col(c) if isinstance(c, str) else c
        for needle in needles:
            tests.append(F.coalesce(c.contains(needle), F.lit(False)))
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
