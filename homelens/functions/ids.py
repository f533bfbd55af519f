"""Home identifiers embedded in file paths and model keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A home id is `YH-` followed by eight digits (case-sensitive).
HOME_ID_PATTERN = r"YH-[0-9]{8}"


def home_id_from(col: Column | str) -> Column:
    """First home id found in the text, or null when there is none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_substr(c, F.lit(HOME_ID_PATTERN))
