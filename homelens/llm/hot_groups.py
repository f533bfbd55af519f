"""Joining rows to their groups when one group may hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is split when it holds more than this part of all rows.
LARGEST_SHARE = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size_column: str) -> DataFrame:
    """Every row with the columns of its group.

    ``groups`` holds each combination of ``keys`` once, with its number of rows; both tables
    should be written copies. Large groups are repeated in parts and their rows dealt over
    the parts. Fewer than 1,000 groups can be that large, so every task gets their list.
    Keys must not be null.
    """
    total = groups.agg(F.sum(size_column)).first()[0] or 0
    parts = groups.withColumn("_parts", F.ceil(F.col(size_column) / F.lit(max(total, 1) * LARGEST_SHARE)).cast("int"))
    large = F.broadcast(parts.filter("_parts > 1").select(*keys, "_parts"))
    dealt = rows.join(large, list(keys), "left").withColumn(
        "_part", F.pmod(F.monotonically_increasing_id(), F.coalesce("_parts", F.lit(1))).cast("int")
    )
    repeated = parts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest("_parts", F.lit(1)) - 1)))
    return dealt.drop("_parts").join(repeated.drop("_parts"), [*keys, "_part"]).drop("_part")
