"""Exact duplicates by a tree merge of digest runs, in DataFrame operations only.

Every input partition is one run of (digest, keeper, count) entries. In each round, pairs
of neighbouring runs exchange their entries by digest and merge: one entry per digest
remains, with the identifier that stays and the number of rows behind it. Each round
halves the number of runs, until one is left. A text held by a third of all rows is reduced to one
entry per run before the first exchange, so no task ever receives its rows.

The digest is SHA-256 of the normalised text together with its byte length, so equal
entries are equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homelens.llm.hot_groups import join_groups
from homelens.session import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """The text with A-Z lowered and all else unchanged; null counts as empty.

    ``lower`` does exactly this for plain ASCII texts and is far faster; texts with other
    letters, which it would change too, are translated letter by letter.
    """
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def merge_runs(entries: DataFrame, runs: int, keep_largest: bool) -> DataFrame:
    """One entry per digest from (digest, n_bytes, keep_id, group_size, run) entries of ``runs`` runs."""
    choose = F.max if keep_largest else F.min
    for _ in range(max(1, (runs - 1).bit_length())):
        entries = (
            entries.withColumn("run", F.shiftright("run", 1))
            .groupBy("digest", "n_bytes", "run")
            .agg(choose("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    return entries.drop("run")


def exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_largest: bool = False,
) -> DataFrame:
    """Group equal texts (A-Z lowered) and choose the row of each group that stays.

    Returns one row per input row: the id, ``keep_id`` (smallest id of its group, or
    largest with ``keep_largest``), ``group_size``, ``kept`` and ``text_sha256``. Null
    and empty texts are one group. Rows with a null id belong to their group's size but
    stay only if all ids of the group are null. An id that repeats within a group is
    kept on each of its rows. Other columns are ignored; an empty table gives no rows.
    """
    rows = materialize(
        documents.select(
            F.col(id_column).alias("row_id"),
            F.sha2(normalised(F.col(text_column)), 256).alias("text_sha256"),
            F.coalesce(F.octet_length(text_column), F.lit(0)).alias("n_bytes"),
        )
    )
    entries = rows.select(
        F.unhex("text_sha256").alias("digest"),
        "n_bytes",
        F.col("row_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.spark_partition_id().alias("run"),
    )
    groups = materialize(
        merge_runs(entries, rows.rdd.getNumPartitions(), keep_largest).select(
            F.lower(F.hex("digest")).alias("text_sha256"), F.col("n_bytes"), "keep_id", "group_size"
        )
    )
    return join_groups(rows, groups, ["text_sha256", "n_bytes"], "group_size").select(
        F.col("row_id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("row_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
