"""Table writers.

Result tables are Parquet folders partitioned by home (and sometimes day). Writes
replace only the partitions present in the data (dynamic partition overwrite), so
re-running a load for some homes leaves the others untouched and a repeated load is
idempotent. Rows are gathered by partition before they are written, so a partition
holds few files; a partition too large for one task is split. Rows that lie in tasks of
bounded size already can be written as they lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet", gather: bool = True) -> None:
    """Overwrite the partitions of ``path`` that ``df`` holds rows for.

    ``gather=False`` leaves the rows in their tasks: for rows dealt by partition before.
    """
    (
        (df.hint("rebalance", *partition_by) if gather else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str], gather: bool = True) -> DataFrame:
    """Write ``df`` as a partitioned table and continue from the table.

    The table is read by the schema of ``df``, so a result without rows is an empty table.
    """
    write_partitioned(df, path, partition_by, gather=gather)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stored_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when the path does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def distinct_values(df: DataFrame, column: str) -> list:
    """The values of a column that has few of them, such as the days of a load."""
    return [row[0] for row in df.select(column).distinct().collect()]


def append_new(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    day_column: str | None = None,
) -> None:
    """Append the rows whose keys the table at ``path`` does not hold yet.

    Stored rows are never replaced, so a stop at any point loses nothing and a repeated
    load adds nothing. Null keys equal each other. With ``day_column``, one of the columns
    the table is partitioned by, only the load's own days are searched; rows of equal keys
    must then share their day.
    """
    stored = stored_table(rows.sparkSession, path, rows.schema)
    if stored is not None:
        if day_column:
            stored = stored.filter(F.col(day_column).isin(distinct_values(rows, day_column)))
        known = stored.select(*(F.col(k).alias(f"known_{k}") for k in keys))
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"known_{k}"))
        rows = rows.join(known, same, "left_anti")
    rows.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
