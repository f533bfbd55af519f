"""Event logs as CSV files whose columns differ between homes, written and read without loss.

A single multi-file CSV read binds every file to one header. Here every file is read by
position and its values are then named by its own header, which meets its rows in a join on
the path: lists of files and headers stay in Spark, and only the distinct column names, which
become the result's schema, are collected.

Texts may hold quotes, backslashes, commas, line breaks and outer white space. A null is an
empty field and an empty text a pair of quotes. A text that looks like the null mark of the
reader, ``\\N``, gets one more backslash. Files from elsewhere may end their lines with CR LF; line
breaks inside their texts are then read as LF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.functions.ids import home_id_from
from homelens.session import materialize

_FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_NULL_MARK = "\\N"
#: Rows of one file, which one task reads.
FILE_ROWS = 1_000_000
#: Headers of at most so many files are sent to every task.
FEW_FILES = 50_000


def _escaped(text: Column) -> Column:
    return F.when(text.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unescaped(text: Column) -> Column:
    return F.when(text.rlike(r"^\\\\+N\z"), F.substring(text, 2, 1 << 30)).otherwise(text)


def file_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(path, names)``: the column names in the first line of every file, null for a blank one."""
    lines = spark.read.options(recursiveFileLookup="true", lineSep="\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value"),
    )
    firsts = materialize(
        lines.filter(F.col("block") == 0)
        .groupBy("path")
        .agg(F.regexp_replace(F.min_by("value", "_order"), r"^\x{FEFF}|\r$", "").alias("header"))
    )
    most = firsts.agg(F.max(F.regexp_count("header", F.lit(",")))).first()[0] or 0
    fields = F.from_csv("header", ", ".join(f"c{i} string" for i in range(most + 1)), _FORMAT)
    return firsts.select("path", fields.alias("fields")).select(
        "path", F.array(*[F.col(f"fields.c{i}") for i in range(most + 1)]).alias("names")
    )


def read_event_csv(spark: SparkSession, paths: str | list[str], required: tuple[str, ...] = ("event-time", "event-id")) -> DataFrame:
    """All rows of the CSV files under ``paths``, every column as text, with ``path`` and ``home_id``.

    A column that a file lacks is null in its rows; columns without a name are left out. ``home_id`` is the file's own column of
    that name, or else comes from the path. Files without the ``required`` columns are an error.
    """
    headers = materialize(file_headers(spark, paths))
    if headers.isEmpty():
        raise ValueError(f"no CSV files under {paths}")
    incomplete = headers.filter(F.size(F.array_except(F.array(*[F.lit(c) for c in required]), "names")) > 0)
    examples = [row.path for row in incomplete.select("path").limit(3).collect()]
    if examples:
        raise ValueError(f"{incomplete.count()} file(s) lack one of the columns {list(required)}: {examples}")
    names = sorted(row[0] for row in headers.select(F.explode("names").alias("name")).filter("name IS NOT NULL").distinct().collect())
    n_files, width = headers.agg(F.count("*"), F.max(F.size("names"))).first()
    places = [f"c{i}" for i in range(width)]
    # Each file's first line end, that of its header, tells how its lines end.
    rows = (
        spark.read.schema(", ".join(f"{c} string" for c in places))
        .options(header="true", multiLine="true", recursiveFileLookup="true", nullValue=_NULL_MARK, **_FORMAT)
        .csv(paths)
        .select(F.col("_metadata.file_path").alias("path"), F.array(*places).alias("fields"))
    )

    def named(name: str) -> Column:
        return _unescaped(F.get("fields", (F.array_position("names", name) - 1).cast("int"))).alias(name)

    own = [named(n) for n in names if n != "path"]
    home_id = [] if "home_id" in names else [home_id_from("path").alias("home_id")]
    return rows.join(F.broadcast(headers) if n_files <= FEW_FILES else headers, "path").select("path", *home_id, *own)


def write_event_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("home_id",)) -> None:
    """Write events as CSV files with a header, in one folder per home (replaced on rewrite).

    The columns that name the folders are columns of the files as well.
    """
    texts = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    columns = [_escaped(F.col(f"`{c}`")).alias(c) if c in texts else F.col(f"`{c}`") for c in df.columns]
    folders = [F.col(f"`{c}`").alias(f"by_{c}") for c in partition_by]
    (
        df.select(*columns, *folders)
        .hint("rebalance", *[f"by_{c}" for c in partition_by])
        .write.mode("overwrite")
        .options(header="true", partitionOverwriteMode="dynamic", lineSep="\n", maxRecordsPerFile=FILE_ROWS, **_FORMAT)
        .partitionBy(*[f"by_{c}" for c in partition_by])
        .csv(path)
    )


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one side holds more often than the other, nulls being equal.

    ``surplus`` is positive for rows added in ``after`` and negative for rows it lacks.
    """
    sides = [side.select(*before.columns, F.lit(n).alias("_side")) for side, n in ((before, -1), (after, 1))]
    return reduce(DataFrame.union, sides).groupBy(*before.columns).agg(F.sum("_side").alias("surplus")).filter("surplus != 0")
