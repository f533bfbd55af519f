"""Dataset catalog jobs: resolve entries to home ids and select activity data."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.functions.ids import home_id_from
from homelens.sources.tables import read_table

# Catalog kind -> landing table with its data, and the column that tells a home's rows apart.
KIND_TABLES = {
    "consumo": ("power_readings", "seq"),
    "actividad": ("activity_events", "seq"),
    "log": ("raw_logs", "seq"),
    "intervalos": ("count_file_lines", "line_no"),
}


def resolve_catalog(catalog: DataFrame) -> DataFrame:
    """Distinct entries with ``home_id`` from the path and ``model_home_id`` from the model key."""
    return catalog.distinct().select(
        "kind",
        "label",
        "path",
        home_id_from("path").alias("home_id"),
        home_id_from("model_key").alias("model_home_id"),
        "as_of",
    )


def catalog_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct catalog entry with the home ids found in its path and model key."""
    return resolve_catalog(read_table(spark, tables_dir, "dataset_catalog"))


def select_datasets(
    catalog: DataFrame, events: DataFrame, kind: str = "actividad", labels: Iterable[str] | None = None
) -> DataFrame:
    """Rows of the chosen entries' homes, joined on the home id found in the path.

    Labels match exactly; an entry whose path holds no id selects nothing.
    """
    entries = resolve_catalog(catalog).filter((F.col("kind") == kind) & F.col("home_id").isNotNull())
    if labels is not None:
        entries = entries.filter(F.col("label").isin(list(labels)))
    chosen = entries.select("label", "home_id", "model_home_id").distinct()
    rows = events.select("home_id", "seq").join(chosen.select("home_id").distinct(), "home_id", "left_semi").distinct()
    return chosen.join(rows, "home_id").select("label", "home_id", "seq", "model_home_id")


def dataset_selection(spark: SparkSession, tables_dir: str, labels: Iterable[str] | None = None) -> DataFrame:
    """Activity rows and model home of the chosen activity labels (all by default)."""
    return select_datasets(
        read_table(spark, tables_dir, "dataset_catalog"), read_table(spark, tables_dir, "activity_events"), "actividad", labels
    )


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries beside the data they name, per kind and home: ``entries`` and ``n_rows``.

    No rows mean an entry without data, and no entries mean data that the catalog misses.
    Entries and files whose path holds no home id share their kind's row with a null id.
    """
    catalog = read_table(spark, tables_dir, "dataset_catalog").filter(F.col("kind").isin(*KIND_TABLES)).distinct()
    counts = [catalog.groupBy("kind", home_id_from("path").alias("home_id")).agg(F.count("*").alias("entries"), F.lit(0).cast("long").alias("n_rows"))]
    for kind, (table, row) in KIND_TABLES.items():
        rows = read_table(spark, tables_dir, table)
        owner = "path" if "path" in rows.columns else "home_id"
        home_id = home_id_from("path") if owner == "path" else F.col("home_id")
        per_home = rows.select(owner, row).distinct().groupBy(home_id.alias("home_id")).agg(F.count("*").alias("n_rows"))
        counts.append(per_home.select(F.lit(kind).alias("kind"), "home_id", F.lit(0).cast("long").alias("entries"), "n_rows"))
    both = reduce(DataFrame.unionByName, counts)
    return both.groupBy("kind", "home_id").agg(F.sum("entries").alias("entries"), F.sum("n_rows").alias("n_rows"))
