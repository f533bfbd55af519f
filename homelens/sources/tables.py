"""Readers for the landing tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "activity_events",
    "power_readings",
    "raw_logs",
    "clock_logs",
    "count_file_lines",
    "dataset_catalog",
    "sensor_codes",
    "workbook_files",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table; Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
