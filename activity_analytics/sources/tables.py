"""Readers for the stored tables, one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_RECORDS = "topic_records"
UPLOADS = "uploads"
ARCHIVE_LINES = "archive_lines"
DAU_DETAIL = "dau_detail"
SEEN_DEVICES = "seen_devices"
OPTION_WEIGHTS = "option_weights"
EVENTS = "events"
LINEITEM = "lineitem"
ORDERS = "orders"
CUSTOMER = "customer"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst prunes columns and pushes filters into the scan.

    ``partitions`` spreads the rows over that many tasks first: worth its shuffle only
    for a table of few, unsplittable files whose rows are costly to parse.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return df.repartition(partitions) if partitions else df
