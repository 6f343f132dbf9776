"""Named queries over the launch detail table and the seen set, as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import assign, audit, metrics
from ..sources.tables import DAU_DETAIL, OPTION_WEIGHTS, SEEN_DEVICES, read_table


def daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_active(read_table(spark, data_dir, DAU_DETAIL))


def hourly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hourly_active(read_table(spark, data_dir, DAU_DETAIL))


def detail_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.detail_duplicate_keys(read_table(spark, data_dir, DAU_DETAIL))


def reconcile_seen_and_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.reconcile_seen_and_detail(read_table(spark, data_dir, SEEN_DEVICES),
                                           read_table(spark, data_dir, DAU_DETAIL))


def assign_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    devices = read_table(spark, data_dir, DAU_DETAIL).select("mid").distinct()
    return assign.assign_from_table(devices, "mid", read_table(spark, data_dir, OPTION_WEIGHTS))


def monthly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.monthly_active(read_table(spark, data_dir, DAU_DETAIL))
