"""Keep a stored table of hourly active devices right when late launches change the detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DETAIL_COLUMNS, DETAIL_KEY
from ..operators.dedup import earliest_per_key, first_launch_per_day
from ..operators.launches import to_dau_detail
from ..sources.day_store import DayStore
from ..sources.staging import staged

HOURLY_SCHEMA = "logdate string, loghour string, devices bigint"


def hourly_store(spark: SparkSession, root: str) -> DayStore:
    """Hourly counts at ``root``, by ``logdate``."""
    return DayStore(spark, root, "logdate", HOURLY_SCHEMA)


def _counted_rows(detail: DataFrame) -> DataFrame:
    """The row by which each device and date is counted: the earliest, ties to the smallest hour."""
    return earliest_per_key(detail, DETAIL_KEY, [F.col("ts"), F.col("loghour")])


def load_hourly_counts(detail: DayStore, counts: DayStore) -> None:
    """Count all stored days once, before the first correction."""
    rows = _counted_rows(detail.read()).groupBy("logdate", "loghour").agg(F.count("*").alias("devices"))
    counts.write_days(rows, version=0)


def merge_and_correct(launches: DataFrame, detail: DayStore, counts: DayStore) -> DataFrame:
    """Store earlier launches in the detail table and move their devices between the stored hourly counts.

    ``launches`` are dated. Returns ``logdate, loghour, devices_before, entered, departed, devices_after`` for every
    hour that a device entered or departed; the same launches again return no rows.

    Both tables get the same new version, the counts first. Counts of a version that the detail
    table lacks come from a run that was interrupted, and are not read.
    """
    known = max((v for vs in detail.versions().values() for v in vs), default=0)
    found = to_dau_detail(first_launch_per_day(launches.where("log_date is not null")))
    stored = _counted_rows(detail.read()).select(*DETAIL_KEY, F.col("ts").alias("old_ts"), F.col("loghour").alias("old_hour"))
    earlier = F.col("old_ts").isNull() | (F.struct("ts", "loghour") < F.struct("old_ts", "old_hour"))
    moved = staged(found.join(stored, list(DETAIL_KEY), "left").where(earlier), "moved")

    changed = moved.where("old_hour is null or old_hour <> loghour")
    steps = changed.select("logdate", F.explode(F.array(
        F.struct(F.col("loghour").alias("hour"), F.lit(1).alias("entered"), F.lit(0).alias("departed")),
        F.struct(F.col("old_hour").alias("hour"), F.lit(0).alias("entered"), F.lit(1).alias("departed")))).alias("step"))
    sums = (steps.where("step.hour is not null").groupBy("logdate", F.col("step.hour").alias("loghour"))
            .agg(F.sum("step.entered").alias("entered"), F.sum("step.departed").alias("departed")))
    before = counts.read(max_version=known)
    corrections = staged(
        sums.join(before, ["logdate", "loghour"], "left").withColumn("devices_before", F.coalesce("devices", F.lit(0)))
        .select("logdate", "loghour", "devices_before", "entered", "departed",
                (F.col("devices_before") + F.col("entered") - F.col("departed")).alias("devices_after")), "corrections")

    days = [r[0] for r in moved.select("logdate").distinct().collect()]
    if days:
        version = max(detail.next_version(), known + 1)
        touched = before.where(F.col("logdate").isin(days))
        same = touched.join(corrections, ["logdate", "loghour"], "left_anti")
        counts.write_days(same.unionByName(corrections.select("logdate", "loghour", F.col("devices_after").alias("devices"))), version)
        kept = detail.read(days).join(moved.select(*DETAIL_KEY), list(DETAIL_KEY), "left_anti")
        detail.write_days(kept.unionByName(moved.select(*DETAIL_COLUMNS)), version)
    return corrections
