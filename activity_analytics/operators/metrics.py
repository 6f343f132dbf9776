"""Daily and hourly active-device metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import COLLECTOR_TZ
from ..functions.localtime import local_date, local_hour


def daily_active(detail: DataFrame) -> DataFrame:
    """Distinct devices per date of the detail table: ``logdate, dau``."""
    return detail.groupBy("logdate").agg(F.countDistinct("mid").alias("dau"))


def running_total(counts: DataFrame, date_col: str, hour_col: str,
                  count_col: str = "first_seen", total_col: str = "dau_so_far") -> DataFrame:
    """Add the running sum of ``count_col`` over each date's hours in order (at most 24 rows per date)."""
    w = (Window.partitionBy(date_col).orderBy(hour_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn(total_col, F.sum(count_col).over(w))


def hourly_split(first_rows: DataFrame, date_col: str = "log_date", hour_col: str = "log_hour") -> DataFrame:
    """``date, hour, first_seen, dau_so_far`` from one row per counted (date, device)."""
    counts = first_rows.groupBy(date_col, hour_col).agg(F.count(F.lit(1)).alias("first_seen"))
    return running_total(counts, date_col, hour_col)


def hourly_active(detail: DataFrame) -> DataFrame:
    """DAU by hour from the detail table: each (logdate, mid) counts once, in the hour of its earliest row."""
    first = (detail.groupBy("logdate", "mid")
             .agg(F.min(F.struct("ts", "loghour")).alias("_first"))
             .select("logdate", F.col("_first.loghour").alias("loghour")))
    return hourly_split(first, "logdate", "loghour")


def hourly_active_from_launches(launches: DataFrame, tz: str = COLLECTOR_TZ) -> DataFrame:
    """DAU by hour from valid launches (``mid, ts``), days and hours taken in ``tz``.

    Only the hour of a device's first launch matters, and launches tied on ts share
    their hour, so a hash aggregate of ``min(ts)`` per (date, device) replaces the
    full top-one selection; partial aggregation collapses hot devices map-side.
    """
    first = (launches.withColumn("log_date", local_date(F.col("ts"), tz))
             .groupBy("log_date", "mid").agg(F.min("ts").alias("ts"))
             .withColumn("log_hour", local_hour(F.col("ts"), tz)))
    return hourly_split(first)


def daily_active_from_launches(dated: DataFrame) -> DataFrame:
    """Distinct devices per local date among launches: ``log_date, dau``."""
    return dated.groupBy("log_date").agg(F.countDistinct("mid").alias("dau"))


def daily_active_by(first_launches: DataFrame, dimension: str) -> DataFrame:
    """Devices per (log_date, dimension value of each device's first launch); null is its own group."""
    return first_launches.groupBy("log_date", dimension).agg(F.count(F.lit(1)).alias("devices"))


def daily_active_uids(dated: DataFrame) -> DataFrame:
    """Distinct non-null user ids and distinct devices per local date."""
    return dated.groupBy("log_date").agg(F.countDistinct("uid").alias("users"),
                                         F.countDistinct("mid").alias("devices"))


def hourly_launches(dated: DataFrame) -> DataFrame:
    """All launches and all distinct launching devices per local hour."""
    return dated.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("launches"),
                                                     F.countDistinct("mid").alias("devices"))


def _with_cohort(dated: DataFrame, seen: DataFrame) -> DataFrame:
    """``log_date, mid, cohort_date`` once per device and active date.

    ``cohort_date`` is the date of the device's first launch, or null if the seen set
    held the device earlier. Launches are reduced to one row per device and date first.
    """
    pairs = dated.select("log_date", "mid").distinct()
    earliest_seen = seen.groupBy("mid").agg(F.min("log_date").alias("_seen_first"))
    first = F.min("log_date").over(Window.partitionBy("mid"))
    unseen = F.col("_seen_first").isNull() | (F.col("_seen_first") >= F.col("_first"))
    return (pairs.withColumn("_first", first).join(earliest_seen, "mid", "left")
            .select("log_date", "mid", F.when(unseen, F.col("_first")).alias("cohort_date")))


def new_devices_per_day(dated: DataFrame, seen: DataFrame) -> DataFrame:
    """Per local date: devices whose first launch falls on it and that the seen set held on no earlier date."""
    return _with_cohort(dated, seen).groupBy("log_date").agg(
        F.count_if(F.col("log_date") == F.col("cohort_date")).alias("new_devices"))


def late_records(dated: DataFrame, tz: str = COLLECTOR_TZ) -> DataFrame:
    """Per local date: launches, those appended after the date ended (in ``tz``), and the largest delay."""
    append_ms = F.unix_millis("append_time")
    late = (local_date(append_ms, tz) > F.col("log_date")).cast("bigint")
    return dated.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("launches"),
        F.sum(late).alias("late"),
        F.max(append_ms - F.col("ts")).alias("max_delay_ms"),
    )


# Relative standard deviation asked of the HyperLogLog++ sketch. 1% keeps a 5%
# error bound about five standard deviations away, with a few KB per group.
APPROX_RSD = 0.01


def approx_daily_active(dated: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct devices per local date from mergeable HyperLogLog++ sketches."""
    return dated.groupBy("log_date").agg(F.approx_count_distinct("mid", rsd).alias("approx_dau"))


def approx_daily_active_by_area(dated: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct devices per (local date, area)."""
    return dated.groupBy("log_date", "area").agg(F.approx_count_distinct("mid", rsd).alias("approx_devices"))


def device_retention(dated: DataFrame, seen: DataFrame, after_days=(1, 7)) -> DataFrame:
    """Per cohort date: new devices (as in :func:`new_devices_per_day`) and how many launch again N days later."""
    gap = F.datediff(F.to_date("log_date"), F.to_date("cohort_date"))
    gaps = _with_cohort(dated, seen).where("cohort_date is not null").select("cohort_date", gap.alias("_gap"))
    return gaps.groupBy(F.col("cohort_date").alias("log_date")).agg(
        F.count_if(F.col("_gap") == 0).alias("cohort_devices"),
        *[F.count_if(F.col("_gap") == n).alias(f"returned_day_{n}") for n in after_days])


def weekly_active(dated: DataFrame) -> DataFrame:
    """Distinct devices per ISO week of the local date: ``week_start`` (the Monday), ``devices``."""
    week = F.date_trunc("week", F.to_date("log_date")).cast("date").cast("string")
    return dated.groupBy(week.alias("week_start")).agg(F.countDistinct("mid").alias("devices"))


def monthly_active(detail: DataFrame) -> DataFrame:
    """Distinct devices per calendar month of the detail table's local dates: ``month`` (yyyy-MM), ``devices``."""
    return (detail.groupBy(F.substring("logdate", 1, 7).alias("month"))
            .agg(F.countDistinct("mid").alias("devices")))
