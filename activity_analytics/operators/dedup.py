"""Keep the first launch of each (local date, device) and maintain the seen set.

Top-one-per-group uses ``row_number() == 1`` over ``(key, order)``. Spark plans
this with a partial ``WindowGroupLimit`` before the shuffle, so every map task
forwards at most one row per key: a device that sends a third of all launches
costs one row per task in the exchange, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DETAIL_COLUMNS, LAUNCH_TIE_BREAK, LAUNCH_TEXT_FIELDS

FIRST_LAUNCH_COLUMNS = (*LAUNCH_TEXT_FIELDS, "ts", "log_date", "log_hour")


def launch_order(first: Sequence[str] = (), ts_col: str = "ts",
                 tie_break: Sequence[str] = LAUNCH_TIE_BREAK) -> list[Column]:
    """Sort order that picks a launch: ``first`` columns, then earliest ts, then text fields ascending, nulls last."""
    return ([F.col(c).asc() for c in first] + [F.col(ts_col).asc()]
            + [F.col(c).asc_nulls_last() for c in tie_break])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (top one per group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_launch_per_day(dated: DataFrame) -> DataFrame:
    """Each device's earliest launch per local date; ties settled by the other fields."""
    first = earliest_per_key(dated, ("log_date", "mid"), launch_order())
    return first.select(*FIRST_LAUNCH_COLUMNS)


def drop_seen_devices(dated: DataFrame, seen: DataFrame) -> DataFrame:
    """Launches whose (log_date, mid) is not in the seen set. Launches are not deduplicated.

    No broadcast hint: the seen set grows with every day of traffic. Adaptive
    execution picks a broadcast join at run time while it is small and splits
    skewed partitions of a shuffled join otherwise.
    """
    return dated.join(seen.select("log_date", "mid"), ["log_date", "mid"], "left_anti")


def merge_seen_devices(seen: DataFrame, dated: DataFrame) -> DataFrame:
    """Distinct union of the seen set and the launches' (log_date, mid) pairs."""
    return seen.select("log_date", "mid").unionByName(dated.select("log_date", "mid")).distinct()


def rebuild_seen_devices(detail: DataFrame) -> DataFrame:
    """Seen set rebuilt as the distinct (logdate, mid) pairs of the detail table."""
    return detail.select(F.col("logdate").alias("log_date"), "mid").distinct()


def repair_detail_duplicates(detail: DataFrame) -> DataFrame:
    """Detail table with one row per (logdate, mid): the earliest, ties by text fields, then loghour."""
    order = launch_order() + [F.col("loghour").asc_nulls_last()]
    return earliest_per_key(detail, ("logdate", "mid"), order).select(*DETAIL_COLUMNS)


def first_arrival_per_day(dated: DataFrame, batch_col: str = "batch_start",
                          in_batch_dedup: bool = True,
                          tie_break: Sequence[str] = LAUNCH_TIE_BREAK) -> DataFrame:
    """Streaming dedup rule: a (log_date, mid) pair belongs to the first arrival batch holding it.

    With ``in_batch_dedup`` that batch's earliest launch is kept; without it every
    launch of the pair in that batch is kept (the job as originally wired). Ordering
    by the batch column first makes the result independent of how micro-batches
    group arrival windows.
    """
    if in_batch_dedup:
        return earliest_per_key(dated, ("log_date", "mid"), launch_order([batch_col], tie_break=tie_break))
    w = Window.partitionBy("log_date", "mid").orderBy(F.col(batch_col).asc())
    return dated.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")
