"""Stored sets of active devices: exact bitmaps per date, and sketches of bounded size per date and area.

Both answer questions about any dates from the stored sets alone. Adding launches
rewrites only the dates they fall on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batch_log import read_batches, write_batch
from .day_store import DayStore
from .staging import staged

# Devices in one bitmap page.
PAGE = 32768
# Entries of a sketch, as a power of two: counts deviate by about 0.8 percent (one standard deviation).
SKETCH_POWER = 14


class ActiveDeviceSets:
    """Exact sets of devices per local date, as pages of bitmaps.

    ``root/numbers`` gives every device a number that never changes, ``root/days`` holds a bit for each
    device active on a date. One job at a time may add to a store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.numbers_root = f"{root.rstrip('/')}/numbers"
        self.days = DayStore(spark, f"{root.rstrip('/')}/days", "log_date", "log_date string, page bigint, devices binary")

    def _numbers(self) -> DataFrame:
        return read_batches(self.spark, self.numbers_root, "mid string, number bigint")

    def add(self, active: DataFrame) -> None:
        """Add ``active(log_date, mid)``; pairs that are stored already change nothing."""
        pairs = staged(active.select("log_date", "mid").where("log_date is not null and mid is not null").distinct(), "active")
        last = self._numbers().agg(F.max("number"), F.max("batch")).first()
        start, run = ((last[0] // PAGE + 1) * PAGE, last[1] + 1) if last[0] is not None else (0, 0)
        new = pairs.select("mid").distinct().join(self._numbers().select("mid"), "mid", "left_anti")
        write_batch(new.select("mid", (F.monotonically_increasing_id() + start).alias("number")), self.numbers_root, run)
        pages = (pairs.join(self._numbers(), "mid").groupBy("log_date", F.expr("bitmap_bucket_number(number)").alias("page"))
                 .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(number))").alias("devices")))
        dates = [r[0] for r in pairs.select("log_date").distinct().collect()]
        merged = self.days.read(dates).unionByName(pages).groupBy("log_date", "page").agg(F.expr("bitmap_or_agg(devices)").alias("devices"))
        self.days.write_days(merged, days=dates)

    def count(self, dates: Sequence[str]) -> int:
        """Distinct devices active on at least one of ``dates``."""
        pages = self.days.read(dates).groupBy("page").agg(F.expr("bitmap_count(bitmap_or_agg(devices))").alias("n"))
        return pages.agg(F.sum("n")).first()[0] or 0

    def trailing(self, widths: Sequence[int] = (1, 7, 30)) -> DataFrame:
        """``log_date, active_<width>...``: per stored date, devices active in the ``width`` days up to it."""
        stored = self.days.read()
        back = stored.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(max(widths) - 1))))
        reached = back.withColumn("log_date", F.date_add(F.col("log_date").cast("date"), F.col("back")).cast("string"))
        within = reached.join(stored.select("log_date").distinct(), "log_date", "left_semi")
        unions = within.groupBy("log_date", "page").agg(
            *(F.expr(f"bitmap_count(bitmap_or_agg(devices) FILTER (WHERE back < {w}))").alias(f"active_{w}") for w in widths))
        return unions.groupBy("log_date").agg(*(F.sum(f"active_{w}").alias(f"active_{w}") for w in widths))


class AreaSketches:
    """One theta sketch of active devices per local date and area."""

    def __init__(self, spark: SparkSession, root: str):
        self.days = DayStore(spark, root, "log_date", "log_date string, area string, devices binary")

    def add(self, launches: DataFrame) -> None:
        """Add ``launches(log_date, area, mid)``; devices that were added before change nothing."""
        new = staged(launches.where("log_date is not null").groupBy("log_date", "area")
                     .agg(F.expr(f"theta_sketch_agg(mid, {SKETCH_POWER})").alias("devices")), "sketches")
        dates = [r[0] for r in new.select("log_date").distinct().collect()]
        merged = self.days.read(dates).unionByName(new).groupBy("log_date", "area") \
            .agg(F.expr(f"theta_union_agg(devices, {SKETCH_POWER})").alias("devices"))
        self.days.write_days(merged, days=dates)

    def estimate(self, dates: Sequence[str], areas: Sequence[str] | None = None) -> int:
        """About how many devices were active on any of ``dates`` in any of ``areas`` (all, if not given)."""
        rows = self.days.read(dates)
        rows = rows if areas is None else rows.where(F.col("area").isin(list(areas)))
        return rows.agg(F.expr(f"theta_sketch_estimate(theta_union_agg(devices, {SKETCH_POWER}))")).first()[0] or 0

    def returns(self, most_days: int = 7) -> DataFrame:
        """``log_date, area, days_later, devices, returned``: devices of an area, and those active there again later."""
        first = self.days.read().withColumn("days_later", F.explode(F.sequence(F.lit(1), F.lit(most_days)))) \
            .withColumn("later", F.date_add(F.col("log_date").cast("date"), F.col("days_later")).cast("string"))
        then = self.days.read().select(F.col("log_date").alias("then"), F.col("area").alias("there"), F.col("devices").alias("back"))
        both = first.join(then, (F.col("later") == F.col("then")) & F.col("area").eqNullSafe(F.col("there")))
        return both.select("log_date", "area", "days_later", F.expr("theta_sketch_estimate(devices)").alias("devices"),
                           F.expr("theta_sketch_estimate(theta_intersection(devices, back))").alias("returned"))
