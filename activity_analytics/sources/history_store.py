"""A stored history of devices that launches can be added to at any time, late ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import STATE_FIELDS, device_periods, hourly_changes, one_launch_per_instant
from .day_store import DayStore
from .staging import staged

DAY_MS = 86_400_000
# Days since 1970 that get a folder of their own; launches with a ts before or after share the first or the last one.
LAST_DAY = 40_000
# Folders of the history table. Only those of devices with new launches are written anew.
SHARDS = 64

_STATE = ", ".join(f"{f} string" for f in STATE_FIELDS)


class DeviceHistory:
    """Three tables below ``root``.

    ``launches`` holds one launch per device and instant, and ``changes`` those that may start a period, both
    by day. ``periods`` is the history itself. Adding launches rewrites the days they fall on and the periods of
    their devices' shards. A launch in the middle of a period may split it, which is why the launches are
    kept. One job at a time may add; after an interrupted run the same launches are added again.
    """

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.launches = DayStore(spark, f"{root}/launches", "day", f"mid string, ts bigint, {_STATE}, day string")
        self.changes = DayStore(spark, f"{root}/changes", "day", f"mid string, ts bigint, {_STATE}, day string")
        self.periods = DayStore(spark, f"{root}/periods", "shard",
                                f"mid string, valid_from bigint, valid_to bigint, {_STATE}, shard string")

    def add(self, launches: DataFrame) -> None:
        """Add ``launches(mid, ts, uid, area, os, ch, vs)``; those without a device or time, or stored already, change nothing."""
        usable = launches.where("mid is not null and ts is not null")
        new = staged(_by_day(one_launch_per_instant(usable)), "new-launches")
        days = [r[0] for r in new.select("day").distinct().collect()]
        if not days:
            return
        merged = one_launch_per_instant(self.launches.read(days).unionByName(new))
        self.launches.write_days(_by_day(merged).hint("rebalance", "day"), days=days)
        self.changes.write_days(_by_day(hourly_changes(self.launches.read(days).drop("day"))).hint("rebalance", "day"), days=days)
        shards = [r[0] for r in new.select(_shard()).distinct().collect()]
        touched = self.changes.read().drop("day").where(_shard().isin(shards))
        self.periods.write_days(device_periods(touched).withColumn("shard", _shard()).hint("rebalance", "shard"), days=shards)

    def read(self) -> DataFrame:
        """One row per device and period."""
        return self.periods.read().drop("shard")


def _by_day(launches: DataFrame) -> DataFrame:
    day = F.floor(F.col("ts") / DAY_MS)
    return launches.withColumn("day", F.greatest(F.lit(0), F.least(F.lit(LAST_DAY), day)).cast("string"))


def _shard():
    return F.pmod(F.xxhash64("mid"), F.lit(SHARDS)).cast("string")
