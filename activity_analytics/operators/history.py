"""Periods during which a device's user, region, system, channel and version stayed the same.

The periods are found in two steps, so that no task sorts all launches of a busy device: first the
launches of each device and hour are reduced to those that start an hour or change a field, then
these few are compared across hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE_FIELDS = ("uid", "area", "os", "ch", "vs")
HOUR_MS = 3_600_000


def one_launch_per_instant(launches: DataFrame) -> DataFrame:
    """``mid, ts`` and the state fields: of a device's launches with equal ``ts``, the first by these fields, nulls last."""
    order = F.struct(*[x for f in STATE_FIELDS for x in (F.col(f).isNull().alias(f"no_{f}"), F.col(f).alias(f))])
    first = launches.groupBy("mid", "ts").agg(F.min(order).alias("state"))
    return first.select("mid", "ts", *[F.col("state")[f].alias(f) for f in STATE_FIELDS])


def _changes(launches: DataFrame, within: list) -> DataFrame:
    """Launches that are the first of their group or differ from the one before."""
    state, before = F.struct(*STATE_FIELDS), F.lag(F.struct(*STATE_FIELDS)).over(Window.partitionBy(*within).orderBy("ts"))
    marked = launches.withColumn("_changed", before.isNull() | ~before.eqNullSafe(state))
    return marked.where("_changed").drop("_changed")


def hourly_changes(launches: DataFrame) -> DataFrame:
    """The ``launches`` (one per instant) that come first in their hour or change a field."""
    return _changes(launches, ["mid", F.floor(F.col("ts") / HOUR_MS)])


def device_periods(changes: DataFrame) -> DataFrame:
    """``mid, valid_from, valid_to`` and the state fields per period, from the :func:`hourly_changes` of whole devices.

    ``valid_to`` is the start of the device's next period, null for its last. A state that returns starts another period.
    """
    starts = _changes(changes, ["mid"])
    following = F.lead("ts").over(Window.partitionBy("mid").orderBy("ts"))
    return starts.select("mid", F.col("ts").alias("valid_from"), following.alias("valid_to"), *STATE_FIELDS)
