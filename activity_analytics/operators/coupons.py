"""Devices that take coupons under several accounts within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import COLLECTOR_TZ
from ..functions.localtime import local_date

WINDOW_MS = 3_600_000
ALERT_ACCOUNTS = 3


def coupon_alerts(events: DataFrame, tz: str = COLLECTOR_TZ, width_ms: int = WINDOW_MS,
                  least_accounts: int = ALERT_ACCOUNTS) -> DataFrame:
    """``log_date, mid, alert_ts, accounts`` for coupon events ``mid, uid, ts``.

    An event's window holds the device's events of the last ``width_ms``, its own time included. A device
    has a row for each local date with a window of ``least_accounts`` accounts or more: the time of
    the first such event, and the most accounts in one window.

    An account counts from each of its events on for ``width_ms``. Overlapping times of an account are joined,
    and the accounts at any moment are a running sum of starts and ends. Each date is computed alone, with
    the events that reach into it, so a busy device is split by dates.
    """
    reach = F.array_distinct(F.array(local_date(F.col("ts"), tz), local_date(F.col("ts") + width_ms - 1, tz)))
    placed = (events.select("mid", "uid", "ts").distinct().withColumn("own", local_date(F.col("ts"), tz))
              .withColumn("log_date", F.explode(reach)).where("log_date is not null"))
    account = Window.partitionBy("log_date", "mid", "uid").orderBy("ts")
    gap = F.lit(width_ms)
    spans = placed.select("log_date", "mid", "ts", (F.col("own") == F.col("log_date")).alias("own"),
                          F.coalesce(F.col("ts") - F.lag("ts").over(account) >= gap, F.lit(True)).alias("starts"),
                          F.coalesce(F.lead("ts").over(account) - F.col("ts") >= gap, F.lit(True)).alias("ends"))
    begin = F.struct(F.col("ts").alias("at"), F.col("starts").cast("int").alias("change"), "own")
    end = F.struct((F.col("ts") + gap).alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("own"))
    changes = spans.select("log_date", "mid", F.inline(F.when(F.col("ends"), F.array(begin, end)).otherwise(F.array(begin))))
    # Equal times are peers in a range frame: all changes of a moment count for its events.
    moment = Window.partitionBy("log_date", "mid").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = changes.withColumn("accounts", F.sum("change").over(moment)).where(F.col("own") & (F.col("accounts") >= least_accounts))
    return counted.groupBy("log_date", "mid").agg(F.min("at").alias("alert_ts"), F.max("accounts").alias("accounts"))
