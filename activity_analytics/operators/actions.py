"""Metrics over in-app actions (the event topic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import EVENT_TOPIC, STARTUP_TOPIC


def daily_event_counts(dated_events: DataFrame) -> DataFrame:
    """Actions and distinct acting devices per (local date, action name); a null name is its own group."""
    return dated_events.groupBy("log_date", "evid").agg(F.count(F.lit(1)).alias("events"),
                                                        F.countDistinct("mid").alias("devices"))


def page_transition_counts(events: DataFrame) -> DataFrame:
    """Page-to-next-page transitions with both pages known, and the distinct devices making them."""
    pairs = events.where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
    return pairs.groupBy("pgid", "npgid").agg(F.count(F.lit(1)).alias("transitions"),
                                              F.countDistinct("mid").alias("devices"))


def top_items_per_day(dated_events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most actions per local date, ties by smaller item id; ranks 1..k without gaps."""
    counts = (dated_events.where(F.col("itemid").isNotNull())
              .groupBy("log_date", "itemid").agg(F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("log_date").orderBy(F.col("events").desc(), F.col("itemid").asc())
    ranked = counts.withColumn("item_rank", F.row_number().over(w)).where(F.col("item_rank") <= k)
    return ranked.select("log_date", F.col("item_rank").cast("int"), "itemid", "events")


def device_day_summary(dated_logs: DataFrame) -> DataFrame:
    """Launches and actions per (local date, device), from usable logs of both topics; either can be 0."""
    return dated_logs.groupBy("log_date", "mid").agg(F.count_if(F.col("topic") == STARTUP_TOPIC).alias("launches"),
                                                     F.count_if(F.col("topic") == EVENT_TOPIC).alias("events"))
