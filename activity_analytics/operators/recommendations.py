"""Product recommendations from what devices use together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.staging import staged

# Likeness of two products that exactly the same devices used.
FULL_LIKENESS = 1_000_000


def item_likeness(used: DataFrame) -> DataFrame:
    """``itemid, other, likeness`` for products of ``used(mid, itemid)`` that some device used both of.

    Likeness is the share of devices that used both among those that used either, in
    millionths, rounded down. Every product is also paired with itself.
    ``used`` has no repeated rows. Pairs are counted before they are shuffled, so their number
    follows the catalogue, not the devices.
    """
    second = used.select("mid", F.col("itemid").alias("other"))
    both = used.join(second, "mid").where("itemid <= other").groupBy("itemid", "other").agg(F.count(F.lit(1)).alias("both"))
    users = both.where("itemid = other").select("itemid", F.col("both").alias("users"))
    known = both.join(users, "itemid").join(users.toDF("other", "other_users"), "other")
    likeness = F.expr(f"{FULL_LIKENESS} * both div (users + other_users - both)").alias("likeness")
    once = known.select("itemid", "other", likeness)
    return once.union(once.where("itemid <> other").select("other", "itemid", "likeness"))


def item_recommendations(actions: DataFrame, k: int = 10) -> DataFrame:
    """``mid, item_rank, itemid, score``: up to ``k`` products per device that it has not used.

    ``actions``: ``mid, itemid``; rows without a product are ignored and repeats change nothing.
    A product's score is the sum of its likeness to each product that the device used; ties go to the
    smaller ``itemid``. A device that used every product it could be given has no row.
    """
    used = staged(actions.where("itemid is not null").select("mid", "itemid").distinct(), "used-items").repartition("mid")
    scored = used.join(item_likeness(used), "itemid").groupBy("mid", "other").agg(
        F.sum("likeness").alias("score"), F.bool_or(F.col("itemid") == F.col("other")).alias("own"))
    best = Window.partitionBy("mid").orderBy(F.col("score").desc(), "other")
    ranked = scored.where("not own and score > 0").withColumn("item_rank", F.row_number().over(best))
    return ranked.where(F.col("item_rank") <= k).select("mid", "item_rank", F.col("other").alias("itemid"), "score")
