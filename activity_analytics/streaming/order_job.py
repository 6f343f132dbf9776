"""Daily orders, revenue and customers, kept current while orders arrive in any order of their dates."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..sources.batch_log import claim_output
from ..sources.day_store import DayStore

COUNTS = ("orders", "customers", "new_customers")
_CHANGE = "order_day int, customers bigint, new_customers bigint"


def customer_changes(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What a customer's further order days change in the daily counts; the state holds all its days so far.

    A day that is new to the customer adds one to its ``customers``. If it comes before all others, the
    customer is new on this day and no longer on the one that was first until now.
    """
    known = set(state.get[0]) if state.exists else set()
    days = set().union(*(part["order_day"] for part in parts)) - known
    if not days:
        return
    changes = {int(day): [1, 0] for day in days}
    first, before = min(days), min(known, default=None)
    if before is None or first < before:
        changes[first][1] = 1
        if before is not None:
            changes[before] = [0, -1]
    state.update((sorted(map(int, known | days)),))
    yield pd.DataFrame([(day, *change) for day, change in changes.items()], columns=["order_day", "customers", "new_customers"])


class OrderTotalsJob:
    """One stream that writes ``target/totals``, a table with one row per order date, in folders by month.

    Spark's state store keeps each customer's order days, so a micro-batch costs as much as the orders it
    holds and the months they fall in. Its changes are added to the totals of the batches before it and
    stored under its own id: a replayed micro-batch replaces what it wrote, and no order counts twice.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        # Amounts are added as decimals, whose sum does not depend on the order of arrival.
        self.totals = DayStore(spark, f"{self.target}/totals", "month", "order_date string, orders bigint, amount decimal(38,6), "
                               "customers bigint, new_customers bigint, month string")

    def process(self, changes: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of changes to the stored totals (the ``foreachBatch`` function)."""
        by_date = F.date_from_unix_date("order_day").cast("string")
        new = _summed(changes.withColumn("order_date", by_date)).withColumn("month", F.substring("order_date", 1, 7)).persist()
        try:
            months = [r[0] for r in new.select("month").distinct().collect()]
            if months:
                stored = self.totals.read(months, max_version=batch_id - 1)
                merged = _summed(stored.unionByName(new)).withColumn("month", F.substring("order_date", 1, 7))
                self.totals.write_days(merged.repartition("month"), version=batch_id)
        finally:
            new.unpersist()

    def start(self, orders: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start the job on a stream of orders; ``trigger`` defaults to every 5 seconds. Orders without a date are left out."""
        claim_output(self.spark, self.target, checkpoint)
        dated = orders.where("o_orderdate is not null").select(
            F.unix_date(F.col("o_orderdate").cast("date")).alias("order_day"), "o_custkey", F.col("o_totalprice").cast("decimal(38,6)").alias("amount"))
        customers = dated.where("o_custkey is not null").select("o_custkey", "order_day").groupBy("o_custkey").applyInPandasWithState(
            customer_changes, _CHANGE, "days array<int>", "append", GroupStateTimeout.NoTimeout)
        none = F.lit(0).cast("bigint")
        changes = dated.select("order_day", F.lit(1).cast("bigint").alias("orders"), "amount", none.alias("customers"), none.alias("new_customers")) \
            .unionByName(customers.withColumns({"orders": none, "amount": F.lit(None).cast("decimal(38,6)")}))
        return (changes.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "5 seconds"})).start())

    def daily_totals(self) -> DataFrame:
        """``order_date, orders, amount, customers, new_customers``; ``amount`` is null if no order of the date has a price."""
        return self.totals.read().select("order_date", "orders", F.col("amount").cast("double").alias("amount"), "customers", "new_customers")


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_date").agg(F.sum("amount").cast("decimal(38,6)").alias("amount"), *[F.sum(c).alias(c) for c in COUNTS])
