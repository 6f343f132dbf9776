"""Sale details: order lines joined to their orders and customers, whichever arrives first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.batch_log import claim_output

SALE_COLUMNS = ("order_id", "line_number", "item_id", "customer_id", "segment", "order_date", "quantity", "amount")


class SaleDetailJob:
    """Two streams below one ``target`` folder.

    Lines and orders meet in a stream-stream join. It has no watermark: a line waits in the state
    store for its order, and an order for further lines, for any time. Customers are stored as
    they arrive. They only add an attribute and are looked up when the table is read, so that a
    sale is not held back until its customer is known.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")

    def start(self, lines: DataFrame, orders: DataFrame, customers: DataFrame, checkpoint: str,
              trigger: dict | None = None) -> list[StreamingQuery]:
        """Start both streams; ``trigger`` defaults to every 5 seconds."""
        claim_output(self.spark, self.target, checkpoint)
        price = F.col("l_extendedprice") * (1 - F.col("l_discount"))
        sales = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).select(
            F.col("l_orderkey").alias("order_id"), F.col("l_linenumber").cast("int").alias("line_number"),
            F.col("l_partkey").alias("item_id"), F.col("o_custkey").alias("customer_id"),
            F.col("o_orderdate").cast("date").cast("string").alias("order_date"),
            F.col("l_quantity").cast("double").alias("quantity"), price.cast("double").alias("amount"))
        known = customers.select(F.col("c_custkey").alias("customer_id"), F.col("c_mktsegment").alias("segment"))
        return [rows.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
                .trigger(**(trigger or {"processingTime": "5 seconds"})).start(f"{self.target}/{name}")
                for name, rows in (("sales", sales), ("customers", known))]

    def sale_detail(self) -> DataFrame:
        """One row per line whose order has arrived; ``segment`` is null for an unknown customer."""
        customers = self.spark.read.schema("customer_id bigint, segment string").parquet(f"{self.target}/customers")
        sales = self.spark.read.parquet(f"{self.target}/sales")
        return sales.join(customers.dropDuplicates(["customer_id"]), "customer_id", "left").select(*SALE_COLUMNS)
