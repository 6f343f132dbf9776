"""The seen set as a table stored in buckets, so that a join with it moves only the other side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("log_date", "mid")


class SeenTable:
    """``log_date, mid`` pairs below ``path``, in ``buckets`` buckets by their hash.

    The folder holds the rows; ``name`` is how the session's catalog knows them. A session
    with another catalog opens the same folder again with the same number of buckets. Choose
    it so that a bucket of the largest expected set fits a task, as it can't change later, and not
    below ``spark.sql.shuffle.partitions``: Spark deals a table of fewer buckets out anew.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int):
        self.spark, self.name, self.buckets = spark, name, buckets
        keys, folder = ", ".join(KEYS), path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` (log_date STRING, mid STRING) USING parquet "
                  f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{folder}'")

    def read(self) -> DataFrame:
        """All stored pairs."""
        return self.spark.table(f"`{self.name}`")

    def unseen(self, dated: DataFrame) -> DataFrame:
        """Distinct ``log_date, mid`` pairs of ``dated`` that are not stored; pairs with a null are left out."""
        pairs = dated.select(*KEYS).where("log_date is not null and mid is not null").distinct()
        return pairs.join(self.read(), list(KEYS), "left_anti")

    def add(self, dated: DataFrame) -> None:
        """Store the pairs of ``dated`` that are new, one file per bucket. A repeated call adds nothing."""
        self.unseen(dated).repartition(self.buckets, *KEYS).write.insertInto(f"`{self.name}`")
        self.spark.catalog.refreshTable(f"`{self.name}`")

    def growth(self, dated: DataFrame) -> DataFrame:
        """``log_date, stored, added`` for each date: pairs stored now, and those that ``add(dated)`` would add."""
        both = self.read().withColumn("new", F.lit(False)).unionByName(self.unseen(dated).withColumn("new", F.lit(True)))
        return both.groupBy("log_date").agg(F.count_if(~F.col("new")).alias("stored"), F.count_if("new").alias("added"))
