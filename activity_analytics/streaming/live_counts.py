"""Streaming jobs built on Structured Streaming's own state store.

* :func:`start_any_row_dedup` keeps one launch per (log_date, mid) with
  ``dropDuplicates``: cheap, exact for daily totals, but the kept launch is
  whichever arrived first in its micro-batch, so its hour may differ from the
  earliest launch.
* :func:`start_daily_active` maintains live distinct-device counts per local date
  (dedup state, then a count per date) and rewrites the small result table after
  every micro-batch.

Neither uses a watermark: like the original job, a launch of any age counts for
its own date, so state grows with the number of (date, device) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import COLLECTOR_TZ
from ..operators.launches import dated_launches


def any_row_dedup(records: DataFrame, tz: str = COLLECTOR_TZ) -> DataFrame:
    """One launch per (log_date, mid) over the stream: ``log_date, mid, ts, log_hour``."""
    dated = dated_launches(records, tz, keep=(), fields=("mid",))
    return dated.select("log_date", "mid", "ts", "log_hour").dropDuplicates(["log_date", "mid"])


def start_any_row_dedup(records: DataFrame, output: str, checkpoint: str, tz: str = COLLECTOR_TZ,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append deduplicated launches to Parquet at ``output``; the file sink commits each batch exactly once."""
    return (any_row_dedup(records, tz).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", output)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def daily_active_counts(records: DataFrame, tz: str = COLLECTOR_TZ) -> DataFrame:
    """Streaming distinct devices per local date: dedup state on (log_date, mid), then a count per date."""
    dated = dated_launches(records, tz, keep=(), fields=("mid",))
    return (dated.select("log_date", "mid").dropDuplicates(["log_date", "mid"])
            .groupBy("log_date").agg(F.count(F.lit(1)).alias("dau")))


def start_daily_active(records: DataFrame, output: str, checkpoint: str, tz: str = COLLECTOR_TZ,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep ``output`` equal to the current per-date counts, replaced after each micro-batch."""
    def publish(counts: DataFrame, batch_id: int) -> None:
        """Replace the published counts with the current ones."""
        counts.write.mode("overwrite").parquet(output)

    return (daily_active_counts(records, tz).writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def start_record_passthrough(records: DataFrame, output: str, checkpoint: str, topic: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Deliver each record of ``topic`` (position and raw text) to Parquet exactly once."""
    picked = records.where(F.col("topic") == topic).select("topic_partition", "topic_offset", "value")
    return (picked.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", output)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
