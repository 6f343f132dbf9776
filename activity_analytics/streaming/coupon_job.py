"""Streaming alerts on devices that take coupons under several accounts within one hour."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import COLLECTOR_TZ
from ..functions.barrier import where_computed
from ..functions.localtime import local_date
from ..operators.coupons import coupon_alerts
from ..operators.launches import parse_event_logs
from ..schemas import COUPON_ALERT_SCHEMA, COUPON_EVENT_SCHEMA, column_names
from ..sources.batch_log import claim_output, read_batches, write_batch


class CouponAlertJob:
    """Keeps coupon events by local date under ``target/events`` and writes alerts to ``target/alerts``.

    A micro-batch stores its coupon events, then looks at the devices it holds again, over the dates
    that its events can affect. Its alerts are there when it ends. A late event can only add accounts to
    a window, so the alerts of all batches together give the final ones: the earliest time and the
    most accounts. Writes are keyed by batch id; a replayed micro-batch replaces its own.
    """

    def __init__(self, spark: SparkSession, target: str, tz: str = COLLECTOR_TZ):
        self.spark = spark
        self.target = target.rstrip("/")
        self.tz = tz

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of topic records (the ``foreachBatch`` function)."""
        actions = parse_event_logs(batch, keep=(), fields=("uid", "evid"), int_fields=())
        dated = actions.withColumn("log_date", local_date(F.col("ts"), self.tz))
        coupons = where_computed(dated, (F.col("evid") == "coupon") & F.col("uid").isNotNull() & F.col("log_date").isNotNull())
        write_batch(coupons.select(*column_names(COUPON_EVENT_SCHEMA)).distinct(), f"{self.target}/events", batch_id,
                    partition_by=["log_date"], batch_first=False)
        new = self._events().where(F.col("batch") == batch_id)
        touched = {date.fromisoformat(r[0]) for r in new.select("log_date").distinct().collect()}
        if not touched:
            return
        near = sorted({str(d + timedelta(days=k)) for d in touched for k in (-1, 0, 1)})
        known = self._events(near).where(F.col("batch") <= batch_id).join(new.select("mid").distinct(), "mid", "left_semi")
        write_batch(coupon_alerts(known, self.tz), f"{self.target}/alerts", batch_id)

    def _events(self, dates: list[str] | None = None) -> DataFrame:
        within = {"partition": "log_date", "values": dates} if dates else {}
        return read_batches(self.spark, f"{self.target}/events", COUPON_EVENT_SCHEMA, **within)

    def start(self, records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start the job on a stream of topic records; ``trigger`` defaults to every 5 seconds."""
        claim_output(self.spark, self.target, checkpoint)
        return (records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "5 seconds"})).start())

    def alerts(self) -> DataFrame:
        """One row per local date and device with an alert so far."""
        found = read_batches(self.spark, f"{self.target}/alerts", COUPON_ALERT_SCHEMA)
        return found.groupBy("log_date", "mid").agg(F.min("alert_ts").alias("alert_ts"), F.max("accounts").alias("accounts"))
