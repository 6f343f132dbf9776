"""Streaming ingest of the event topic into a typed event table partitioned by local date.

Each micro-batch binds event records to typed actions, writes them under
``events/batch=<id>/log_date=<date>`` (late records land in their own date) and
quarantines unusable records under ``rejects/batch=<id>``. Writes are keyed by the
batch id, so a replayed micro-batch replaces its failed attempt: no record is
lost or written twice across restarts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..config import COLLECTOR_TZ, EVENT_TOPIC
from ..operators.binding import REASON, rejected, usable
from ..operators.launches import bind_events, with_log_date_hour
from ..schemas import EVENT_TABLE_SCHEMA, REJECT_SCHEMA
from ..sources.batch_log import claim_output, read_batches, write_batch

EVENT_COLUMNS = ("topic_partition", "topic_offset", "mid", "uid", "appid", "area", "os", "type", "evid", "pgid",
                 "npgid", "itemid", "ts", "log_date", "log_hour")


class EventStreamJob:
    """Event-table ingest writing under ``target/events`` and ``target/rejects``."""

    def __init__(self, spark: SparkSession, target: str, tz: str = COLLECTOR_TZ, topic: str = EVENT_TOPIC):
        self.spark = spark
        self.target = target.rstrip("/")
        self.tz = tz
        self.topic = topic

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of topic records (the ``foreachBatch`` function)."""
        bound = bind_events(batch, keep=("topic_partition", "topic_offset", "value"), topic=self.topic)
        bound = bound.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            events = with_log_date_hour(usable(bound).drop("value"), self.tz).select(*EVENT_COLUMNS)
            write_batch(events, f"{self.target}/events", batch_id, partition_by=["log_date"])
            write_batch(rejected(bound).select("topic_partition", "topic_offset", "value", REASON),
                        f"{self.target}/rejects", batch_id)
        finally:
            bound.unpersist()

    def start(self, records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start the ingest on a stream of topic records; ``trigger`` defaults to every 5 seconds."""
        claim_output(self.spark, self.target, checkpoint)
        return (records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "5 seconds"})).start())

    def events(self) -> DataFrame:
        """Typed actions of all committed batches with their local date and hour."""
        return read_batches(self.spark, f"{self.target}/events", EVENT_TABLE_SCHEMA).select(*EVENT_COLUMNS)

    def rejects(self) -> DataFrame:
        """Event-topic records that were not valid actions, with the reason."""
        return read_batches(self.spark, f"{self.target}/rejects", REJECT_SCHEMA)
