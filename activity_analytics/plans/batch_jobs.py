"""Batch jobs that write: the collector, detail-table maintenance and seen-set rebuilds.

Every job takes its output locations as arguments and writes only there. Jobs
that feed several outputs from one computation persist it once and unpersist it
when done; a lost executor only means its cached blocks are recomputed from the
(deterministic) plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import COLLECTOR_TZ, DETAIL_COLUMNS, STARTUP_TOPIC
from ..operators import archive as archive_ops
from ..operators import collector, dedup
from ..operators.binding import rejected, usable
from ..operators.launches import (bind_events, bind_launches, dated_only, to_dau_detail, undated_only,
                                  with_log_date_hour)
from ..schemas import DETAIL_SCHEMA, SEEN_SCHEMA
from ..session import new_work_dir
from ..sources import files
from ..sources.day_store import DayStore


@dataclass(frozen=True)
class CollectorOutputs:
    """Folders written by the batch collector, and the Kafka servers to publish to instead of topic folders."""
    root: str
    kafka: str | None = None

    @property
    def collected(self) -> str:
        return f"{self.root}/collected"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def topics(self) -> str:
        return f"{self.root}/topics"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def write_whole(rows: DataFrame, path: str) -> None:
    """Replace everything at ``path``, whatever overwrite mode the session sets."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def run_collector(uploads: DataFrame, out: CollectorOutputs, tz: str = COLLECTOR_TZ) -> None:
    """Decode, stamp and route every upload; archive and publish accepted logs and quarantine the rest.

    A run owns its output folder and overwrites it, so rerunning a failed run
    replaces its partial output instead of adding to it.
    """
    classified = collector.classify_uploads(uploads, tz).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = collector.collected(classified)
        write_whole(accepted, out.collected)
        files.archive_raw_logs(accepted, out.archive, mode="overwrite")
        if out.kafka:
            files.publish_to_kafka(accepted, out.kafka)
        else:
            files.publish_by_topic(accepted, out.topics, mode="overwrite")
        write_whole(collector.quarantined(classified), out.quarantine)
    finally:
        classified.unpersist()


def detail_store(spark: SparkSession, root: str) -> DayStore:
    """The detail table at ``root``: day partitions by ``logdate``, replaced by new versions."""
    return DayStore(spark, root, "logdate", DETAIL_SCHEMA)


def seen_store(spark: SparkSession, root: str) -> DayStore:
    """The seen set at ``root``: day partitions by ``log_date``, replaced by new versions."""
    return DayStore(spark, root, "log_date", SEEN_SCHEMA)


def load_seen(store: DayStore, seen: DataFrame) -> None:
    """Store a seen set; repeated pairs are stored once, since a seen set is a set."""
    store.write_days(seen.select("log_date", "mid").distinct())


def upsert_detail(store: DayStore, new_rows: DataFrame) -> DataFrame:
    """Merge ``new_rows`` into the detail table on (logdate, mid); rewrite only the days they touch.

    Stored rows whose key has a new row are dropped, duplicates included; other
    rows stay as they are. Writing the same rows again gives the same table.
    Returns the table as it reads after the upsert.
    """
    new_rows = new_rows.select(*DETAIL_COLUMNS).where("logdate is not null").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r[0] for r in new_rows.select("logdate").distinct().collect()]
        if days:
            old = store.read(days)
            kept = old.join(new_rows.select("logdate", "mid").distinct(), ["logdate", "mid"], "left_anti")
            store.write_days(kept.unionByName(new_rows), days=days)
    finally:
        new_rows.unpersist()
    return store.read()


def merge_seen(store: DayStore, dated: DataFrame) -> DataFrame:
    """Add launches' (log_date, mid) pairs to the stored seen set as a distinct union."""
    pairs = dated.select("log_date", "mid").where("log_date is not null").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r[0] for r in pairs.select("log_date").distinct().collect()]
        if days:
            store.write_days(dedup.merge_seen_devices(store.read(days), pairs), days=days)
    finally:
        pairs.unpersist()
    return store.read()


def rebuild_seen(spark: SparkSession, store: DayStore, detail: DataFrame) -> DataFrame:
    """Replace the stored seen set with the detail table's distinct pairs.

    Days the detail table does not hold get an empty new version.
    """
    pairs = dedup.rebuild_seen_devices(detail)
    stale = sorted(set(store.latest()) - {r[0] for r in pairs.select("log_date").distinct().collect()})
    version = store.next_version()
    store.write_days(pairs, version=version)
    if stale:
        for day in stale:
            empty_path = f"{store.root}/{store.day_col}={day}/version={version}"
            spark.createDataFrame([], "mid string").write.mode("overwrite").parquet(empty_path)
    return store.read()


def repair_detail(store: DayStore) -> DataFrame:
    """Keep only the earliest row of each (logdate, mid); rewrite only the days that held duplicates."""
    table = store.read()
    dup_days = [r[0] for r in table.groupBy("logdate", "mid").count().where(F.col("count") > 1)
                .select("logdate").distinct().collect()]
    if dup_days:
        store.write_days(dedup.repair_detail_duplicates(store.read(dup_days)), days=dup_days)
    return store.read()


def compact_closed_days(store: DayStore, target_rows_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite closed days (all but the newest) that are spread over too many files; leave the newest day alone.

    The number of files a day needs follows its row count (one count per day
    reaches the driver), so a very large day is still written by many tasks in
    parallel. Days already in as few files as they need are not rewritten, so a
    second run changes nothing.
    """
    latest = store.latest()
    if len(latest) > 1:
        newest = max(latest)
        closed = sorted(d for d in latest if d < newest)
        file_counts = store.files(closed)
        rows = store.read(closed)
        per_day = {r[0]: r[1] for r in rows.groupBy(store.day_col).count().collect()}
        needed = {d: max(1, -(-n // target_rows_per_file)) for d, n in per_day.items()}
        crowded = sorted(d for d, n in needed.items() if file_counts.get((d, latest[d]), 0) > n)
        if crowded:
            rows = rows.where(F.col(store.day_col).isin(crowded))
            spread_key = F.xxhash64(*[F.col(c) for c in rows.columns])
            limit = F.create_map(*[x for d in crowded for x in (F.lit(d), F.lit(needed[d]))])
            bucketed = rows.withColumn("_file", F.pmod(spread_key, F.element_at(limit, F.col(store.day_col))))
            store.write_days(bucketed.repartition(sum(needed[d] for d in crowded), store.day_col, "_file")
                             .drop("_file"), days=crowded)
    return store.read()


def dau_batch_from_topic(bound: DataFrame, seen: DataFrame, tz: str = COLLECTOR_TZ) -> DataFrame:
    """First launches per (log_date, mid) over bound topic records for pairs not yet in the seen set, as detail rows.

    The top-one selection runs before the anti join: they commute, since the join
    removes whole groups, and the selection reduces a busy device's launches before
    anything is shuffled by device.
    """
    dated = dated_only(with_log_date_hour(usable(bound), tz))
    return to_dau_detail(dedup.drop_seen_devices(dedup.first_launch_per_day(dated), seen))


def run_dau_batch(records: DataFrame, detail: DayStore, seen: DayStore, quarantine: str,
                  tz: str = COLLECTOR_TZ, topic: str = STARTUP_TOPIC) -> DataFrame:
    """Batch rebuild from the topic: upsert new first launches, add their pairs to the seen set, quarantine rejects.

    Returns the new first launches, read from the shared work folder they were written
    to before the stores changed. Rerunning it is safe: the stores are upserted
    idempotently and the quarantine folder is overwritten.
    """
    spark = records.sparkSession
    bound = bind_launches(records, keep=("topic_partition", "topic_offset", "value"), topic=topic)
    found = new_work_dir(spark, "first_launches")
    write_whole(dau_batch_from_topic(bound, seen.read(), tz), found)
    rows = spark.read.schema(DETAIL_SCHEMA).parquet(found)
    upsert_detail(detail, rows)
    merge_seen(seen, rows.select(F.col("logdate").alias("log_date"), "mid"))
    refused = rejected(bound).unionByName(undated_only(with_log_date_hour(usable(bound), tz)), allowMissingColumns=True)
    write_whole(refused.select("topic_partition", "topic_offset", "value", "reason"), quarantine)
    return rows


def run_archive_backfill(lines: DataFrame, detail: DayStore, seen: DayStore, quarantine: str,
                         tz: str = COLLECTOR_TZ) -> DataFrame:
    """Rebuild detail days and their seen pairs from the archive; overwrite only the rebuilt dates.

    Returns the rebuilt days as stored.
    """
    rows = archive_ops.first_launches_from_archive(lines, tz).where("logdate is not null").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r[0] for r in rows.select("logdate").distinct().collect()]
        detail.write_days(rows, days=days)
        seen.write_days(rows.select(F.col("logdate").alias("log_date"), "mid").distinct())
        write_whole(archive_ops.archive_rejects(lines), quarantine)
    finally:
        rows.unpersist()
    return detail.read(days)


def run_archive_replay(lines: DataFrame, out: str, quarantine: str, tz: str = COLLECTOR_TZ) -> DataFrame:
    """Write the archive's usable lines as typed logs (by local date) and quarantine the rest; return the logs."""
    bound = archive_ops.bind_archive_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed = archive_ops.replay_bound(bound, tz)
        typed.write.mode("overwrite").partitionBy("log_date").parquet(out)
        archive_ops.rejects_bound(bound).write.mode("overwrite").parquet(quarantine)
    finally:
        bound.unpersist()
    # The written schema keeps log_date as text when the folders are read back.
    return lines.sparkSession.read.schema(typed.schema).parquet(out).select(*archive_ops.REPLAY_COLUMNS)


def run_event_parse(records: DataFrame, out: str, quarantine: str) -> DataFrame:
    """Write the event topic's valid actions and quarantine the rest with a reason; return the actions."""
    bound = bind_events(records, keep=("topic_partition", "topic_offset", "value")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        usable(bound).drop("value").write.mode("overwrite").parquet(out)
        rejected(bound).select("topic_partition", "topic_offset", "value", "reason") \
            .write.mode("overwrite").parquet(quarantine)
    finally:
        bound.unpersist()
    return records.sparkSession.read.parquet(out)
