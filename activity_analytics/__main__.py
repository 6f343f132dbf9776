"""Command line for the package's jobs: ``python -m activity_analytics <job> [options]``.

Streaming jobs run until stopped (or, with ``--available-now``, until the input
present at start is processed); batch jobs run once. Paths may be any
Hadoop-compatible location; on a cluster the checkpoint folder must be shared.
"""

from __future__ import annotations

import argparse

from .config import COLLECTOR_TZ, EVENT_TOPIC, STARTUP_TOPIC


def _stream_trigger(args) -> dict:
    return {"availableNow": True} if args.available_now else {"processingTime": args.trigger}


def topic_of(args) -> str:
    """The topic a job reads: the one given, else the job's own."""
    return args.topic or (EVENT_TOPIC if args.job == "event-stream" else STARTUP_TOPIC)


def _records(spark, args):
    from .sources.topic import read_kafka_topic, read_record_stream
    if args.source.startswith("kafka:"):
        return read_kafka_topic(spark, args.source[len("kafka:"):], topic_of(args), args.starting_offsets,
                                args.max_offsets_per_trigger)
    return read_record_stream(spark, args.source, max_files_per_trigger=args.max_files_per_trigger)


def run(args) -> None:
    """Run the job named by ``args.job`` with the parsed options."""
    from .session import build_session
    spark = build_session(f"activity-analytics-{args.job}")
    if args.job == "dau-stream":
        from .streaming.dau_job import DauStreamJob
        job = DauStreamJob(spark, args.target, args.tz, args.rule, topic_of(args))
        job.seed(spark.read.parquet(args.seen) if args.seen else None,
                 spark.read.parquet(args.detail) if args.detail else None)
        job.start(_records(spark, args), args.checkpoint, _stream_trigger(args)).awaitTermination()
    elif args.job == "compact-stream-detail":
        from .streaming.dau_job import DauStreamJob
        DauStreamJob(spark, args.target, args.tz, args.rule).compact_detail()
    elif args.job == "event-stream":
        from .streaming.event_job import EventStreamJob
        job = EventStreamJob(spark, args.target, args.tz, topic_of(args))
        job.start(_records(spark, args), args.checkpoint, _stream_trigger(args)).awaitTermination()
    elif args.job == "collect-stream":
        from .sources.topic import read_upload_stream
        from .streaming.collector_job import CollectorStreamJob
        job = CollectorStreamJob(spark, args.target, args.tz, args.publish_to)
        uploads = read_upload_stream(spark, args.source, args.max_files_per_trigger)
        job.start(uploads, args.checkpoint, _stream_trigger(args)).awaitTermination()
    elif args.job == "uploads-to-daily-active":
        from .sources.topic import read_upload_stream
        from .streaming.upload_job import UploadJob
        job = UploadJob(spark, args.target, args.tz, args.publish_to)
        uploads = read_upload_stream(spark, args.source, args.max_files_per_trigger)
        if args.available_now:
            job.run_available(uploads, args.checkpoint, args.max_files_per_trigger)
        else:
            job.start(uploads, args.checkpoint, _stream_trigger(args), args.max_files_per_trigger)
            spark.streams.awaitAnyTermination()
    elif args.job == "collect":
        from .plans.batch_jobs import CollectorOutputs, run_collector
        run_collector(spark.read.parquet(args.source), CollectorOutputs(args.target, args.publish_to), args.tz)
    elif args.job == "dau-batch":
        from .plans import batch_jobs
        batch_jobs.run_dau_batch(spark.read.parquet(args.source), batch_jobs.detail_store(spark, args.detail),
                                 batch_jobs.seen_store(spark, args.seen), args.quarantine, args.tz, topic_of(args))
    elif args.job == "archive-backfill":
        from .plans import batch_jobs
        batch_jobs.run_archive_backfill(spark.read.parquet(args.source), batch_jobs.detail_store(spark, args.detail),
                                        batch_jobs.seen_store(spark, args.seen), args.quarantine, args.tz)
    elif args.job == "repair-detail":
        from .plans import batch_jobs
        batch_jobs.repair_detail(batch_jobs.detail_store(spark, args.detail))
    elif args.job == "compact-detail":
        from .plans import batch_jobs
        batch_jobs.compact_closed_days(batch_jobs.detail_store(spark, args.detail))
    elif args.job == "rebuild-seen":
        from .plans import batch_jobs
        detail = batch_jobs.detail_store(spark, args.detail).read()
        batch_jobs.rebuild_seen(spark, batch_jobs.seen_store(spark, args.seen), detail)


def parser() -> argparse.ArgumentParser:
    """Command-line options shared by all jobs."""
    p = argparse.ArgumentParser(prog="python -m activity_analytics", description=__doc__)
    p.add_argument("job", choices=["dau-stream", "compact-stream-detail", "event-stream", "collect-stream", "uploads-to-daily-active",
                                   "collect", "dau-batch",
                                   "archive-backfill", "repair-detail", "compact-detail", "rebuild-seen"])
    p.add_argument("--source", help="input: Parquet folder or glob, or kafka:<bootstrap servers> for streams")
    p.add_argument("--topic", help=f"topic to read (default {EVENT_TOPIC} for event-stream, else {STARTUP_TOPIC})")
    p.add_argument("--max-offsets-per-trigger", type=int, help="cap on records per micro-batch for a Kafka source")
    p.add_argument("--publish-to", help="Kafka bootstrap servers that the collectors send logs to, instead of topic folders")
    p.add_argument("--starting-offsets", default="latest", help="Kafka start position for a fresh checkpoint")
    p.add_argument("--target", help="output folder of a streaming job or the batch collector")
    p.add_argument("--checkpoint", help="streaming checkpoint folder; keep it with its target")
    p.add_argument("--detail", help="detail table folder (day-versioned store), or a Parquet table to seed from")
    p.add_argument("--seen", help="seen set folder (day-versioned store), or a Parquet table to seed from")
    p.add_argument("--quarantine", help="folder for records that could not be used")
    p.add_argument("--tz", default=COLLECTOR_TZ, help="time zone of the local calendar")
    p.add_argument("--rule", default="first_window", choices=["first_window", "first_window_all", "earliest"],
                   help="launch that the daily-active stream keeps: the earliest of the first arrival window, all of "
                        "that window, or the earliest however late it arrives")
    p.add_argument("--trigger", default="5 seconds", help="micro-batch interval")
    p.add_argument("--available-now", action="store_true", help="process the input present at start, then stop")
    p.add_argument("--max-files-per-trigger", type=int, help="cap on files per micro-batch for file sources")
    return p


if __name__ == "__main__":
    run(parser().parse_args())
