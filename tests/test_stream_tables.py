"""Streaming jobs whose tables must not depend on the order of arrival, on micro-batches or on stops."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from activity_analytics.operators.coupons import coupon_alerts
from activity_analytics.plans import stream_queries_sql
from activity_analytics.streaming.coupon_job import CouponAlertJob
from activity_analytics.streaming.order_job import OrderTotalsJob
from tests.collector_reference import classify
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

AVAILABLE_NOW = {"availableNow": True}
DETAIL = ("mid", "uid", "appid", "area", "os", "ch", "type", "vs")
HOUR = 3_600_000


def write_part(table: pa.Table, folder, number: int) -> None:
    """Add a file that a stream takes after the files with lower numbers."""
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/part-{number:03d}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_000_000 + number * 10, 1_000_000 + number * 10))


def text(value) -> str | None:
    return value if isinstance(value, str) else None if isinstance(value, (bool, dict, list)) or value is None else str(value)


def earliest_launches(uploads: list[dict]) -> list[tuple]:
    launches = defaultdict(list)
    for r in uploads:
        c = classify(r["upload_id"], r["body"], r["received_ms"])
        if c["reason"] is None and c["topic"] == "app_startup" and text(c["stamped"].get("mid")) is not None:
            fields = [text(c["stamped"].get(f)) for f in DETAIL]
            order = (r["received_ms"], [(f is None, f or "") for f in fields[1:]])
            hour = f"{(r['received_ms'] // HOUR + 8) % 24:02d}"
            launches[c["log_date"], fields[0]].append((order, (*fields, c["log_date"], hour, r["received_ms"])))
    return [min(found)[1] for found in launches.values()]


def coupons() -> list[tuple]:
    """Made-up coupon events: a few devices and accounts, over two local midnights."""
    rng = random.Random(4)
    start = 1_710_000_000_000
    return [(f"mid_{rng.randrange(4)}", f"u{rng.randrange(5)}", start + rng.randrange(36 * HOUR // 60_000) * 60_000) for _ in range(400)] \
        + [("edge", "a", start), ("edge", "b", start + 1), ("edge", "c", start + HOUR), ("full", "a", start), ("full", "b", start), ("full", "c", start + HOUR - 1)]


def alerts_by_hand(events: list[tuple]) -> list[tuple]:
    found = defaultdict(list)
    for mid, _, ts in events:
        accounts = len({u for m, u, t in events if m == mid and ts - HOUR < t <= ts})
        if accounts >= 3:
            found[str(pa.scalar(ts + 8 * HOUR, pa.timestamp("ms")).as_py().date()), mid].append((ts, accounts))
    return [(*key, min(t for t, _ in v), max(n for _, n in v)) for key, v in found.items()]


def test_coupon_alerts_equal_plain_counts(spark):
    events = coupons()
    expected = alerts_by_hand(events)
    assert any(r[1] == "full" for r in expected) and not any(r[1] == "edge" for r in expected)
    found = coupon_alerts(spark.createDataFrame(events * 2, "mid string, uid string, ts long"))
    assert_same_rows([tuple(r) for r in found.collect()], expected, "alerts")


def test_coupon_alerts_do_not_depend_on_arrival(spark, tmp_path):
    events = coupons()
    random.Random(9).shuffle(events)
    job = CouponAlertJob(spark, str(tmp_path))
    for k in range(4):
        part = events[k * 110:(k + 1) * 110]
        rows = [("app_event", 0, n, None, f'{{"mid":"{m}","uid":"{u}","evid":"coupon","ts":{t}}}') for n, (m, u, t) in enumerate(part)]
        rows += [("app_event", 0, 999, None, '{"mid":"a","uid":"u","evid":"click","ts":1}'), ("app_event", 0, 999, None, "{")]
        batch = spark.createDataFrame(rows, "topic string, topic_partition int, topic_offset long, append_time timestamp, value string")
        job.process(batch, k)
        assert_same_rows([tuple(r) for r in job.alerts().collect()], alerts_by_hand(events[:(k + 1) * 110]), f"after batch {k}")
    job.process(batch, 3)
    assert_same_rows([tuple(r) for r in job.alerts().collect()], alerts_by_hand(events), "after a repeated batch")


def test_late_orders_correct_the_stored_totals(spark, tmp_path):
    orders = pq.read_table(f"{data_dir('odd')}/orders.parquet").slice(0, 3000)
    order = list(range(orders.num_rows))
    random.Random(6).shuffle(order)
    folder, target, checkpoint = (str(tmp_path / n) for n in ("orders", "target", "checkpoint"))
    job = OrderTotalsJob(spark, target)

    def run(process) -> None:
        stream = spark.readStream.schema(spark.read.parquet(folder).schema).option("maxFilesPerTrigger", 1).parquet(folder)
        job.process = process
        job.start(stream, checkpoint, AVAILABLE_NOW).awaitTermination()

    def stopped(changes, batch_id) -> None:
        written(changes, batch_id)
        raise OSError("injected failure")

    written = job.process
    for k in range(3):
        write_part(orders.take(order[k * 1000:(k + 1) * 1000]), folder, k)
        if k == 1:
            with pytest.raises(StreamingQueryException):
                run(stopped)
        run(written)
    write_part(orders, tmp_path / "all", 0)
    os.rename(tmp_path / "all" / "part-000.parquet", tmp_path / "all" / "orders.parquet")
    assert_same_rows([tuple(r) for r in job.daily_totals().collect()],
                     duckdb_rows(stream_queries_sql.ORDER_TOTALS_STREAM_SQL, str(tmp_path / "all")), "totals")
