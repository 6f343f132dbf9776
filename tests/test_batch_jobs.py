"""Batch jobs that write: rebuild from the topic and backfill from the archive, run twice."""

from __future__ import annotations

from activity_analytics.plans import batch_jobs, collector_queries_sql, table_jobs_sql
from activity_analytics.plans.topic_metrics_sql import BOUND_LAUNCHES_SQL
from tests.conftest import assert_same_rows, data_dir, duckdb_rows


def _stores(spark, tmp_path, folder, seed_detail=True, seed_seen=True):
    detail = batch_jobs.detail_store(spark, str(tmp_path / "detail"))
    seen = batch_jobs.seen_store(spark, str(tmp_path / "seen"))
    if seed_detail:
        detail.write_days(spark.read.parquet(f"{folder}/dau_detail.parquet"))
    if seed_seen:
        batch_jobs.load_seen(seen, spark.read.parquet(f"{folder}/seen_devices.parquet"))
    return detail, seen


def test_dau_batch_upserts_merges_and_is_idempotent(spark, tmp_path):
    folder = data_dir("sf0.01")
    records = spark.read.parquet(f"{folder}/topic_records.parquet")
    detail, seen = _stores(spark, tmp_path, folder)
    batch_jobs.run_dau_batch(records, detail, seen, str(tmp_path / "quarantine"))
    new_rows = table_jobs_sql.DAU_BATCH_FROM_TOPIC_SQL
    expected_detail = duckdb_rows(
        f"SELECT * FROM dau_detail d WHERE NOT EXISTS (SELECT 1 FROM ({new_rows}) n WHERE n.logdate = d.logdate "
        f"AND n.mid = d.mid) UNION ALL SELECT * FROM ({new_rows})", folder)
    assert_same_rows([tuple(r) for r in detail.read().collect()], expected_detail, "detail")
    expected_seen = duckdb_rows(f"SELECT log_date, mid FROM seen_devices UNION SELECT logdate, mid FROM ({new_rows})",
                                folder)
    assert_same_rows([tuple(r) for r in seen.read().collect()], expected_seen, "seen")
    rejects = duckdb_rows(f"WITH {BOUND_LAUNCHES_SQL} SELECT count(*) FROM bound_launches "
                          "WHERE bad_json OR mid IS NULL OR ts IS NULL", folder)[0][0]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == rejects

    detail_versions, seen_versions = detail.latest(), seen.latest()
    again = batch_jobs.run_dau_batch(records, detail, seen, str(tmp_path / "quarantine2"))
    assert again.count() == 0
    assert_same_rows([tuple(r) for r in detail.read().collect()], expected_detail, "detail after rerun")
    assert seen.latest() == seen_versions and detail.latest() == detail_versions


def test_archive_backfill_replaces_rebuilt_days(spark, tmp_path):
    folder = data_dir("odd")
    lines = spark.read.parquet(f"{folder}/archive_lines.parquet")
    detail, seen = _stores(spark, tmp_path, folder, seed_seen=False)
    before = {r.logdate for r in detail.read().select("logdate").distinct().collect()}
    batch_jobs.run_archive_backfill(lines, detail, seen, str(tmp_path / "quarantine"))
    rebuilt = duckdb_rows(collector_queries_sql.DAU_BACKFILL_FROM_ARCHIVE_SQL, folder)
    rebuilt_days = {r[8] for r in rebuilt}
    kept = duckdb_rows("SELECT * FROM dau_detail WHERE logdate NOT IN (SELECT logdate FROM (" +
                       collector_queries_sql.DAU_BACKFILL_FROM_ARCHIVE_SQL + "))", folder)
    assert_same_rows([tuple(r) for r in detail.read().collect()], kept + rebuilt, "detail")
    assert before - rebuilt_days, "some stored days are outside the archive and must stay"
    assert_same_rows([tuple(r) for r in seen.read().collect()], sorted({(r[8], r[0]) for r in rebuilt}), "seen")


def test_rebuild_seen_empties_days_missing_from_detail(spark, tmp_path):
    seen = batch_jobs.seen_store(spark, str(tmp_path / "seen"))
    batch_jobs.load_seen(seen, spark.createDataFrame([("2024-01-01", "m1"), ("2024-01-02", "m2"), ("2024-01-02", "m9")],
                                                     "log_date string, mid string"))
    detail = spark.createDataFrame([("m2", None, None, None, None, None, None, None, "2024-01-02", "00", 5),
                                    ("m3", None, None, None, None, None, None, None, "2024-01-03", "01", 6)],
                                   "mid string, uid string, appid string, area string, os string, ch string, "
                                   "type string, vs string, logdate string, loghour string, ts bigint")
    rebuilt = batch_jobs.rebuild_seen(spark, seen, detail)
    assert sorted(tuple(r) for r in rebuilt.collect()) == [("2024-01-02", "m2"), ("2024-01-03", "m3")]
    assert sorted(tuple(r) for r in seen.read().collect()) == [("2024-01-02", "m2"), ("2024-01-03", "m3")]


def test_collector_rerun_replaces_its_output(spark, tmp_path):
    uploads = spark.read.parquet(f"{data_dir('sf0.001')}/uploads.parquet")
    out = batch_jobs.CollectorOutputs(str(tmp_path / "run"))
    batch_jobs.run_collector(uploads, out)
    first = (spark.read.parquet(out.collected).count(), spark.read.text(out.archive).count(),
             spark.read.text(out.topics).count(), spark.read.parquet(out.quarantine).count())
    batch_jobs.run_collector(uploads, out)
    second = (spark.read.parquet(out.collected).count(), spark.read.text(out.archive).count(),
              spark.read.text(out.topics).count(), spark.read.parquet(out.quarantine).count())
    assert first == second and first[0] + first[3] == uploads.count() and first[0] == first[1] == first[2]
