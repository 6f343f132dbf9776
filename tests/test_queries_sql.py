"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from activity_analytics.plans import (collector_queries, collector_queries_sql, detail_metrics, detail_metrics_sql,
                                      device_queries, device_queries_sql, stored_sets, stored_sets_sql,
                                      table_jobs, table_jobs_sql, topic_metrics, topic_metrics_sql)
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

PAIRS = [(topic_metrics, topic_metrics_sql), (detail_metrics, detail_metrics_sql), (table_jobs, table_jobs_sql),
         (collector_queries, collector_queries_sql), (device_queries, device_queries_sql),
         (stored_sets, stored_sets_sql)]


def _cases(pairs):
    for module, sql_module in pairs:
        for name in sorted(vars(module)):
            sql = getattr(sql_module, f"{name.upper()}_SQL", None)
            if not name.startswith("_") and callable(getattr(module, name)) and sql:
                yield pytest.param(getattr(module, name), sql, id=name)


BATCH_CASES = list(_cases(PAIRS))


def test_every_batch_query_has_a_case():
    assert len(BATCH_CASES) >= 35


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", BATCH_CASES)
def test_batch_query_matches_sql(spark, query, sql, folder):
    got = [tuple(r) for r in query(spark, data_dir(folder)).collect()]
    assert_same_rows(got, duckdb_rows(sql, data_dir(folder)), query.__name__)


@pytest.mark.parametrize("query,exact_sql,value_col", [
    (topic_metrics.approx_daily_active, topic_metrics_sql.EXACT_DAILY_ACTIVE_SQL, "approx_dau"),
    (topic_metrics.approx_daily_active_by_area, topic_metrics_sql.EXACT_DAILY_ACTIVE_BY_AREA_SQL, "approx_devices"),
])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approximate_counts_within_bound(spark, query, exact_sql, value_col, folder):
    got = query(spark, data_dir(folder)).collect()
    exact = {tuple(r[:-1]): r[-1] for r in duckdb_rows(exact_sql, data_dir(folder))}
    approx = {tuple(r[:-1]): r[value_col] for r in got}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(2, 0.05 * n), (key, approx[key], n)
