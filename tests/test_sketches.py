"""Approximate jobs checked against exact counts within their stated bounds."""

import duckdb

import sql_check
from blotter.plans import summaries
from blotter.plans.common import CURRENT_INCIDENTS_SQL


def _exact(data_dir, sql):
    return sql_check.duck(data_dir).execute(CURRENT_INCIDENTS_SQL + sql).fetchall()


def test_lag_quantiles_within_rank_tolerance(spark, sf001):
    lags = _exact(
        sf001,
        """, l AS (SELECT primary_type, (epoch(updated_ts) - epoch(ts)) / 86400.0 AS lag
                FROM current WHERE ts IS NOT NULL AND updated_ts IS NOT NULL)
        SELECT primary_type, list(lag ORDER BY lag) FROM l GROUP BY primary_type""",
    )
    got = {r.primary_type: r for r in summaries.report_lag_quantiles(spark, sf001).collect()}
    assert set(got) == {t for t, _ in lags}
    for t, values in lags:
        n = len(values)
        assert got[t].n == n
        for q, v in [(0.5, got[t].p50_days), (0.9, got[t].p90_days)]:
            ranks = [i for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks, (t, q, v)
            target = q * n
            assert min(abs(i + 1 - target) for i in ranks) <= 0.01 * n + 1, (t, q)


def test_duckdb_available():
    assert duckdb.__version__
