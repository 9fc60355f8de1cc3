"""Approximate reports stay within their stated tolerances of the exact answers."""

import math

import pytest

from backtrack.plans.backlog import approx_backlog_age_quantiles, approx_distinct_open_shas
from backtrack.plans.review import approx_decision_latency
from backtrack.plans.triage import approx_hot_files
from tests.compare import duckdb_rows

AGES = """
SELECT branch, (epoch_us(TIMESTAMP '2027-01-05 00:00:00') - epoch_us(created)) / 86400e6 AS age
FROM fix_ledger WHERE NOT done
"""


def within_rank(values, got, q):
    """``got`` is one of ``values`` whose rank lies within 1% of n of ceil(q * n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    tol = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got) < 1e-9]
    return any(abs(r - target) <= tol for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_open_shas_within_5_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = dict(duckdb_rows(root, "SELECT subsys, count(DISTINCT sha) FROM fix_ledger WHERE NOT done GROUP BY 1"))
    for r in approx_distinct_open_shas(spark, root).collect():
        assert abs(r.approx_shas - exact[r.subsys]) <= 0.05 * exact[r.subsys]


def test_age_quantiles_within_rank_tolerance(spark, sf01):
    ages = {}
    for b, a in duckdb_rows(sf01, AGES):
        ages.setdefault(b, []).append(a)
    for r in approx_backlog_age_quantiles(spark, sf01).collect():
        assert r.n == len(ages[r.branch])
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            assert within_rank(ages[r.branch], v, q)


def test_decision_latency_within_rank_tolerance(spark, sf01):
    rows = duckdb_rows(sf01, """
        WITH d AS (SELECT DISTINCT * FROM review_decisions),
        y AS (SELECT fix_id, min(answered_at) AS t FROM d
              WHERE upper(regexp_replace(answer, '^\\s+|\\s+$', '', 'g')) = 'Y' GROUP BY fix_id)
        SELECT f.branch, (epoch_us(y.t) - epoch_us(f.created)) / 3600e6 FROM fix_ledger f JOIN y ON y.fix_id = f.id
    """)
    lat = {}
    for b, h in rows:
        lat.setdefault(b, []).append(h)
    for r in approx_decision_latency(spark, sf01).collect():
        assert r.n == len(lat[r.branch])
        assert within_rank(lat[r.branch], r.median_hours, 0.5)


def test_hot_files_within_tolerance(spark, sf01):
    exact = dict(duckdb_rows(sf01, """
        WITH c AS (SELECT DISTINCT ON (sha) sha, files FROM commit_log),
        m AS (SELECT f.id, count(c.sha) AS n, min(c.sha) AS one FROM fix_ledger f
              LEFT JOIN c ON starts_with(c.sha, lower(f.sha)) WHERE NOT f.done GROUP BY f.id)
        SELECT file, count(*) FROM m JOIN (SELECT sha, unnest(files) AS file FROM c) x ON x.sha = m.one AND m.n = 1
        GROUP BY file
    """))
    n = sum(exact.values())
    got = {r.file: r.approx_count for r in approx_hot_files(spark, sf01).collect()}
    assert len(got) <= 20
    for f, c in got.items():
        assert abs(c - exact[f]) <= 0.005 * n
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    for f, c in exact.items():
        if c > twentieth + 0.01 * n:
            assert f in got
