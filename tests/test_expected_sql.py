"""Every job that has a DuckDB statement returns the same rows as that statement."""

import importlib

import pytest

from backtrack.plans.expected_sql import expected_sql
from tests.compare import assert_same, duckdb_rows

MODULES = ["plans.backlog", "plans.cve", "plans.cycle", "plans.history", "plans.imports", "plans.reconcile",
           "plans.review", "plans.triage", "streaming.imports", "streaming.review"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(f"backtrack.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(expected_sql()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    rows = job(name)(spark, root).collect()
    assert_same(rows, duckdb_rows(root, expected_sql()[name]))
