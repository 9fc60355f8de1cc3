"""Backport series, dependency walks and live deliveries by hand cases. All data is made up."""

import os

from backtrack.operators.graph import reachable
from backtrack.plans.review import apply_review_decisions
from backtrack.plans.series import branch_series
from backtrack.sources.store import scratch_tables
from backtrack.streaming.imports import live_backlog


def test_a_series_ends_at_settled_commits_and_survives_cycles(spark):
    sha = lambda n: f"{n:012d}{'f' * 28}"
    chain = [(sha(i), sha(i + 1)) for i in range(3000)]
    # 5000 and 5001 need each other; 2999 leads into them
    edges = spark.createDataFrame([*chain, (sha(2999), sha(5000)), (sha(5000), sha(5001)), (sha(5001), sha(5000))], "src string, dst string")
    open_ = spark.createDataFrame([("a", sha(0)), ("b", sha(0)), ("b", sha(2998)), ("c", sha(10))], "branch string, sha string")
    settled = spark.createDataFrame([("b", f"{7:012d}"), ("b", f"{5001:012d}"), ("c", f"{10:012d}")], "branch string, key string")
    found = {}
    for r in branch_series(open_, edges, settled).collect():
        found.setdefault(r.branch, {})[int(r.sha[:12])] = r.open_fix
    assert found == {
        "a": {i: i == 0 for i in [*range(3001), 5000, 5001]},
        "b": {i: i in (0, 2998) for i in [*range(7), 2998, 2999, 3000, 5000]}}


def test_reachable_without_edges(spark):
    seeds = spark.createDataFrame([("a", 1)], "label string, node long")
    with scratch_tables(spark, "test") as write:
        assert [tuple(r) for r in reachable(seeds, spark.createDataFrame([], "src long, dst long"), write).collect()] == [("a", 1)]
