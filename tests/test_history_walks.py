"""Walks over made-up histories against plain recursion, and the room that their tables take."""

import random
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest

from backtrack.operators import graph

COMMITS = "sha STRING, parents ARRAY<STRING>"
TAGS = "tag STRING, sha STRING, tag_ts TIMESTAMP_NTZ"
START = datetime(2026, 1, 1)


def history(seed):
    """Chains with forks and merges; some parents are missing or named twice."""
    rng, parents = random.Random(seed), {}
    for i in range(150):
        first = i - 1 if rng.random() < 0.8 else rng.randrange(-1, max(i, 1))
        more = [rng.randrange(i)] if i and rng.random() < 0.15 else []
        parents[f"c{i}"] = [f"c{p}" for p in [first, *more]] if rng.random() < 0.97 else ["gone", f"c{first}", f"c{first}"]
    tags = [(f"v{n}", f"c{rng.randrange(160)}", START + timedelta(days=rng.randrange(9))) for n in range(12)]
    return parents, tags


@pytest.mark.parametrize("seed", [1, 2])
def test_release_of_each_commit_whatever_the_shape_of_history(spark, seed):
    parents, tags = history(seed)
    want = dict.fromkeys(parents, "no tag yet")
    for tag, at, _ in sorted(tags, key=lambda t: (t[2], t[0]), reverse=True):
        todo = [at]
        seen = set()
        while todo:
            if (sha := todo.pop()) in parents and sha not in seen:
                seen.add(sha)
                want[sha] = tag
                todo += parents[sha]
    rows = graph.containing_tag(spark.createDataFrame(list(parents.items()), COMMITS), spark.createDataFrame(tags, TAGS)).collect()
    assert len(rows) == len(parents) and {r.sha: r.tag for r in rows} == want


@pytest.mark.parametrize("walk", ["tags", "generations"])
def test_tables_of_a_walk_hold_numbers_and_grow_with_history(spark, monkeypatch, walk):
    written, scratch = [], graph.scratch_tables

    @contextmanager
    def counted(session, label):
        with scratch(session, label) as write:
            yield lambda df: written.append(write(df)) or written[-1]
            # Read while the tables are there.
            rows.extend((t.count(), any(f.dataType.simpleString() == "string" for f in t.schema)) for t in written)

    rows, n = [], 400
    monkeypatch.setattr(graph, "scratch_tables", counted)
    commits = spark.createDataFrame([(f"c{i}", [f"c{i - 1}"]) for i in range(n)], COMMITS)
    if walk == "tags":
        graph.containing_tag(commits, spark.createDataFrame([("v1", f"c{n - 1}", START)], TAGS)).collect()
    else:
        graph.commit_generation(commits).collect()
    assert sum(hashes for _, hashes in rows) == 1
    assert sum(count for count, _ in rows) <= 10 * n
