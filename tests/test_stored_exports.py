"""Stored tree evidence and release labels, blacklists and digests, against full runs. All data is made up."""

import random

import pytest
from pyspark.sql import functions as F

from backtrack.operators import graph, trees
from backtrack.operators.release_labels import first_releases, label_history
from backtrack.operators.tree_store import take_in_tree
from backtrack.plans import publish, triage
from backtrack.plans.history import release_changes
from backtrack.plans.reconcile import missing_fixes_scan, prune_ledger, tree_changes
from backtrack.schemas import TREE_LINES
from backtrack.sources.store import LedgerStore
from backtrack.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_only_changed_files_are_parsed(spark, tmp_path):
    a, b, c = ("a" * 12, "b" * 12, "c" * 12)
    files = {("m", "patches.x/1"): [f"Git-commit: {a}"], ("m", "patches.x/2"): [f"Git-commit: {a}", "text"],
             ("m", "blacklist.conf"): [f"{b} # no"], ("n", "patches.x/1"): [f"Git-commit: {c}"], ("n", "README"): [a]}

    def tree(files):
        return spark.createDataFrame([("source", ref, path, n, x) for (ref, path), xs in files.items()
                                      for n, x in enumerate(xs, 1)], TREE_LINES)

    store = str(tmp_path / "trees")
    assert rows(tree_changes(spark, tree(files), store)) == [
        ("m", a, 0, 2, False, False), ("m", b, 0, 0, False, True), ("n", c, 0, 1, False, False)]
    files["m", "patches.x/2"] = ["text", f"Git-commit: {b}"]
    files["n", "README"] = [b]
    del files["n", "patches.x/1"]
    assert rows(tree_changes(spark, tree(files), store)) == [
        ("m", a, 2, 1, False, False), ("m", b, 0, 1, True, True), ("n", c, 1, 0, False, False)]
    assert rows(LedgerStore(spark, store).report("parsed")) == [("m", "patches.x/2")]
    assert rows(tree_changes(spark, tree(files), store)) == []
    assert rows(tree_changes(spark, tree({}), store)) == [("m", a, 1, 0, False, False), ("m", b, 1, 0, True, False)]


def test_pruning_with_stored_trees_equals_a_full_run(spark, data_dir, tmp_path):
    root, store = f"{data_dir}/sf0.001", str(tmp_path / "trees")
    tree = read_table(spark, root, "tree_lines")
    take_in_tree(spark, tree.filter("length(path) % 3 > 0"), store)
    assert rows(prune_ledger(spark, root, tree_dir=store)) == rows(prune_ledger(spark, root))
    assert rows(trees.carried(LedgerStore(spark, store).read("commits"))) == rows(trees.carried_commits(tree))


def commits(spark, parents):
    return spark.createDataFrame([(str(n), [str(p) for p in ps]) for n, ps in parents.items()], "sha string, parents array<string>")


def tags(spark, at):
    return spark.createDataFrame([(f"v{ts}", str(n), ts) for ts, n in at.items()], "tag string, sha string, ts int").select(
        "tag", "sha", F.expr("timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(ts)").alias("tag_ts"))


def earliest_tags(parents, at):
    """The first tag that reaches each commit, by walking from every tag."""
    found = {n: "no tag yet" for n in parents}
    for ts in sorted(at, reverse=True):
        stack, seen = [at[ts]], set()
        while stack:
            n = stack.pop()
            if n in parents and n not in seen:
                seen.add(n)
                found[n] = f"v{ts}"
                stack += parents[n]
    return {str(n): tag for n, tag in found.items()}


def test_extended_labels_equal_a_full_walk(spark, tmp_path):
    rng = random.Random(1)
    parents = {n: sorted({n - 1, rng.randrange(n)}, reverse=True)[:1 + (n % 5 == 0)] if n else [] for n in range(60)}
    # commits and tags arrive in any order, so old commits can get parents and old tags can get commits
    first = {ts: rng.randrange(60) for ts in range(0, 10, 3)}
    some = set(rng.sample(range(60), 40))
    steps = [(some, first), (set(range(60)), first | {4: 20, 11: 59}), (set(range(50)), {11: 49, 5: 20})]
    store, before = str(tmp_path / "labels"), {}
    for shas, at in steps:
        known = {n: parents[n] for n in shas}
        log = commits(spark, known)
        changed = rows(release_changes(spark, log.unionByName(log), tags(spark, at), store))
        want = earliest_tags(known, at)
        assert dict(rows(first_releases(LedgerStore(spark, store)))) == want
        assert changed == sorted(((s, before.get(s), tag) for s, tag in want.items() if before.get(s) != tag), key=repr)
        before = want


def test_cyclic_history_stores_no_labels(spark, tmp_path):
    store = str(tmp_path / "labels")
    label_history(spark, commits(spark, {0: []}), tags(spark, {1: 0}), store)
    with pytest.raises(graph.CyclicHistory):
        label_history(spark, commits(spark, {0: [], 1: [2], 2: [1]}), tags(spark, {1: 0, 2: 1}), store)
    assert LedgerStore(spark, store).latest() == 1


def test_the_review_sheet_can_use_stored_labels(spark, data_dir, tmp_path):
    root, columns = f"{data_dir}/sf0.001", ("id", "present_in", "fixes")
    stored = triage.triage_report(spark, root, label_dir=str(tmp_path / "labels")).select(*columns)
    assert rows(stored) == rows(triage.triage_report(spark, root).select(*columns))


def test_new_blacklist_lines(spark):
    sha = lambda c: c * 40
    tree = spark.createDataFrame([("source", "m", "blacklist.conf", 1, "# why"), ("source", "m", "blacklist.conf", 7, f"{'a' * 12} x")], TREE_LINES)
    found = spark.createDataFrame([(9, "m", sha("b"), "r9"), (4, "m", sha("c"), "r4"), (5, "m", sha("b"), "r5"),
                                   (1, "m", sha("a"), "r1"), (2, "n", sha("a"), "r2")], "id long, branch string, full_sha string, reason string")
    assert rows(publish.added_entries(found, tree)) == [
        ("m", 8, f"{sha('c')} # r4"), ("m", 9, f"{sha('b')} # r5"), ("n", 1, f"{sha('a')} # r2")]


def test_a_blacklist_update_prunes_what_it_adds(spark, sf01, tmp_path):
    files = publish.blacklist_update(spark, sf01, store_dir=str(tmp_path / "ledger"))
    old = read_table(spark, sf01, "tree_lines").filter("repo = 'source' AND path = 'blacklist.conf'")
    assert rows(files.filter("NOT added").select("branch", "line_no", "line")) == rows(old.select("ref", "line_no", "line"))
    recommended = triage.dependency_verdicts(spark, sf01).filter("blacklist").select("id")
    assert recommended.count() >= files.filter("added").count() > 0
    left = LedgerStore(spark, str(tmp_path / "ledger")).read("fixes")
    assert not left.join(recommended, "id").count()
    assert left.count() < prune_ledger(spark, sf01).count()
