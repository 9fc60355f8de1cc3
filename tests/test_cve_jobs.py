"""Deleting from the CVE ledger, and its refresh, by hand cases. All data is made up."""

from datetime import datetime

from backtrack.plans.cve import cascade_delete_cve, cve_refresh
from backtrack.plans.series import branch_dependency_gaps
from backtrack.schemas import COMMIT_LOG, CVE_LEDGER, CVE_RESOLUTIONS, FIX_LEDGER, REPORT_LINES, TREE_LINES
from backtrack.sources.store import LedgerStore

NOW = datetime(2026, 1, 1)


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def cve(i, sha, branch, kver, fixed_by):
    return i, sha, branch, kver, f"CVE-{i}", False, fixed_by, NOW, NOW


def test_deleting_names_takes_the_fixes_that_have_them(spark, tmp_path):
    rows = [cve(1, "a", "x", 601, "p"), cve(2, "a", "y", 602, "p"), cve(3, "p", "y", 602, None), cve(4, "b", "z", 603, "q"),
            cve(5, "c", "y", 602, "q")]
    write(spark, tmp_path, cve_ledger=(rows, CVE_LEDGER))
    left = lambda **gone: sorted(r.id for r in cascade_delete_cve(spark, str(tmp_path), **gone).collect())
    assert left() == [1, 2, 3, 4, 5]
    assert left(fixed_by=("p",)) == [3, 4, 5]  # not the upstream commit of the same name
    assert left(sha=("a",), branch=("z",)) == [3, 5]
    store = LedgerStore(spark, str(tmp_path / "store"))
    assert left(ref=("CVE-3",), store_dir=store.root) == [1, 2, 4, 5]
    assert left(fixed_by=("q",), store_dir=store.root) == [1, 2] and store.latest() == 2
    assert sorted(r.name for r in store.read("products").collect()) == ["p"]


def test_a_resolution_reaches_a_fix_that_was_just_imported(spark, tmp_path):
    lines = ["Security fix for CVE-9 with CVSS 5", "x: MANUAL: backport of aaaaaaaaaaaa (new)", "y: MANUAL: backport of aaaaaaaaaaaa (new)"]
    write(
        spark, tmp_path, cve_ledger=([cve(7, "bbbbbbbbbbbb", "x", 601, None)], CVE_LEDGER),
        advisory_lines=([("r", 1, i, x) for i, x in enumerate(lines, 1)], REPORT_LINES),
        tree_lines=([("source", b, "rpm/config.sh", 1, f"SRCVERSION=6.{i}") for i, b in ((1, "x"), (4, "y"))], TREE_LINES),
        cve_resolutions=([(1, 8, "c" * 40, NOW)], CVE_RESOLUTIONS))
    found = [(r.id, r.version, r.cand_fix) for r in cve_refresh(spark, str(tmp_path)).collect()]
    assert found == [(7, "6.1", "-"), (9, "6.4", "cccccccccccc (x)")]


def test_dependencies_that_a_branch_lacks(spark, tmp_path):
    sha, dep = "a" * 40, ["1" * 12, "2" * 12, "3" * 12, "4" * 12]
    patch = [f"commit {sha} upstream.", *(f"Stable-dep-of: {d} (\"x\")" for d in dep), "Stable-dep-of: nothing"]
    write(
        spark, tmp_path, commit_log=([(sha, [], "s", "", [], None, NOW)], COMMIT_LOG),
        fix_ledger=([(1, sha[:12], "x", "net", "Stable-6.1", False, NOW, NOW), (2, dep[0], "x", "net", None, True, NOW, NOW)], FIX_LEDGER),
        tree_lines=([("stable", "HEAD", "queue-6.1/a.patch", i, x) for i, x in enumerate(patch, 1)] + [
            ("source", "x", "patches.own/b", 1, f"Git-commit: {dep[1]}"), ("source", "x", "blacklist.conf", 1, f"{dep[2]} # no")], TREE_LINES))
    assert sorted(map(tuple, branch_dependency_gaps(spark, str(tmp_path)).collect())) == [
        ("x", dep[2], True, 1), ("x", dep[3], False, 1)]
