"""Hand cases for the line rules and building blocks, on small frames built here.

All report text, hashes and branch names below are made up for the tests.
"""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from backtrack.operators import advisories, graph, trees
from backtrack.operators.commits import fix_trailers, resolve_prefixes
from backtrack.operators.ids import assign_ids
from backtrack.functions.quantiles import exact_median
from backtrack.operators.stored import FIX_NAMES, new_ledger
from backtrack.plans.triage import stable_patch_series
from backtrack.schemas import COMMIT_LOG, FIX_LEDGER, RELEASE_TAGS, REPORT_LINES, TREE_LINES

DIGEST = [
    "Subject: weekly Pending Fixes (1 new) for old",
    "Subject: weekly Pending Fixes Update (3 new) for net",
    "==========",
    "  Considered for br-9",
    "aaaaaaaaaaaa1234 first change",
    "  Considered for br-0 via Stable-5.10",
    "dddddddddddd not a heading",
    "   ",
    "  Considered for br-1",
    "",
    "bbbbbbbbbbbb second change",
    "  Considered for br-0 as fix for 111111111111",
    "Considered for br-2",
    "  Considered for br-3 ",
    "",
    "aaaaaaaaaaaa first change again",
    "  Considered for br-0 via Stable-5.15",
    "",
    "cccccccccccc no branches",
]


def report(spark, texts, doc="d1", seq=0):
    return spark.createDataFrame([(doc, seq, i + 1, t) for i, t in enumerate(texts)], REPORT_LINES)


def empty_ledger(spark):
    return new_ledger(spark.createDataFrame([], FIX_LEDGER), FIX_NAMES)


def test_advisory_carry_and_requests(spark):
    a = report(spark, [
        "x86: MANUAL: backport abcdef012345 (before any advisory)",
        "Security fix for CVE-2026-1 with CVSS with CVSS 7.0",
        "b1: MANUAL: might need backport of 0123456789ab (subject)",
        "b2: MANUAL: backport 0123456789ab(no space)",
        "OK: b3: MANUAL: backport 0123456789ab (ok line)",
    ], "r1", 0)
    b = report(spark, ["b4: MANUAL: backport of fedcba987654 (continues)"], "r2", 1)
    reqs = sorted(
        (r.doc_id, r.line_no, r.branch, r.sha, r.potential, r.ref)
        for r in advisories.backport_requests(a.unionByName(b)).collect()
    )
    assert reqs == [
        ("r1", 1, "x86", "abcdef012345", False, None),
        ("r1", 3, "b1", "0123456789ab", True, "CVE-2026-1 with CVSS"),
        ("r2", 1, "b4", "fedcba987654", False, "CVE-2026-1 with CVSS"),
    ]


def tree(spark, rows):
    return spark.createDataFrame(rows, TREE_LINES)


def test_branch_versions(spark):
    t = tree(spark, [
        ("source", "a", "rpm/config.sh", 1, "# SRCVERSION=9.9 in a comment"),
        ("source", "a", "rpm/config.sh", 2, "SRCVERSION=5.14.0"),
        ("source", "a", "rpm/config.sh", 3, "SRCVERSION=6.1"),
        ("source", "b", "rpm/config.sh", 1, "SRCVERSION=unknown"),
        ("source", "c/d", "rpm/config.sh", 4, "SRCVERSION=4.4"),
    ])
    got = {r.branch: r.kver for r in trees.branch_versions(t).collect()}
    assert got == {"a": 514, "b": None, "c/d": 404}


def test_patch_and_blacklist_rules(spark):
    t = tree(spark, [
        ("source", "a", "patches.own/x.patch", 1, "Git-commit: 0123456789abcdef"),
        ("source", "a", "patches.own/y.patch", 1, "Git-commit:\t0123456789ab"),
        ("source", "a", "patches.own/z.patch", 1, "Git-commit: 0123456789AB"),
        ("source", "a", "patches.own/w.patch", 1, " Git-commit: 0123456789ab"),
        ("source", "a", "patches.own/v:x.patch", 1, "Git-commit: 0123456789ab"),
        ("source", "a", "patches.own/u.patch", 1, "See Git-commit: 0123456789ab"),
        ("source", "a", "blacklist.conf", 1, "aaaaaaaaaaaa # reason"),
        ("source", "a", "blacklist.conf", 2, "  bbbbbbbbbbbb # indented"),
        ("source", "a", "blacklist.conf", 3, "CCCCCCCCCCCC # upper"),
    ])
    refs = sorted((r.path, r.sha) for r in trees.patch_refs(t).collect())
    assert refs == [("patches.own/x.patch", "0123456789ab"), ("patches.own/y.patch", "0123456789ab")]
    assert [r.sha for r in trees.blacklist_entries(t).collect()] == ["aaaaaaaaaaaa"]
    ev = {(r.sha, r.reason) for r in trees.handled_evidence(t).collect()}
    assert ev == {("0123456789ab", "patches.own/y.patch"), ("aaaaaaaaaaaa", "blacklist.conf")}


def test_grep_globs(spark):
    t = tree(spark, [
        ("stable", "HEAD", "queue-6.1/a.patch", 1, "Stable-dep-of: x"),
        ("stable", "HEAD", "queue-6.10/a.patch", 1, "Stable-dep-of: x"),
        ("stable", "HEAD", "releases/6.1.3/b.patch", 1, "Stable-dep-of: y"),
        ("stable", "HEAD", "releases/6.10.3/b.patch", 1, "Stable-dep-of: y"),
        ("stable", "HEAD", "releases/6.1.3/c.patch", 1, "nothing"),
    ])
    got = sorted(r.path for r in trees.grep_tree(t, "stable", "Stable-dep-of", ["queue-6.1/", "releases/6.1.*"]).collect())
    assert got == ["queue-6.1/a.patch", "releases/6.1.3/b.patch"]


def test_stable_series_of_paths(spark):
    t = tree(spark, [("stable", "HEAD", "releases/5.10.3/x.patch", 1, "l"), ("stable", "HEAD", "queue-5.1/y.patch", 1, "l")])
    got = sorted((r.path, r.series) for r in stable_patch_series(t).collect())
    assert got == [("queue-5.1/y.patch", "5.1"), ("releases/5.10.3/x.patch", "5"), ("releases/5.10.3/x.patch", "5.10")]


def commits(spark, rows):
    full = [(s, p, "subj", b, [], None, datetime.datetime(2026, 1, 1)) for s, p, b in rows]
    return spark.createDataFrame(full, COMMIT_LOG)


def test_fix_trailers_and_resolution(spark):
    a, b, c = "a" * 40, "abcdef" + "1" * 34, "abcdef" + "2" * 34
    cl = commits(spark, [
        (a, [], "x\nFixes: ABCDEF1111 (\"s\")\nCc: stable@example.org # 6.1+\nCC: Stable list stable@example.org # aaaaaaa\nfixes:abcdef"),
        (b, [a], ""),
        (c, [a], ""),
    ])
    tr = {r.line_no: r.abbrev for r in fix_trailers(cl).collect()}
    assert tr == {2: "ABCDEF1111", 4: "aaaaaaa"}
    res = resolve_prefixes(spark.createDataFrame([("abcdef1",), ("abcdef",), ("ffffff",), ("a",), ("aa",)], "h STRING"), cl, "h")
    got = {r.h: (r.status, r.full_sha) for r in res.collect()}
    assert got == {"abcdef1": ("ok", b), "abcdef": ("ambiguous", None), "ffffff": ("unknown", None),
                   "a": ("ambiguous", None), "aa": ("ok", a)}


def test_graph_walks(spark):
    # history: r <- x <- m, r <- y <- m (merge), m <- z; tags on x (early) and z (late)
    cl = commits(spark, [("r", [], ""), ("x", ["r"], ""), ("y", ["r"], ""), ("m", ["x", "y"], ""),
                         ("z", ["m", "gone"], "")])
    tags = spark.createDataFrame([
        ("v1", "x", datetime.datetime(2026, 1, 1)), ("v2", "z", datetime.datetime(2026, 2, 1)),
        ("v0", "nowhere", datetime.datetime(2025, 1, 1)),
    ], RELEASE_TAGS)
    got = {r.sha: r.tag for r in graph.containing_tag(cl, tags).collect()}
    assert got == {"r": "v1", "x": "v1", "y": "v2", "m": "v2", "z": "v2"}
    gen = {r.sha: r.generation for r in graph.commit_generation(cl).collect()}
    assert gen == {"r": 0, "x": 1, "y": 1, "m": 2, "z": 3}


def test_deep_chain_converges_in_few_rounds(spark):
    n = 300
    rows = [(f"c{i}", [f"c{i - 1}"] if i else [], "") for i in range(n)]
    cl = commits(spark, rows)
    gen = {r.sha: r.generation for r in graph.commit_generation(cl).collect()}
    assert gen == {f"c{i}": i for i in range(n)}


def test_generations_of_a_history_of_merges(spark):
    # each merge's longest path runs through its second parent
    rows = [("m0", [], "")]
    for i in range(1, 2001):
        rows += [(f"b{i}", [f"m{i - 1}"], ""), (f"m{i}", [f"m{i - 1}", f"b{i}"], "")]
    gen = {r.sha: r.generation for r in graph.commit_generation(commits(spark, rows)).collect()}
    assert all(gen[f"m{i}"] == 2 * i for i in range(2001)) and gen["b7"] == 13


def test_a_cycle_among_second_parents_is_refused(spark):
    rows = [("r", [], ""), ("a", ["r", "b"], ""), ("b", ["r", "a"], "")]
    with pytest.raises(graph.CyclicHistory):
        graph.commit_generation(commits(spark, rows))


def test_closure_with_cycle(spark):
    e = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "src STRING, dst STRING")
    got = {(r.src, r.dst): r.depth for r in graph.transitive_closure(e).collect()}
    assert got[("a", "d")] == 3 and got[("a", "a")] == 3 and got[("c", "d")] == 1
    assert len(got) == 12


def test_dense_ids_follow_document_order(spark):
    df = spark.createDataFrame([(2, 1), (1, 5), (1, 2), (3, 1), (2, 9)], "doc_seq INT, line_no INT")
    got = sorted((r.doc_seq, r.line_no, r.id) for r in assign_ids(df, 10, "doc_seq", ["line_no"]).collect())
    assert got == [(1, 2, 11), (1, 5, 12), (2, 1, 13), (2, 9, 14), (3, 1, 15)]


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 2001])
def test_exact_median(spark, n):
    rng = np.random.default_rng(n)
    vals = rng.integers(0, 50, size=n).astype(float)
    df = spark.createDataFrame([("g", float(v)) for v in vals], "k STRING, v DOUBLE")
    row = exact_median(df, ["k"], "v").first()
    assert row.n == n and row.median == pytest.approx(float(np.median(vals)))


def test_dependency_verdicts_hand_case(spark):
    from backtrack.plans.triage import dependencies, verdicts

    full = "1234567890abcdef1234567890abcdef12345678"
    cl = commits(spark, [(full, [], "")])
    ts = datetime.datetime(2026, 1, 1)
    ledger = spark.createDataFrame([
        (1, "1234567890ab", "b1", "net", "Stable-6.1", False, ts, ts),
        (2, "1234567890ab", "b2", "net", "Stable-6.1", False, ts, ts),
        (3, "1234567890ab", "b3", "net", "Stable-6.1", False, ts, ts),
        (4, "1234567890ab", "b4", "net", "Stable-6.1", False, ts, ts),
        (5, "fedcba987654", "b2", "net", None, True, ts, ts),
    ], FIX_LEDGER)
    t = tree(spark, [
        ("stable", "HEAD", "queue-6.1/a.patch", 1, f"commit {full} upstream."),
        ("stable", "HEAD", "queue-6.1/a.patch", 2, "Stable-dep-of: fedcba987654 (\"x\")"),
        ("stable", "HEAD", "queue-6.1/a.patch", 3, "Stable-dep-of: abc (\"second line is shown, not used\")"),
        ("source", "b3", "patches.own/p.patch", 1, "mentions fedcba9876543210 in passing"),
        ("source", "b4", "patches.other/p.patch", 1, "fedcba987654 outside patches.own"),
    ])
    deps = dependencies(resolve_prefixes(ledger.filter("NOT done"), cl, "sha"), t)
    got = {r.id: (r.dep, r.blacklist, r.reason) for r in verdicts(deps, ledger, t).collect()}
    assert got == {
        1: ("fedcba987654", True, "Stable-dep-of: fedcba987654 not included"),
        2: ("fedcba987654", False, None),
        3: ("fedcba987654", False, None),
        4: ("fedcba987654", True, "Stable-dep-of: fedcba987654 not included"),
    }


def test_spelling_pairs(spark):
    from backtrack.plans.cve import spelling_pairs
    from backtrack.schemas import CVE_LEDGER

    ts = datetime.datetime(2026, 1, 1)
    long_sha = "abcdef012345" + "6" * 28
    cve = spark.createDataFrame([
        (1, "abcdef012345", "b", 412, "CVE-1", False, None, ts, ts),
        (2, long_sha, "b", 412, "CVE-1", False, None, ts, ts),
        (3, long_sha, "c", 500, "CVE-1", False, None, ts, ts),
        (4, "abcdef01", "b", 412, "CVE-2", False, None, ts, ts),
    ], CVE_LEDGER)
    got = sorted((r.branch, r.short_id, r.long_id) for r in spelling_pairs(cve).collect())
    assert got == [("b", 1, 2), ("b", 4, 1), ("b", 4, 2)]


def test_upsert_dimension_keeps_rows_and_numbers_new_keys_in_order(spark):
    from backtrack.operators.ids import upsert_dimension

    dim = spark.createDataFrame([(1, "net"), (2, "mm")], "id BIGINT, subsys STRING")
    rows = spark.createDataFrame(
        [(3, 1, "drm"), (1, 4, "mm"), (1, 2, "usb"), (2, 1, "drm"), (1, 9, None)],
        "doc_seq BIGINT, line_no INT, subsys STRING",
    )
    got = sorted((r.id, r.subsys) for r in upsert_dimension(dim, rows, "subsys", ["doc_seq", "line_no"]).collect())
    assert got == [(1, "net"), (2, "mm"), (3, "usb"), (4, "drm")]


def test_running_last_across_buckets(spark):
    from backtrack.functions.running import running_last

    rng = np.random.default_rng(7)
    rows = [(g, i, int(v) if v >= 0 else None) for g in ("a", "b") for i, v in enumerate(rng.integers(-6, 4, 60))]
    df = spark.createDataFrame(rows, "g STRING, pos INT, v INT")
    got = {(r.g, r.pos): r.out for r in running_last(df, ["g"], "pos", "v", "out", bucket=4).collect()}
    for g in ("a", "b"):
        last = None
        for gg, i, v in rows:
            if gg != g:
                continue
            last = v if v is not None else last
            assert got[(g, i)] == last


def test_dense_ids_across_buckets(spark, monkeypatch):
    import backtrack.operators.ids as ids

    monkeypatch.setattr(ids, "BUCKET", 3)
    rows = [(d, n) for d in (1, 2) for n in (1, 2, 4, 7, 8, 9, 20)]
    df = spark.createDataFrame(rows, "doc_seq INT, line_no INT")
    got = sorted((r.doc_seq, r.line_no, r.id) for r in ids.assign_ids(df, 0, "doc_seq", ["line_no"]).collect())
    assert [g[2] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[0], g[1]) for g in got] == sorted(rows)


def test_grep_modes(spark):
    t = tree(spark, [
        ("source", "a", "patches.own/x.patch", 1, "needle here"),
        ("source", "a", "patches.own/x.patch", 2, "needle again"),
        ("source", "b", "patches.own/y.patch", 1, "nothing"),
        ("source", "a/b", "blacklist.conf", 1, "needle"),
    ])
    paths = sorted((r.ref, r.path) for r in trees.grep_tree(t, "source", "needle", ["patches.own/"], mode="paths").collect())
    assert paths == [("a", "patches.own/x.patch")]
    refs = {r.ref: r.matched for r in trees.grep_tree(t, "source", "needle", ["*"], mode="refs").collect()}
    assert refs == {"a": True, "b": False, "a/b": True}
    only = {r.ref: r.matched for r in trees.grep_tree(t, "source", "needle", ["blacklist.conf"], ["b", "c"], "refs").collect()}
    assert only == {"b": False, "c": False}


def test_expand_fixes_orders_by_subsys_branch_id(spark):
    from backtrack.operators.ledger import expand_fixes

    ts = datetime.datetime(2026, 1, 1)
    led = spark.createDataFrame([
        (3, "aaaaaaaaaaaa", "b", "net", None, False, ts, ts),
        (1, "bbbbbbbbbbbb", "b", "net", None, False, ts, ts),
        (2, "cccccccccccc", "a", "net", None, True, ts, ts),
        (4, "dddddddddddd", "a", "mm", "x", False, ts, ts),
    ], FIX_LEDGER)
    assert [r.id for r in expand_fixes(led, ordered=True).collect()] == [4, 2, 1, 3]
