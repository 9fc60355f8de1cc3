"""Properties of the ledger jobs on generated digests (all text is made up)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from backtrack.operators import ledger as ops, trees
from backtrack.schemas import FIX_LEDGER, REPORT_LINES, TREE_LINES

HASHES = ["aaaaaaaaaaaa", "bbbbbbbbbbbb", "cccccccccccc", "0123456789ab"]
BRANCHES = ["br-1", "br-2", "edge/3"]

line = st.one_of(
    st.builds(lambda b, v: f"  Considered for {b}" + (f" via {v}" if v else ""), st.sampled_from(BRANCHES),
              st.sampled_from([None, "Stable-6.1", "manual review"])),
    st.builds(lambda h: f"{h} some change", st.sampled_from(HASHES)),
    st.just(""),
    st.just("   "),
    st.just("Considered for br-1"),
)
report = st.lists(line, min_size=1, max_size=12)
reports = st.lists(report, min_size=1, max_size=4)


def to_lines(spark, docs):
    rows = []
    for seq, body in enumerate(docs):
        text = ["Subject: x Pending Fixes (1 new) for net", "=========="] + body
        rows += [(f"doc-{seq}", seq, i + 1, t) for i, t in enumerate(text)]
    return spark.createDataFrame(rows, REPORT_LINES)


def collect_fixes(df):
    return sorted((r.id, r.sha, r.branch, r.subsys, r.via, r.done) for r in df.collect())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(HASHES), st.sampled_from(BRANCHES)), min_size=1, max_size=10, unique=True),
       st.lists(st.tuples(st.sampled_from(BRANCHES), st.sampled_from(HASHES), st.booleans()), max_size=8))
def test_prune_twice_equals_prune_once(spark, fixes, evidence):
    ledger = spark.createDataFrame(
        [(i + 1, s, b, "net", None, False, None, None) for i, (s, b) in enumerate(fixes)], FIX_LEDGER
    )
    rows = []
    for n, (b, h, is_patch) in enumerate(evidence):
        if is_patch:
            rows.append(("source", b, f"patches.own/p{n}.patch", 1, f"Git-commit: {h}"))
        else:
            rows.append(("source", b, "blacklist.conf", n + 1, f"{h} # reason"))
    tree = spark.createDataFrame(rows, TREE_LINES)
    ev = trees.handled_evidence(tree)
    once, _ = ops.prune_fixes(ledger, ev)
    twice, dropped_again = ops.prune_fixes(once, ev)
    assert collect_fixes(once) == collect_fixes(twice)
    assert dropped_again.count() == 0
    carried = {(r.branch, r.sha) for r in ev.collect()}
    assert {(r[2], r[1]) for r in collect_fixes(once)} == {(b, s) for s, b in fixes} - carried
