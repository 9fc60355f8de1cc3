"""The review sheet has one row per open fix and agrees with the jobs it is built from."""

from pyspark.sql import functions as F

from backtrack.plans.history import containing_tag
from backtrack.plans.triage import commits_of, dependency_verdicts, triage_report
from backtrack.sources.tables import read_table

AFTER_REASON = ["subject", "body", "patch", "configs", "present_in", "fixes", "via", "dep_lines"]


def test_commits_that_no_fix_names_are_dropped_before_their_texts_are_shuffled(spark):
    fixes = spark.createDataFrame([("a1",), ("a1",), (None,), ("f0",)], "full_sha STRING")
    commits = spark.createDataFrame([("a1", "x"), ("a1", "x"), ("b2", "y"), ("c3", None)], "sha STRING, patch STRING")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send around
    try:
        found = commits_of(fixes, commits, "patch")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in found.collect()] == [("a1", "x")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The plan is printed from its end: the filter comes after the join that shuffles.
    assert plan.find("BroadcastHashJoin") > plan.find("SortMergeJoin") > -1


def test_triage_report(spark, sf01):
    sheet = triage_report(spark, sf01).cache()
    open_ids = {r.id for r in read_table(spark, sf01, "fix_ledger").filter(~F.col("done")).select("id").collect()}
    rows = sheet.collect()
    assert sorted(r.id for r in rows) == sorted(open_ids)
    verdicts = {r.id: r for r in dependency_verdicts(spark, sf01).collect()}
    tags = {r.sha: r.tag for r in containing_tag(spark, sf01).collect()}
    for r in rows:
        assert r.verdict in ("blacklist", "review")
        v = verdicts.get(r.id)
        if r.verdict == "blacklist":
            assert v is not None and v.blacklist and r.reason == v.reason
            assert all(getattr(r, c) is None for c in AFTER_REASON)
        else:
            assert r.reason is None
            if r.status == "ok":
                assert r.present_in == tags[r.full_sha]
                assert r.subject is not None
            for f in r.fixes or []:
                assert f.endswith(")") and " (" in f
    sheet.unpersist()
