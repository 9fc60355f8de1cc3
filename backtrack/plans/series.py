"""What a branch has to backport together with its open fixes, and which reasons it lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.functions.patterns import STABLE_DEP
from backtrack.operators import commits as cops, graph, trees
from backtrack.operators.ids import assign_ids
from backtrack.plans.history import stable_dep_edges
from backtrack.plans.triage import dependencies, resolved_open_fixes
from backtrack.sources.store import materialize, scratch_tables
from backtrack.sources.tables import Tables


def needed_edges(tree: DataFrame, commits: DataFrame) -> DataFrame:
    """``(src, dst)``: whoever takes src needs dst, as src requires it or as it repairs src."""
    repairs = cops.fix_edges(commits).select(F.col("fixed_sha").alias("src"), F.col("sha").alias("dst"))
    known = commits.select(F.col("sha").alias("dst")).distinct()
    required = stable_dep_edges(tree, commits).join(known, "dst", "left_semi").select("src", "dst")
    return required.unionByName(repairs).filter("src <> dst").distinct()


def branch_series(open_commits: DataFrame, edges: DataFrame, settled: DataFrame) -> DataFrame:
    """``(branch, sha, open_fix)``: everything that ``open_commits(branch, sha)`` lead to over
    ``edges(src, dst)`` without passing a commit of ``settled(branch, key)``, a key having 12 digits."""
    def unsettled(rows: DataFrame, column: str) -> DataFrame:
        return rows.withColumn("key", F.substring(column, 1, 12)).join(settled, ["branch", "key"], "left_anti").drop("key")

    def node(column: str) -> Column:
        return F.struct("branch", F.col(column).alias("sha"))

    with scratch_tables(edges.sparkSession, "series-walk") as write:
        settled, edges = write(settled.distinct()), write(edges)
        seeds = write(unsettled(open_commits.distinct(), "sha"))
        # First all that might be needed, then the walk in each branch's own part of the graph,
        # which lacks its settled commits.
        near = graph.reachable(seeds.select(F.col("branch").alias("label"), F.col("sha").alias("node")), edges, write)
        own = near.select(F.col("label").alias("branch"), F.col("node").alias("src")).join(edges, "src")
        own = write(unsettled(unsettled(own, "src"), "dst").select(node("src").alias("src"), node("dst").alias("dst")))
        found = graph.reachable(seeds.select(F.lit(0).alias("label"), node("sha").alias("node")), own, write)
        return materialize(found.select("node.*").join(seeds.withColumn("open_fix", F.lit(True)), ["branch", "sha"], "left").select(
            "branch", "sha", F.coalesce("open_fix", F.lit(False)).alias("open_fix")), "branch-series")


def backport_series(spark: SparkSession, root: str) -> DataFrame:
    """Per branch, the upstream commits to backport for its open fixes, in order.

    With a fix come the commits it requires and those that repair it later, and theirs, until
    the branch has or rules out a commit. No commit comes before one of its ancestors; a
    history in which parents form a cycle is refused.
    """
    t = Tables(spark, root)
    open_ = resolved_open_fixes(t).filter("status = 'ok'").select("branch", F.col("full_sha").alias("sha"))
    settled = trees.carried_commits(t.tree_lines).select("branch", F.col("sha").alias("key"))
    found = branch_series(open_, needed_edges(t.tree_lines, t.commit_log), settled)
    placed = found.join(graph.commit_generation(t.commit_log), "sha")
    return assign_ids(placed, 0, "generation", ["sha"], "position", ("branch",)).select("branch", "sha", "position", "open_fix")


def branch_dependency_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per branch, the commits that stable names as reasons for its open fixes and that the
    branch neither tracks nor carries; ``blacklisted`` ones are left out on purpose."""
    t = Tables(spark, root)
    named = dependencies(resolved_open_fixes(t), t.tree_lines).select("id", "branch", F.explode("dep_lines").alias("line"))
    gaps = materialize(
        named.select("id", "branch", F.substring(F.regexp_extract("line", STABLE_DEP, 1), 1, 12).alias("dep")).filter("dep <> ''")
        .groupBy("branch", "dep").agg(F.countDistinct("id").alias("fixes")), "named-dependencies")
    # Hashes are compared by as many digits as the dependency has.
    digits = gaps.select("branch", F.length("dep").alias("digits")).distinct()

    def starts(shas: DataFrame) -> DataFrame:
        return shas.select("branch", "sha").distinct().join(digits, "branch").select(
            "branch", F.expr("substring(sha, 1, digits)").alias("dep")).distinct()

    there = starts(t.fix_ledger).unionByName(starts(trees.patch_refs(t.tree_lines)))
    ruled_out = starts(trees.blacklist_entries(t.tree_lines)).withColumn("blacklisted", F.lit(True))
    return gaps.join(there, ["branch", "dep"], "left_anti").join(ruled_out, ["branch", "dep"], "left").select(
        "branch", "dep", F.coalesce("blacklisted", F.lit(False)).alias("blacklisted"), "fixes")
