"""Upstream history: trailers, changed files, containing releases and dependency chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.functions.patterns import STABLE_DEP
from backtrack.operators import commits as cops, graph, trees
from backtrack.operators.release_labels import label_changes, label_history
from backtrack.sources.store import materialize
from backtrack.sources.tables import Tables


def fix_trailer_targets(spark: SparkSession, root: str) -> DataFrame:
    """Commits each commit says it fixes, with abbreviations resolved."""
    return cops.fix_trailer_targets(Tables(spark, root).commit_log)


def changed_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file a commit changes, split into directory and name."""
    return cops.changed_files(Tables(spark, root).commit_log)


def containing_tag(spark: SparkSession, root: str) -> DataFrame:
    """The earliest release tag containing each commit."""
    t = Tables(spark, root)
    return graph.containing_tag(t.commit_log, t.release_tags)


def release_changes(spark: SparkSession, commits: DataFrame, tags: DataFrame, label_dir: str) -> DataFrame:
    """Take in a new export of the history; returns the commits that are new or that now have
    another first release than in the export before."""
    return label_changes(label_history(spark, commits, tags, label_dir))


def commit_generation(spark: SparkSession, root: str) -> DataFrame:
    """Longest distance from a root of history for each commit."""
    return graph.commit_generation(Tables(spark, root).commit_log)


def fixes_chain_closure(spark: SparkSession, root: str) -> DataFrame:
    """Each fixing commit tied to the root commits its 'Fixes:' chains lead to."""
    edges = cops.fix_edges(Tables(spark, root).commit_log).filter(F.col("sha") != F.col("fixed_sha"))
    e = materialize(edges.select(F.col("sha").alias("src"), F.col("fixed_sha").alias("dst")), "fix-edges")
    ends = e.select("dst").distinct().join(e.select(F.col("src").alias("dst")).distinct(), "dst", "left_anti")
    roots = graph.transitive_closure(e, ends)
    return roots.select(F.col("src").alias("sha"), F.col("dst").alias("root_sha"), F.col("depth").cast("int"))


def stable_dep_edges(tree: DataFrame, commits: DataFrame) -> DataFrame:
    """``(src, dst)``: commit src needed commit dst first, per the stable patches."""
    up = trees.stable_upstream(tree).filter(F.col("upstream").isNotNull())
    st = tree.filter((F.col("repo") == "stable") & F.col("line").contains("Stable-dep-of:"))
    runs = st.select("ref", "path", F.regexp_extract("line", STABLE_DEP, 1).alias("run")).filter(F.col("run") != "")
    resolved = cops.resolve_prefixes(runs, commits, "run", "needing").filter(F.col("status") == "ok")
    return resolved.join(up, ["ref", "path"]).select(F.col("needing").alias("src"), F.col("upstream").alias("dst")).filter(
        F.col("src") != F.col("dst")
    ).distinct()


def stable_dep_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every commit stable had to take before each commit, directly or by a chain."""
    t = Tables(spark, root)
    closure = graph.transitive_closure(stable_dep_edges(t.tree_lines, t.commit_log))
    return closure.filter(F.col("src") != F.col("dst")).select(
        F.col("src").alias("sha"), F.col("dst").alias("needs"), F.col("depth").cast("int")
    )


def pending_by_release(spark: SparkSession, root: str) -> DataFrame:
    """Open fixes per branch by the release that first contained their commit."""
    t = Tables(spark, root)
    open_ = t.fix_ledger.filter(~F.col("done")).select("id", "branch", "sha")
    resolved = cops.resolve_prefixes(open_, t.commit_log, "sha")
    tags = graph.containing_tag(t.commit_log, t.release_tags).withColumnRenamed("sha", "full_sha")
    rel = resolved.join(tags, "full_sha", "left").select(
        "branch", F.when(F.col("status") == "ok", F.coalesce("tag", F.lit("no tag yet"))).otherwise("unresolved").alias("release")
    )
    return rel.groupBy("branch", "release").agg(F.count(F.lit(1)).alias("pending"))


def history_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Conflicting duplicate commits, missing parents and tags on unknown commits."""
    t = Tables(spark, root)
    c = t.commit_log
    dup = c.distinct().groupBy("sha").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(
        F.lit("conflicting_duplicate").alias("kind"), "sha", F.col("n").cast("string").alias("detail")
    )
    shas = c.select("sha").distinct()
    parents = c.select("sha", F.explode("parents").alias("detail")).distinct()
    missing = parents.join(shas.withColumnRenamed("sha", "detail"), "detail", "left_anti").select(
        F.lit("missing_parent").alias("kind"), "sha", "detail"
    )
    tags = t.release_tags.join(shas, "sha", "left_anti").select(
        F.lit("tag_unknown_commit").alias("kind"), "sha", F.col("tag").alias("detail")
    )
    return dup.unionByName(missing).unionByName(tags)
