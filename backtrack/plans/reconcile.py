"""Reconciling the fix ledger with what the branches already carry or blacklist."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.operators import ledger as ops, trees
from backtrack.operators.commits import fix_edges, resolve_prefixes
from backtrack.operators.stored import FIX_NAMES, newest_ledger, write_ledger
from backtrack.operators.tree_store import carry_changes, take_in_tree
from backtrack.sources.store import LedgerStore, materialize
from backtrack.sources.tables import Tables


def prune(fix_ledger: DataFrame, evidence: DataFrame):
    """``(kept, dropped, orphans)`` of pruning against all branches at once."""
    # Written once, as the kept, dropped and orphaned rows all need it.
    evidence = materialize(evidence, "handled-evidence")
    kept, dropped = ops.prune_fixes(fix_ledger, evidence)
    return kept, dropped, ops.drop_orphans(fix_ledger, kept)


def write_prune(spark: SparkSession, root: str, store_dir: str | None = None, step: str | None = None,
                tree: DataFrame | None = None, tree_dir: str | None = None) -> LedgerStore:
    """Prune the newest ledger and write the next version. Hashes, vias and branches that no
    fix uses any more go with their fixes; subsystems are never dropped.

    ``tree`` replaces the exported trees. With ``tree_dir``, what their files name is kept
    there, and only files that changed since the last export are parsed.
    """
    t = Tables(spark, root)
    tree = t.tree_lines if tree is None else tree
    ledger = newest_ledger(spark, store_dir, lambda: t.fix_ledger, FIX_NAMES)
    evidence = trees.handled(take_in_tree(spark, tree, tree_dir).read("commits")) if tree_dir else trees.handled_evidence(tree)
    kept, dropped, orphans = prune(ledger.fixes, evidence)
    ledger = replace(ledger, fixes=kept)
    used = ledger.used_names().withColumn("used", F.lit(True))
    names = ledger.names.join(used, ["dimension", "name"], "left").filter("used OR dimension = 'subsys'").drop("used")
    return write_ledger(spark, store_dir, replace(ledger, names=names), step=step, reports={"pruned": dropped, "orphans": orphans})


def prune_ledger(spark: SparkSession, root: str, store_dir: str | None = None, tree_dir: str | None = None) -> DataFrame:
    """Delete fixes their own branch already carries as a patch or has blacklisted."""
    return write_prune(spark, root, store_dir, tree_dir=tree_dir).read("fixes")


def tree_changes(spark: SparkSession, tree: DataFrame, tree_dir: str) -> DataFrame:
    """Take in a new export of the branches; returns the commits that a branch began or ceased to
    carry or to blacklist since the export before, or now has in another number of patches."""
    return carry_changes(take_in_tree(spark, tree, tree_dir))


def newest_fixes(spark: SparkSession, root: str, store_dir: str | None) -> DataFrame:
    store = LedgerStore(spark, store_dir) if store_dir else None
    return store.read("fixes") if store and store.latest() else Tables(spark, root).fix_ledger


def pruned_fixes(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """What pruning would delete: each fix with the file that justifies it. The ledger stays as it is."""
    return prune(newest_fixes(spark, root, store_dir), trees.handled_evidence(Tables(spark, root).tree_lines))[1]


def orphan_counts(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """How many hashes, vias and branches pruning would leave unused. The ledger stays as it is."""
    return prune(newest_fixes(spark, root, store_dir), trees.handled_evidence(Tables(spark, root).tree_lines))[2]


def grep_tree(
    spark: SparkSession,
    root: str,
    repo: str = "stable",
    pattern: str = "Stable-dep-of",
    globs: tuple[str, ...] = ("queue-6.1/", "releases/6.1.*"),
    refs: list[str] | None = None,
) -> DataFrame:
    """Lines of exported trees matching a pattern under path globs."""
    return trees.grep_tree(Tables(spark, root).tree_lines, repo, pattern, list(globs), refs)


def carried_commits(spark: SparkSession, root: str) -> DataFrame:
    """Per branch, each upstream commit carried as a patch or blacklisted."""
    return trees.carried_commits(Tables(spark, root).tree_lines)


def blacklist_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Commits a branch both carries as a patch and blacklists."""
    tree = Tables(spark, root).tree_lines
    bl = trees.blacklist_entries(tree).select("branch", "sha").distinct()
    return trees.patch_refs(tree).select("branch", "sha", "path").distinct().join(bl, ["branch", "sha"])


def duplicate_patch_refs(spark: SparkSession, root: str) -> DataFrame:
    """Upstream commits carried by two or more patch files of one branch."""
    refs = trees.patch_refs(Tables(spark, root).tree_lines)
    g = refs.groupBy("branch", "sha").agg(F.sort_array(F.collect_set("path")).alias("paths"))
    return g.select("branch", "sha", F.size("paths").cast("bigint").alias("n_paths"), "paths").filter(
        F.col("n_paths") >= 2
    )


def branch_carry_diff(spark: SparkSession, root: str) -> DataFrame:
    """For every ordered branch pair, commits the first carries that the second neither
    carries nor blacklists.

    only_in_a = |carried(a)| - |carried(a) and known(b)|. The intersection counts are
    computed per pattern, not per commit: commits are grouped by (branches carrying
    them, branches knowing them), and only those distinct patterns are expanded to
    branch pairs, so a commit on every branch costs one pattern row.
    """
    tree = Tables(spark, root).tree_lines
    names = tree.filter(F.col("repo") == "source").agg(F.sort_array(F.collect_set("ref")).alias("all"))
    pairs = names.select(F.explode("all").alias("branch_a"), "all").select(
        "branch_a", F.explode("all").alias("branch_b")
    ).filter(F.col("branch_a") != F.col("branch_b"))
    cc = trees.carried_commits(tree)
    per_sha = cc.groupBy("sha").agg(
        F.sort_array(F.collect_set(F.when(F.col("patches") > 0, F.col("branch")))).alias("carriers"),
        F.sort_array(F.collect_set("branch")).alias("knowers"),
    )
    patterns = per_sha.groupBy("carriers", "knowers").agg(F.count(F.lit(1)).alias("c"))
    n_a = patterns.select(F.explode("carriers").alias("branch_a"), "c").groupBy("branch_a").agg(F.sum("c").alias("n"))
    shared = (
        patterns.select(F.explode("carriers").alias("branch_a"), "knowers", "c")
        .select("branch_a", F.explode("knowers").alias("branch_b"), "c")
        .filter(F.col("branch_a") != F.col("branch_b"))
        .groupBy("branch_a", "branch_b")
        .agg(F.sum("c").alias("both"))
    )
    return (
        pairs.join(n_a, "branch_a", "left")
        .join(shared, ["branch_a", "branch_b"], "left")
        .select("branch_a", "branch_b",
                (F.coalesce("n", F.lit(0)) - F.coalesce("both", F.lit(0))).cast("bigint").alias("only_in_a"))
    )


def missing_fixes_scan(spark: SparkSession, root: str) -> DataFrame:
    """Fixes for commits a branch carries that it neither carries, blacklists nor tracks."""
    t = Tables(spark, root)
    tree = t.tree_lines
    edges = fix_edges(t.commit_log).select(F.col("sha"), F.col("fixed_sha").alias("fixes_sha"))
    carried = trees.patch_refs(tree).select("branch", F.col("sha").alias("k12")).distinct()
    known = trees.carried_commits(tree).select("branch", F.col("sha").alias("f12"))
    hits = edges.withColumn("k12", F.substring("fixes_sha", 1, 12)).join(carried, "k12")
    hits = hits.withColumn("f12", F.substring("sha", 1, 12))
    hits = hits.join(known, ["branch", "f12"], "left_anti")
    tracked = t.fix_ledger.select("branch", F.col("sha").alias("f12")).distinct()
    return hits.join(tracked, ["branch", "f12"], "left_anti").select("branch", "sha", "fixes_sha").distinct()


def fixes_of_blacklisted(spark: SparkSession, root: str) -> DataFrame:
    """Open fixes whose commit repairs a commit the same branch has blacklisted."""
    t = Tables(spark, root)
    open_ = t.fix_ledger.filter(~F.col("done")).select("id", "branch", "sha")
    resolved = resolve_prefixes(open_, t.commit_log, "sha").filter(F.col("status") == "ok")
    edges = fix_edges(t.commit_log).select(F.col("sha").alias("full_sha"), "fixed_sha")
    bl = trees.blacklist_entries(t.tree_lines).select("branch", F.col("sha").alias("k12")).distinct()
    return (
        resolved.join(edges, "full_sha")
        .withColumn("k12", F.substring("fixed_sha", 1, 12))
        .join(bl, ["branch", "k12"], "left_semi")
        .select("id", "branch", "sha", F.col("fixed_sha").alias("fixes_sha"))
    )


def reusable_patches(spark: SparkSession, root: str) -> DataFrame:
    """For each open fix that its branch lacks, the patch another branch has for the same
    commit: of the branch with the lowest version, and how many branches have one."""
    t = Tables(spark, root)
    evidence = trees.handled_evidence(t.tree_lines)
    open_ = ops.prune_fixes(t.fix_ledger.filter(~F.col("done")), evidence)[0].select("id", "branch", "sha")
    versions = trees.branch_versions(t.tree_lines).select("branch", "kver")
    patches = trees.patch_refs(t.tree_lines).groupBy("sha", "branch").agg(F.max("path").alias("path")).join(
        versions, "branch", "left")
    # An open fix's own branch has no such patch, so all branches of a commit are other ones.
    best = patches.groupBy("sha").agg(F.count(F.lit(1)).alias("branches"), F.min(F.struct(
        F.col("kver").isNull().alias("unknown"), "kver", F.col("branch").alias("from_branch"), "path")).alias("b"))
    return open_.join(best, "sha").select(
        "id", "branch", "sha", "branches", "b.from_branch", F.col("b.kver").alias("from_kver"), "b.path")
