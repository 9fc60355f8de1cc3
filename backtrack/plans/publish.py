"""Files written for others to read: blacklists of the branches, and digests of missing fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.functions.patterns import SEPARATOR_PREFIX
from backtrack.operators import trees
from backtrack.operators.ids import assign_ids
from backtrack.plans.reconcile import missing_fixes_scan, write_prune
from backtrack.plans.subsystems import commit_subsystem
from backtrack.plans.triage import dependencies, resolved_open_fixes, verdicts
from backtrack.sources.store import materialize, new_run_dir
from backtrack.sources.tables import Tables, table_path


def added_entries(recommended: DataFrame, tree: DataFrame) -> DataFrame:
    """``(branch, line_no, line)`` to append to the blacklists for ``recommended(id, branch,
    full_sha, reason)``: one line per commit that the branch's list lacks, in the order of ids."""
    named = trees.blacklist_entries(tree).select("branch", F.col("sha").alias("key")).distinct()
    last = trees.source_tree(tree).filter("path = 'blacklist.conf'").groupBy(F.col("ref").alias("branch")).agg(
        F.max("line_no").alias("last"))
    new = recommended.groupBy("branch", "full_sha").agg(F.min(F.struct("id", "reason")).alias("first"))
    new = new.withColumn("key", F.substring("full_sha", 1, 12)).join(named, ["branch", "key"], "left_anti").join(last, "branch", "left")
    placed = new.select("branch", "full_sha", "first.*", F.coalesce("last", F.lit(0)).alias("last"), F.lit(0).alias("file"))
    return assign_ids(placed, F.col("last"), "file", ["id"], "line_no", ("branch",)).select(
        "branch", F.col("line_no").cast("int").alias("line_no"), F.concat_ws(" # ", "full_sha", "reason").alias("line"))


def blacklist_update(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Add the commits that the review recommends for blacklisting to each branch's blacklist,
    and prune the ledger with the new files. Returns their lines; ``added`` marks the new ones.

    All verdicts are made before a line is added, so no new line changes another verdict.
    """
    t = Tables(spark, root)
    open_ = resolved_open_fixes(t)
    found = verdicts(dependencies(open_, t.tree_lines), t.fix_ledger, t.tree_lines).filter("blacklist")
    added = added_entries(found.select("id", "branch", "reason").join(open_.select("id", "full_sha"), "id"), t.tree_lines)
    kept = trees.source_tree(t.tree_lines).filter("path = 'blacklist.conf'").select(
        F.col("ref").alias("branch"), "line_no", "line", F.lit(False).alias("added"))
    files = materialize(kept.unionByName(added.withColumn("added", F.lit(True))), "blacklists")
    new_lines = files.filter("added").select(
        F.lit("source").alias("repo"), F.col("branch").alias("ref"), F.lit("blacklist.conf").alias("path"), "line_no", "line")
    write_prune(spark, root, store_dir, tree=t.tree_lines.unionByName(new_lines))
    return files


def digest_report_lines(fixes: DataFrame, subjects: DataFrame) -> DataFrame:
    """``fixes(subsys, branch, sha, via)`` as one digest per subsystem, in the layout of the
    digest lines. ``subjects(sha, subject)`` has the titles of the commits.

    Lines are numbered in slices of commits, so a subsystem with most of the fixes is no
    single task.
    """
    reports = fixes.groupBy("subsys").agg(F.count("*").alias("fixes"))
    reports = assign_ids(reports.withColumn("slot", F.pmod(F.xxhash64("subsys"), F.lit(4096))), 0, "slot", ["subsys"], "doc_seq")
    heads = fixes.select("subsys", "sha").distinct().join(subjects, "sha", "left").select(
        "subsys", "sha", F.explode(F.array(
            F.struct(F.lit(0).alias("kind"), F.lit("").alias("branch"), F.concat_ws(" ", "sha", F.substring_index("subject", "\n", 1)).alias("line")),
            F.struct(F.lit(2).alias("kind"), F.lit("").alias("branch"), F.lit("").alias("line")))).alias("l")).select("subsys", "sha", "l.*")
    considered = fixes.select("subsys", "sha", F.lit(1).alias("kind"), "branch", F.concat(
        F.lit("  Considered for "), "branch", F.lit(" as fix for "), "via").alias("line"))
    body = heads.unionByName(considered).withColumn("slice", F.conv(F.substring("sha", 1, 3), 16, 10).cast("bigint"))
    body = assign_ids(body, 2, "slice", ["sha", "kind", "branch"], "line_no", ("subsys",)).select("subsys", "line_no", "line")
    top = reports.select("subsys", F.posexplode(F.array(
        F.concat(F.lit("Subject: Upstream Pending Fixes ("), "fixes", F.lit(" missing) for "), "subsys"),
        F.lit(SEPARATOR_PREFIX))).alias("line_no", "line")).withColumn("line_no", F.col("line_no") + 1)
    return top.unionByName(body).join(reports.select("subsys", "doc_seq"), "subsys").select(
        F.concat(F.lit("missing-"), "doc_seq").alias("doc_id"), "doc_seq", F.col("line_no").cast("int").alias("line_no"), "line")


def publish_digests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the upstream fixes that branches miss as digests that an import can read, below
    ``out_dir``, and return them.

    A fix goes to the subsystem that has it on another branch, else to the likeliest one.
    Branches without a name or with white space in it can't stand in a digest.
    """
    t = Tables(spark, root)
    missing = missing_fixes_scan(spark, root).filter(F.col("branch").rlike(r"(?U)^\S+\z")).groupBy(
        "branch", F.substring("sha", 1, 12).alias("key")).agg(
            F.min("sha").alias("full_sha"), F.min(F.substring("fixes_sha", 1, 12)).alias("via"))
    missing = materialize(missing, "missing-fixes")
    wanted = missing.groupBy("key").agg(F.min("full_sha").alias("sha"))
    known = t.fix_ledger.groupBy(F.col("sha").alias("key")).agg(F.min_by("subsys", "id").alias("known"))
    guessed = commit_subsystem(spark, root).select("sha", F.col("subsys").alias("guess"))
    subsystems = wanted.join(known, "key", "left").join(guessed, "sha", "left").select(
        "key", F.coalesce("known", "guess").alias("subsys"))
    fixes = materialize(missing.join(subsystems, "key").select("subsys", "branch", F.col("key").alias("sha"), "via"), "published-fixes")
    subjects = t.commit_log.select("sha", "subject").join(wanted, "sha", "left_semi").dropDuplicates(["sha"]).select(
        F.substring("sha", 1, 12).alias("sha"), "subject")
    digest_report_lines(fixes, subjects).write.parquet(table_path(out_dir or new_run_dir(spark, "digests"), "digest_lines"))
    return fixes
