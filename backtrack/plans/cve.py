"""CVE ledger: recording resolutions, reusable backports and coverage reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.functions.patterns import days_between, now_lit
from backtrack.operators import ledger as ops, trees
from backtrack.operators.stored import CVE_NAMES, names_in, newest_ledger, write_ledger
from backtrack.plans.imports import write_advisory_import
from backtrack.plans.review import ledger_without
from backtrack.sources.store import LedgerStore, new_run_dir
from backtrack.sources.tables import Tables


def write_resolutions(spark: SparkSession, root: str, now=None, store_dir: str | None = None) -> LedgerStore:
    """Record resolutions in the newest CVE ledger and write the next version. Every recorded
    hash is listed as a product commit, even one for an unknown fix id."""
    t = Tables(spark, root)
    ledger = newest_ledger(spark, store_dir, lambda: t.cve_ledger, CVE_NAMES)
    res = t.cve_resolutions.dropDuplicates(["seq"])
    seen = names_in(res.select("fixed_by", F.col("seq").alias("doc_seq"), F.lit(0).alias("line_no")), {"products": "fixed_by"})
    return write_ledger(spark, store_dir, replace(ledger.add_names(seen), fixes=ops.record_cve_fix(ledger.fixes, res, now)))


def record_cve_resolutions(spark: SparkSession, root: str, now=None, store_dir: str | None = None) -> DataFrame:
    """Link CVE fixes to their latest recorded product commit."""
    return write_resolutions(spark, root, now, store_dir).read("fixes")


def candidates(cve: DataFrame) -> DataFrame:
    """``(sha, cand_id, cand_fix)``: per stored upstream hash, the resolved fix on the
    lowest-kver branch (ties by branch, then id). A min over a struct per sha
    aggregates map-side."""
    done = cve.filter(F.col("fixed_by").isNotNull())
    best = done.groupBy("sha").agg(F.min(F.struct("kver", "branch", "id", "fixed_by")).alias("_b"))
    return best.select(
        "sha",
        F.col("_b.id").alias("cand_id"),
        F.concat(F.substring("_b.fixed_by", 1, 12), F.lit(" ("), F.col("_b.branch"), F.lit(")")).alias("cand_fix"),
    )


def candidate_fixes(spark: SparkSession, root: str) -> DataFrame:
    """For each upstream commit, the existing backport on the lowest-version branch."""
    return candidates(Tables(spark, root).cve_ledger)


def worklist(cve: DataFrame) -> DataFrame:
    open_ = cve.filter(F.col("fixed_by").isNull())
    version = F.concat((F.col("kver") / 100).cast("bigint").cast("string"), F.lit("."),
                       (F.col("kver") % 100).cast("string"))
    return (
        open_.join(candidates(cve).select("sha", "cand_fix"), "sha", "left")
        .select(
            "id", "potential", "branch", "kver", version.alias("version"), "ref",
            F.substring("sha", 1, 12).alias("sha"), F.coalesce("cand_fix", F.lit("-")).alias("cand_fix"),
        )
        .orderBy("kver", "branch", "id")
    )


def cve_worklist(spark: SparkSession, root: str, now=None, store_dir: str | None = None) -> DataFrame:
    """Record resolutions, then list open CVE fixes with a reusable backport."""
    return worklist(write_resolutions(spark, root, now, store_dir).read("fixes"))


def cve_refresh(spark: SparkSession, root: str, now=None, store_dir: str | None = None) -> DataFrame:
    """Import all advisory reports, record all resolutions, and list the CVE fixes still open
    with a reusable backport. Both jobs write a version of the same ledger."""
    store_dir = store_dir or new_run_dir(spark, "ledger")
    write_advisory_import(spark, root, now, store_dir)
    return worklist(write_resolutions(spark, root, now, store_dir).read("fixes"))


def cascade_delete_cve(spark: SparkSession, root: str, branch: tuple[str, ...] = (), ref: tuple[str, ...] = (),
                       sha: tuple[str, ...] = (), fixed_by: DataFrame | tuple[str, ...] = (),
                       store_dir: str | None = None) -> DataFrame:
    """Delete the named branches, references, upstream and product commits, and every CVE fix
    that has one of them in that column. Fixes of a deleted product commit go, too. Long lists
    may be DataFrames of one column."""
    ledger = newest_ledger(spark, store_dir, lambda: Tables(spark, root).cve_ledger, CVE_NAMES)
    for column, values in (("branch", branch), ("ref", ref), ("sha", sha), ("fixed_by", fixed_by)):
        if isinstance(values, tuple):
            values = spark.createDataFrame([(v,) for v in values], "name STRING")
        ledger = ledger_without(ledger, column, values.toDF("name"))
    return write_ledger(spark, store_dir, ledger).read("fixes")


def drop_retired_branches(spark: SparkSession, root: str) -> DataFrame:
    """Delete branch core-11.4 from the CVE ledger, and all product commits made on branch next."""
    made = Tables(spark, root).cve_ledger.filter("branch = 'next' AND fixed_by IS NOT NULL").select("fixed_by").distinct()
    return cascade_delete_cve(spark, root, branch=("core-11.4",), fixed_by=made)


def ledger_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Fixes that the CVE ledger tracks on the same branch, too, and whether one ledger is
    finished with them while the other waits. Hashes are compared by 12 digits."""
    t = Tables(spark, root)
    cve = t.cve_ledger.select("branch", F.substring("sha", 1, 12).alias("key"), "ref", "fixed_by")
    both = t.fix_ledger.select("id", "branch", "sha", "done", F.substring("sha", 1, 12).alias("key")).join(cve, ["branch", "key"])
    found = both.groupBy("id", "branch", "sha", "done").agg(
        F.sort_array(F.collect_set("ref")).alias("refs"), F.sort_array(F.collect_set("fixed_by")).alias("fixed_by"),
        F.count(F.when(F.col("fixed_by").isNull(), 1)).alias("cve_open"))
    return found.withColumn("mismatch", F.col("done") == (F.col("cve_open") > 0))


def expand_cve_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Readable CVE ledger with hashes cut to 12 characters, in version order."""
    cve = Tables(spark, root).cve_ledger
    return cve.select(
        "id", "potential", "branch", "kver", F.substring("sha", 1, 12).alias("sha"),
        F.substring("fixed_by", 1, 12).alias("fixed_by"), "ref", "created", "updated",
    ).orderBy("kver", "branch", "id")


def cve_coverage_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Per branch: tracked, resolved, open and open-but-potential CVE fixes."""
    cve = Tables(spark, root).cve_ledger
    is_open = F.col("fixed_by").isNull()
    return cve.groupBy("branch").agg(
        F.min("kver").alias("kver"),
        F.count(F.lit(1)).alias("fixes"),
        F.count(F.when(~is_open, 1)).alias("resolved"),
        F.count(F.when(is_open, 1)).alias("open"),
        F.count(F.when(is_open & F.col("potential"), 1)).alias("open_potential"),
    )


def cve_ref_status(spark: SparkSession, root: str) -> DataFrame:
    """Per advisory reference: rows, branches, open rows and open branches."""
    cve = Tables(spark, root).cve_ledger
    is_open = F.col("fixed_by").isNull()
    return cve.groupBy("ref").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.countDistinct("branch").alias("branches"),
        F.count(F.when(is_open, 1)).alias("open"),
        F.countDistinct(F.when(is_open, F.col("branch"))).alias("open_branches"),
    )


def cve_spelling_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of fixes on one branch whose hashes are two spellings of one commit."""
    return spelling_pairs(Tables(spark, root).cve_ledger)


def spelling_pairs(cve: DataFrame) -> DataFrame:
    """``(branch, short_id, long_id, short_sha, long_sha)`` where the short hash is a
    proper prefix of the long one on the same branch.

    A long spelling is keyed by its prefix of the short one's length, so the pairs come
    from an equi-join on (branch, prefix); the lengths of the short spellings in use
    (a handful, 12 in practice) are read to the Spark driver to pick the prefixes.
    """
    s = cve.select("branch", F.col("id").alias("short_id"), F.col("sha").alias("short_sha"))
    l = cve.select("branch", F.col("id").alias("long_id"), F.col("sha").alias("long_sha"))
    lengths = sorted(r[0] for r in s.select(F.length("short_sha")).distinct().collect() if r[0] is not None)
    parts = []
    for n in lengths:
        short_n = s.filter(F.length("short_sha") == n).withColumnRenamed("short_sha", "k").withColumn("short_sha", F.col("k"))
        long_n = l.filter(F.length("long_sha") > n).withColumn("k", F.substring("long_sha", 1, n))
        parts.append(short_n.join(long_n, ["branch", "k"]).select("branch", "short_id", "long_id", "short_sha", "long_sha"))
    if not parts:
        return cve.sparkSession.createDataFrame(
            [], "branch STRING, short_id BIGINT, long_id BIGINT, short_sha STRING, long_sha STRING"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cve_already_carried(spark: SparkSession, root: str) -> DataFrame:
    """Open CVE fixes whose commit the branch's tree already carries as a patch."""
    t = Tables(spark, root)
    open_ = t.cve_ledger.filter(F.col("fixed_by").isNull()).withColumn("k12", F.substring("sha", 1, 12))
    refs = trees.patch_refs(t.tree_lines).groupBy("branch", F.col("sha").alias("k12")).agg(F.max("path").alias("path"))
    return open_.join(refs, ["branch", "k12"]).select("id", "branch", "sha", "path")


def kver_drift(spark: SparkSession, root: str) -> DataFrame:
    """Branches whose stored CVE-ledger version differs from their build settings."""
    t = Tables(spark, root)
    stored = t.cve_ledger.groupBy("branch").agg(F.min("kver").alias("ledger_kver"))
    tv = trees.branch_versions(t.tree_lines).select("branch", F.col("kver").alias("tree_kver"))
    j = stored.join(tv, "branch", "left")
    return j.filter(F.col("tree_kver").isNull() | (F.col("tree_kver") != F.col("ledger_kver"))).select(
        "branch", "ledger_kver", "tree_kver"
    )


def stale_cve_fixes(spark: SparkSession, root: str, now=None, days: int = 90) -> DataFrame:
    """Open CVE fixes (no product commit recorded) created at least ``days`` before
    ``now``, oldest first per branch, for escalation of security backports."""
    ts = now_lit(now)
    cve = Tables(spark, root).cve_ledger
    o = cve.filter(F.col("fixed_by").isNull() & (F.col("created") <= ts - F.make_dt_interval(F.lit(days))))
    return o.select(
        "id", "branch", "kver", "ref", F.substring("sha", 1, 12).alias("sha"), "potential",
        days_between(ts, F.col("created")).alias("age_days"),
    ).orderBy("branch", F.desc("age_days"), "id")
