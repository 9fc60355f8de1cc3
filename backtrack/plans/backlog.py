"""Backlog reports over the fix ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.functions.patterns import days_between, now_lit
from backtrack.functions.quantiles import exact_median
from backtrack.sources.tables import Tables


def open_fixes(ledger: DataFrame) -> DataFrame:
    return ledger.filter(~F.col("done"))


def overview(ledger: DataFrame) -> DataFrame:
    """Open fixes per (subsys, branch), sorted by both names in byte order."""
    return (
        open_fixes(ledger)
        .groupBy("subsys", "branch")
        .agg(F.count(F.lit(1)).alias("todo"))
        .orderBy("subsys", "branch")
    )


def backlog_overview(spark: SparkSession, root: str) -> DataFrame:
    """How many fixes are open for each subsystem and branch."""
    return overview(Tables(spark, root).fix_ledger)


def backlog_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Open counts per (subsys, branch), per subsys and overall, in one pass."""
    o = open_fixes(Tables(spark, root).fix_ledger)
    r = o.rollup("subsys", "branch").agg(F.count(F.lit(1)).alias("todo"), F.grouping_id().alias("_g"))
    levels = r.filter(F.col("_g") < 3).select(
        F.when(F.col("_g") == 0, "pair").otherwise("subsys").alias("level"), "subsys", "branch", "todo"
    )
    total = o.agg(F.count(F.lit(1)).alias("todo")).select(
        F.lit("all").alias("level"),
        F.lit(None).cast("string").alias("subsys"),
        F.lit(None).cast("string").alias("branch"),
        "todo",
    )
    return levels.unionByName(total)


def pending(ledger: DataFrame, subsys: str | None = None, branch: str | None = None) -> DataFrame:
    o = open_fixes(ledger)
    if subsys is not None:
        o = o.filter(F.col("subsys") == subsys)
    if branch is not None:
        o = o.filter(F.col("branch") == branch)
    return o.select("id", "subsys", "branch", "sha", "via").orderBy("id")


def pending_fixes(spark: SparkSession, root: str, subsys: str | None = None, branch: str | None = None) -> DataFrame:
    """Open fixes of one subsystem and branch (or all), in ledger id order."""
    return pending(Tables(spark, root).fix_ledger, subsys, branch)


def backlog_age(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Per branch: open count, oldest open fix and exact median age in days."""
    o = open_fixes(Tables(spark, root).fix_ledger).withColumn("age", days_between(now_lit(now), F.col("created")))
    med = exact_median(o, ["branch"], "age")
    oldest = o.groupBy("branch").agg(F.min("created").alias("oldest"))
    return med.join(oldest, "branch").select(
        "branch", F.col("n").alias("open"), "oldest", F.col("median").alias("median_age_days")
    )


def open_across_branches(spark: SparkSession, root: str) -> DataFrame:
    """Upstream commits still open on two or more branches."""
    o = open_fixes(Tables(spark, root).fix_ledger)
    g = o.groupBy("sha").agg(
        F.sort_array(F.collect_set("branch")).alias("branch_list"), F.min("created").alias("oldest")
    )
    return g.select("sha", F.size("branch_list").cast("bigint").alias("branches"), "branch_list", "oldest").filter(
        F.col("branches") >= 2
    )


def weekly_intake(spark: SparkSession, root: str) -> DataFrame:
    """Fixes entering the ledger per ISO week (Monday) and branch, and how many are done."""
    ledger = Tables(spark, root).fix_ledger
    week = F.to_date(F.date_trunc("week", F.col("created")))
    return ledger.groupBy(week.alias("week"), "branch").agg(
        F.count(F.lit(1)).alias("added"), F.count(F.when(F.col("done"), 1)).alias("done")
    )


def untracked_branches(spark: SparkSession, root: str) -> DataFrame:
    """Ledger branches with no exported source tree."""
    t = Tables(spark, root)
    trees = t.tree_lines.filter(F.col("repo") == "source").select(F.col("ref").alias("branch")).distinct()
    return (
        t.fix_ledger.join(trees, "branch", "left_anti")
        .groupBy("branch")
        .agg(F.count(F.lit(1)).alias("fixes"), F.count(F.when(~F.col("done"), 1)).alias("open"))
    )


def approx_distinct_open_shas(spark: SparkSession, root: str) -> DataFrame:
    """Per subsystem: exact open rows and a HyperLogLog estimate of distinct commits."""
    o = open_fixes(Tables(spark, root).fix_ledger)
    return o.groupBy("subsys").agg(
        F.count(F.lit(1)).alias("exact_rows"), F.approx_count_distinct("sha", 0.01).alias("approx_shas")
    )


def approx_backlog_age_quantiles(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Per branch: approximate 50th, 90th and 99th percentile age of open fixes."""
    o = open_fixes(Tables(spark, root).fix_ledger).withColumn("age", days_between(now_lit(now), F.col("created")))
    q = o.groupBy("branch").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("age", [0.5, 0.9, 0.99], 10000).alias("_q")
    )
    return q.select(
        "branch", "n", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"), F.col("_q")[2].alias("p99_days")
    )
