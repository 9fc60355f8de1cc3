"""Review answers and ledger data quality."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.functions.patterns import days_between, hours_between, is_no, is_yes, now_lit
from backtrack.operators import ledger as ops
from backtrack.operators.stored import FIX_NAMES, Ledger, newest_ledger, write_ledger
from backtrack.sources.store import LedgerStore
from backtrack.sources.tables import Tables


def distinct_decisions(decisions: DataFrame) -> DataFrame:
    """Answers uploaded twice are exact copies sharing their seq."""
    return decisions.dropDuplicates(["seq"])


def write_review(spark: SparkSession, root: str, now=None, store_dir: str | None = None, step: str | None = None) -> LedgerStore:
    """Apply all answers to the newest ledger and write the next version."""
    t = Tables(spark, root)
    ledger = newest_ledger(spark, store_dir, lambda: t.fix_ledger, FIX_NAMES)
    fixes = ops.mark_done(ledger.fixes, distinct_decisions(t.review_decisions), now)
    return write_ledger(spark, store_dir, replace(ledger, fixes=fixes), step=step)


def apply_review_decisions(spark: SparkSession, root: str, now=None, store_dir: str | None = None) -> DataFrame:
    """Mark fixes done where the reviewer answered 'y', and write the new ledger."""
    return write_review(spark, root, now, store_dir).read("fixes")


def decision_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Fixes that got both a yes and an explicit no."""
    t = Tables(spark, root)
    d = distinct_decisions(t.review_decisions)
    yes, no = is_yes("answer"), is_no("answer")
    g = d.groupBy("fix_id").agg(
        F.count(F.when(yes, 1)).alias("yes"),
        F.count(F.when(no, 1)).alias("no"),
        F.min(F.when(yes, F.col("answered_at"))).alias("first_yes"),
        F.max(F.when(no, F.col("answered_at"))).alias("last_no"),
    ).filter((F.col("yes") > 0) & (F.col("no") > 0))
    ids = t.fix_ledger.select(F.col("id").alias("fix_id")).distinct().withColumn("known", F.lit(True))
    return g.join(ids, "fix_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))


def stale_open_fixes(spark: SparkSession, root: str, now=None, days: int = 90) -> DataFrame:
    """Open fixes older than ``days`` that never received any review answer."""
    t = Tables(spark, root)
    ts = now_lit(now)
    o = t.fix_ledger.filter(~F.col("done") & (F.col("created") <= ts - F.make_dt_interval(F.lit(days))))
    answered = t.review_decisions.select(F.col("fix_id").alias("id"))
    return o.join(answered, "id", "left_anti").select(
        "id", "branch", "subsys", "sha", days_between(ts, F.col("created")).alias("age_days")
    )


def approx_decision_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per branch, approximate median hours from entering the ledger to the first yes."""
    t = Tables(spark, root)
    d = distinct_decisions(t.review_decisions).filter(is_yes("answer"))
    first = d.groupBy(F.col("fix_id").alias("id")).agg(F.min("answered_at").alias("first_yes"))
    lat = t.fix_ledger.join(first, "id").select("branch", hours_between(F.col("first_yes"), F.col("created")).alias("h"))
    return lat.groupBy("branch").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("h", 0.5, 10000).alias("median_hours")
    )


def check_ledger_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Rows of both ledgers that break the stored schema's rules."""
    t = Tables(spark, root)
    return ops.check_constraints(t.fix_ledger, t.cve_ledger)


def cascade_delete(
    spark: SparkSession,
    root: str,
    column: str = "branch",
    values: tuple[str, ...] = ("core-11.4", "next"),
    store_dir: str | None = None,
) -> DataFrame:
    """Delete the named subsystems, branches, vias or hashes and every fix that refers to them."""
    ledger = newest_ledger(spark, store_dir, lambda: Tables(spark, root).fix_ledger, FIX_NAMES)
    gone = spark.createDataFrame([(v,) for v in values], "name STRING")
    return write_ledger(spark, store_dir, ledger_without(ledger, column, gone)).read("fixes")


def ledger_without(ledger: Ledger, column: str, gone: DataFrame) -> Ledger:
    """``ledger`` without the names in ``gone(name)`` of ``column`` and the fixes that have them."""
    dimension = {c: d for d, c in ledger.columns.items()}.get(column)
    names = ledger.names.join(gone.withColumn("dimension", F.lit(dimension)), ["dimension", "name"], "left_anti")
    return replace(ledger, fixes=ops.cascade_delete(ledger.fixes, column, gone), names=names.select(*ledger.names.columns))


def expand_fixes(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """The fix ledger as people read it, sorted by subsystem and branch: the newest stored
    version, or the exported ledger if there is none. Without either, it fails."""
    store = LedgerStore(spark, store_dir) if store_dir else None
    return ops.expand_fixes(store.read("fixes") if store and store.latest() else Tables(spark, root).fix_ledger, ordered=True)
