"""Continuous application of review answers and CVE resolutions, and daily activity."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.functions.patterns import is_yes
from backtrack.operators import ledger as ops
from backtrack.operators.stored import CVE_NAMES, FIX_NAMES, names_in, newest_ledger, write_ledger
from backtrack.schemas import CVE_RESOLUTIONS, REVIEW_DECISIONS
from backtrack.sources.store import LedgerStore, materialize, new_run_dir, path_exists
from backtrack.sources.tables import Tables
from backtrack.streaming.common import already_applied, current, run_available, table_stream


def stream_review_decisions(spark: SparkSession, root: str, now=None, run_dir: str | None = None) -> DataFrame:
    """Mark fixes done as 'y' answers arrive; returns the ledger afterwards.

    Marking done is idempotent and order-free, so repeated or late answers change
    nothing beyond the first 'y'.
    """
    run_dir = run_dir or new_run_dir(spark, "review-stream")
    store = LedgerStore(spark, f"{run_dir}/ledger")
    start = Tables(spark, root).fix_ledger

    def apply(batch: DataFrame, batch_id: int) -> None:
        if already_applied(store, batch_id):
            return
        ledger = newest_ledger(spark, store.root, lambda: start, FIX_NAMES)
        fixes = ops.mark_done(ledger.fixes, batch.dropDuplicates(["seq"]), now)
        write_ledger(spark, store.root, replace(ledger, fixes=fixes), batch_id)

    writer = table_stream(spark, root, "review_decisions", REVIEW_DECISIONS).writeStream.foreachBatch(apply)
    run_available(writer, f"{run_dir}/checkpoint")
    return current(store, "fixes", start).select("id", "sha", "branch", "done")


def stream_cve_resolutions(spark: SparkSession, root: str, now=None, run_dir: str | None = None) -> DataFrame:
    """Keep fixed_by current as resolutions arrive.

    The highest seq per fix id lives in the streaming aggregation's checkpointed state
    (a max over (seq, fixed_by)); each batch's changed ids are applied to the ledger.
    """
    run_dir = run_dir or new_run_dir(spark, "resolution-stream")
    store = LedgerStore(spark, f"{run_dir}/ledger")
    start = Tables(spark, root).cve_ledger
    latest = table_stream(spark, root, "cve_resolutions", CVE_RESOLUTIONS).groupBy("fix_id").agg(
        F.max(F.struct("seq", "fixed_by")).alias("r")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        if already_applied(store, batch_id):
            return
        ledger = newest_ledger(spark, store.root, lambda: start, CVE_NAMES)
        changes = materialize(
            batch.select("fix_id", F.col("r.seq").alias("seq"), F.col("r.fixed_by").alias("fixed_by")), "resolutions")
        seen = names_in(
            changes.select("fixed_by", F.col("seq").alias("doc_seq"), F.lit(0).alias("line_no")), {"products": "fixed_by"})
        fixes = ops.record_cve_fix(ledger.fixes, changes, now)
        write_ledger(spark, store.root, replace(ledger.add_names(seen), fixes=fixes), batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(apply)
    run_available(writer, f"{run_dir}/checkpoint")
    return current(store, "fixes", start).select("id", "fixed_by")


def review_activity_daily(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Answers, 'y' answers and distinct fixes per calendar day of answered_at.

    Every answer counts however late it arrives, and repeated rows (same seq) count once.
    Each micro-batch appends its answers to a log partitioned by batch id (a replayed batch
    overwrites its own partition). Totals come from the whole log, first per (day, fix) and
    then per day, so no day's fixes are ever gathered into one set. They are stored as a new
    version of the table ``days`` below ``run_dir``, which also tells which days are final.
    """
    run_dir = run_dir or new_run_dir(spark, "review-activity")
    log_dir = f"{run_dir}/answers"

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "answered_at", "fix_id", is_yes("answer").alias("done"))
        rows.write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")

    answers = table_stream(spark, root, "review_decisions", REVIEW_DECISIONS)
    run_available(answers.writeStream.foreachBatch(apply), f"{run_dir}/answers-checkpoint")
    days = LedgerStore(spark, f"{run_dir}/days")
    days.write({"days": daily_totals(spark, log_dir)})
    return days.read("days").drop("final")


def daily_totals(spark: SparkSession, log_dir: str) -> DataFrame:
    """Day totals from the log of answers; of rows with the same seq the first delivered counts.

    A day is ``final`` once there is an answer more than 30 days later than its end.
    """
    if not path_exists(spark, log_dir):
        return spark.createDataFrame([], "day DATE, answers BIGINT, marked_done BIGINT, fixes BIGINT, final BOOLEAN")
    log = spark.read.schema(
        "seq BIGINT, answered_at TIMESTAMP_NTZ, fix_id BIGINT, done BOOLEAN, batch BIGINT").parquet(log_dir)
    once = log.groupBy("seq").agg(F.min(F.struct("batch", "answered_at", "fix_id", "done")).alias("r")).select("r.*")
    per_fix = once.groupBy(F.to_date("answered_at").alias("day"), "fix_id").agg(
        F.count(F.lit(1)).alias("answers"), F.count(F.when(F.col("done"), 1)).alias("marked_done"))
    newest = log.agg(F.max("answered_at").alias("newest"))
    return per_fix.groupBy("day").agg(
        F.sum("answers").cast("bigint").alias("answers"),
        F.sum("marked_done").cast("bigint").alias("marked_done"),
        F.count("fix_id").alias("fixes"),
    ).crossJoin(F.broadcast(newest)).withColumn(
        "final", F.col("newest") > F.date_add("day", 31).cast("timestamp_ntz")).drop("newest")
