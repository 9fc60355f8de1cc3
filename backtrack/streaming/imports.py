"""Continuous digest and advisory imports, and the backlog that digests and answers share."""

from __future__ import annotations

from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.functions.patterns import ADVISORY_HEADER, BACKPORT_REQUEST, extract
from backtrack.operators import digests, ledger as ops
from backtrack.operators.stored import CVE_NAMES, FIX_NAMES, Ledger, write_ledger
from backtrack.plans.backlog import overview
from backtrack.plans.imports import DigestImport, advisory_import, import_entries
from backtrack.schemas import REPORT_LINES, REVIEW_DECISIONS
from backtrack.sources.store import LedgerStore, materialize, new_run_dir
from backtrack.sources.tables import Tables
from backtrack.streaming.common import current, run_available, start_available, table_stream
from backtrack.streaming.log import BatchLog, starting_ledger, with_first_seen

PARSED = ("kind STRING, doc_id STRING, doc_seq BIGINT, line_no INT, subsys STRING, sha STRING, line STRING, "
          "head BOOLEAN, cand BOOLEAN")
ANSWERS = "seq BIGINT, fix_id BIGINT, answer STRING"


def import_logged(log: BatchLog, start: Ledger, now=None) -> DigestImport:
    """The import of all logged digests into the starting ledger, as if they had come at once."""
    parsed = materialize(log.rows("doc_id", "line_no"), "digest-log")
    entries = digests.parsed_entries(parsed, parsed)
    candidates = digests.digest_candidates(parsed, entries)
    result = import_entries(start, digests.digest_subsystems(parsed, parsed), digests.paragraph_heads(parsed, entries), candidates, now)
    pairs = candidates.join(parsed.select("doc_id", "line_no", "seen"), ["doc_id", "line_no"])
    return replace(result, ledger=replace(result.ledger, fixes=with_first_seen(result.ledger.fixes, start.fixes, pairs)))


def set_aside(result: DigestImport) -> dict[str, DataFrame]:
    """What an import reports: rejected lines, and the reports without a subject, which add nothing."""
    return {"rejects": result.rejected, "quarantine": result.reports.filter("subsys IS NULL").select("doc_id")}


def stream_digest_import(spark: SparkSession, root: str, now=None, run_dir: str | None = None) -> DataFrame:
    """Import digests as they arrive; returns the ledger after everything has arrived.

    Reports may arrive in any order and number: ids follow the order of the reports.
    """
    run_dir = run_dir or new_run_dir(spark, "digest-stream")
    store = LedgerStore(spark, f"{run_dir}/ledger")
    start = starting_ledger(spark, run_dir, Tables(spark, root).fix_ledger, FIX_NAMES)
    log = BatchLog(spark, f"{run_dir}/digests", PARSED)

    def apply(batch: DataFrame, batch_id: int) -> None:
        log.add(digests.parse_digests(batch), batch_id, now)
        result = import_logged(log, start, now)
        write_ledger(spark, store.root, result.ledger, batch_id, reports=set_aside(result))

    run_available(table_stream(spark, root, "digest_lines", REPORT_LINES).writeStream.foreachBatch(apply), f"{run_dir}/checkpoint")
    return current(store, "fixes", start.fixes).select("id", "sha", "branch", "subsys", "via", "done")


def live_backlog(spark: SparkSession, root: str, now=None, run_dir: str | None = None) -> DataFrame:
    """Open fixes per subsystem and branch, while digests and review answers arrive side by side.

    Both streams log what they deliver. After each batch of either, the ledger is built anew
    from both logs: first all reports, then all answers. So an answer that comes before the
    report of its fix waits in the log. Every version has the current overview beside it.
    """
    run_dir = run_dir or new_run_dir(spark, "live-backlog")
    store = LedgerStore(spark, f"{run_dir}/ledger")
    start = starting_ledger(spark, run_dir, Tables(spark, root).fix_ledger, FIX_NAMES)
    reports, answers = BatchLog(spark, f"{run_dir}/digests", PARSED), BatchLog(spark, f"{run_dir}/answers", ANSWERS)
    one_at_a_time = Lock()

    def publish() -> None:
        result = import_logged(reports, start, now)
        fixes = materialize(ops.mark_done(result.ledger.fixes, answers.rows("seq"), now), "live-fixes")
        write_ledger(spark, store.root, replace(result.ledger, fixes=fixes),
                     reports={"backlog": overview(fixes), **set_aside(result)})

    def reported(batch: DataFrame, batch_id: int) -> None:
        with one_at_a_time:
            reports.add(digests.parse_digests(batch), batch_id, now)
            publish()

    def answered(batch: DataFrame, batch_id: int) -> None:
        with one_at_a_time:
            answers.add(batch.select("seq", "fix_id", "answer"), batch_id, now)
            publish()

    running = [
        start_available(table_stream(spark, root, table, schema).writeStream.foreachBatch(apply), f"{run_dir}/{table}-checkpoint")
        for table, schema, apply in (("digest_lines", REPORT_LINES, reported), ("review_decisions", REVIEW_DECISIONS, answered))]
    for wait in running:
        wait()
    return overview(current(store, "fixes", start.fixes))


def stream_advisory_import(spark: SparkSession, root: str, now=None, run_dir: str | None = None) -> DataFrame:
    """Import security reports as they arrive; returns the CVE ledger afterwards.

    The advisory that a request belongs to, and its id, follow the order of the reports.
    """
    run_dir = run_dir or new_run_dir(spark, "advisory-stream")
    store = LedgerStore(spark, f"{run_dir}/ledger")
    t = Tables(spark, root)
    start = starting_ledger(spark, run_dir, t.cve_ledger, CVE_NAMES)
    log = BatchLog(spark, f"{run_dir}/advisories", "doc_id STRING, doc_seq BIGINT, line_no INT, line STRING")
    matters = F.col("line").rlike(ADVISORY_HEADER) | F.col("line").rlike(BACKPORT_REQUEST)

    def apply(batch: DataFrame, batch_id: int) -> None:
        log.add(batch.filter(matters).select("doc_id", "doc_seq", "line_no", "line"), batch_id, now)
        lines = materialize(log.rows("doc_id", "line_no"), "advisory-log")
        result = advisory_import(lines.drop("seen"), start, t.tree_lines, now)
        pairs = lines.select(
            extract("line", BACKPORT_REQUEST, 3).alias("sha"), extract("line", BACKPORT_REQUEST).alias("branch"), "seen")
        fixes = with_first_seen(result.ledger.fixes, start.fixes, pairs)
        write_ledger(spark, store.root, replace(result.ledger, fixes=fixes), batch_id, reports={"rejects": result.rejected})

    run_available(table_stream(spark, root, "advisory_lines", REPORT_LINES).writeStream.foreachBatch(apply), f"{run_dir}/checkpoint")
    return current(store, "fixes", start.fixes).select("id", "sha", "branch", "kver", "ref", "potential", "fixed_by")
