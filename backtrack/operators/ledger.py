"""Ledger maintenance: append, update and delete as whole-table DataFrame jobs.

Each function returns new tables and leaves its inputs alone; the caller writes the
result as a new ledger version. The fix ledger is keyed by (sha, branch), the CVE
ledger likewise, and ids grow from the current maximum in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backtrack.functions.patterns import is_yes, now_lit
from backtrack.operators.ids import assign_ids, max_id
from backtrack.sources.store import materialize

FIX_COLUMNS = ["id", "sha", "branch", "subsys", "via", "done", "created", "updated"]
CVE_COLUMNS = ["id", "sha", "branch", "kver", "ref", "potential", "fixed_by", "created", "updated"]
KEY = ["sha", "branch"]


def first_per_key(rows: DataFrame, key: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """The earliest row per key by ``order``. A min over a struct aggregates map-side,
    so a key repeated in a third of all rows costs no more than any other."""
    return rows.groupBy(*key).agg(F.min(F.struct(*order, *carry)).alias("_f")).select(
        *key, *[F.col(f"_f.{c}").alias(c) for c in order + carry]
    )


def split_candidates(ledger: DataFrame, candidates: DataFrame, carry: list[str], base: int | None = None):
    """Accept the first candidate of each (sha, branch) pair the ledger lacks; every
    other candidate is rejected and points at the fix that holds its pair.

    Returns ``(accepted, rejected)``; accepted rows get ids after the ledger's maximum in
    (doc_seq, line_no) order, rejected rows carry ``fix_id``.
    """
    order = ["doc_seq", "line_no"]
    firsts = first_per_key(candidates, KEY, order, ["doc_id", *carry])
    new = firsts.join(ledger.select(*KEY), KEY, "left_anti")
    start = max_id(ledger) if base is None else base
    # written once: both the new ledger and the rejects read the accepted rows
    accepted = materialize(assign_ids(new, start, "doc_seq", ["line_no"]), "accepted")
    holders = ledger.select(*KEY, F.col("id").alias("fix_id"), F.lit(None).cast("string").alias("_doc"),
                            F.lit(None).cast("int").alias("_no")).unionByName(
        accepted.select(*KEY, F.col("id").alias("fix_id"), F.col("doc_id").alias("_doc"),
                        F.col("line_no").alias("_no"))
    )
    rejected = candidates.join(holders, KEY).filter(
        F.col("_doc").isNull() | (F.col("_doc") != F.col("doc_id")) | (F.col("_no") != F.col("line_no"))
    ).drop("_doc", "_no")
    return accepted, rejected


def ingest_fixes(ledger: DataFrame, candidates: DataFrame, now=None):
    """Append new fixes from digest candidates; returns ``(ledger, rejected)``."""
    accepted, rejected = split_candidates(ledger, candidates, ["subsys", "via"])
    ts = now_lit(now)
    added = accepted.select(
        "id", "sha", "branch", "subsys", "via", F.lit(False).alias("done"), ts.alias("created"), ts.alias("updated")
    )
    return ledger.select(*FIX_COLUMNS).unionByName(added), rejected


def ingest_cve_fixes(cve: DataFrame, requests: DataFrame, versions: DataFrame, now=None):
    """Append new CVE fixes from backport requests that have a current advisory.

    ``versions(branch, kver)`` gives the kver of branches new to the ledger; an existing
    branch keeps its stored kver. Returns ``(ledger, accepted, rejected)``; rejected rows
    have ``fix_id`` of the fix holding their pair.
    """
    with_ref = requests.filter(F.col("ref").isNotNull())
    accepted, rejected = split_candidates(cve, with_ref, ["ref", "potential"])
    stored = cve.groupBy("branch").agg(F.min("kver").alias("_kv"))
    ts = now_lit(now)
    added = (
        accepted.join(stored, "branch", "left")
        .join(versions.select("branch", F.col("kver").alias("_tv")), "branch", "left")
        .select(
            "id", "sha", "branch", F.coalesce("_kv", "_tv").cast("int").alias("kver"), "ref", "potential",
            F.lit(None).cast("string").alias("fixed_by"), ts.alias("created"), ts.alias("updated"),
        )
    )
    return cve.select(*CVE_COLUMNS).unionByName(added), accepted, rejected


def mark_done(ledger: DataFrame, decisions: DataFrame, now=None) -> DataFrame:
    """Set done and refresh updated on every fix with at least one 'Y' answer."""
    yes_ids = decisions.filter(is_yes("answer")).select(F.col("fix_id").alias("id")).distinct()
    hit = ledger.join(yes_ids.withColumn("_yes", F.lit(True)), "id", "left")
    ts = now_lit(now)
    return hit.select(
        "id", "sha", "branch", "subsys", "via",
        F.when(F.col("_yes"), F.lit(True)).otherwise(F.col("done")).alias("done"),
        "created",
        F.when(F.col("_yes"), ts).otherwise(F.col("updated")).alias("updated"),
    )


def latest_resolutions(resolutions: DataFrame) -> DataFrame:
    """The resolution with the highest seq for each fix id: ``(id, fixed_by, seq)``."""
    return resolutions.groupBy("fix_id").agg(F.max(F.struct("seq", "fixed_by")).alias("_r")).select(
        F.col("fix_id").alias("id"), F.col("_r.fixed_by").alias("fixed_by"), F.col("_r.seq").alias("seq")
    )


def record_cve_fix(cve: DataFrame, resolutions: DataFrame, now=None) -> DataFrame:
    """Link each CVE fix to its latest recorded product commit and refresh updated."""
    last = latest_resolutions(resolutions).select("id", F.col("fixed_by").alias("_fb"), F.lit(True).alias("_hit"))
    ts = now_lit(now)
    return cve.join(last, "id", "left").select(
        "id", "sha", "branch", "kver", "ref", "potential",
        F.when(F.col("_hit"), F.col("_fb")).otherwise(F.col("fixed_by")).alias("fixed_by"),
        "created",
        F.when(F.col("_hit"), ts).otherwise(F.col("updated")).alias("updated"),
    )


def prune_fixes(ledger: DataFrame, evidence: DataFrame):
    """Delete fixes found in ``evidence(branch, sha, reason)``; returns ``(ledger, dropped)``."""
    keys = evidence.select("branch", "sha").distinct()
    kept = ledger.join(keys, ["branch", "sha"], "left_anti")
    dropped = ledger.join(evidence, ["branch", "sha"]).select("id", "branch", "sha", "reason")
    return kept.select(*ledger.columns), dropped


def drop_orphans(before: DataFrame, after: DataFrame) -> DataFrame:
    """Counts of sha, via and branch values of ``before`` that no row of ``after`` uses."""
    parts = []
    for dim in ("sha", "via", "branch"):
        gone = (
            before.select(dim).filter(F.col(dim).isNotNull()).distinct()
            .join(after.select(dim).filter(F.col(dim).isNotNull()).distinct(), dim, "left_anti")
        )
        parts.append(gone.agg(F.count(F.lit(1)).alias("dropped")).select(F.lit(dim).alias("dimension"), "dropped"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_delete(ledger: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Delete every fix whose ``column`` is in the one column of ``values``; NULLs stay."""
    if column not in ("branch", "subsys", "via", "sha", "ref", "fixed_by"):
        raise ValueError(f"cannot cascade on {column!r}")
    gone = values.toDF(column)
    return ledger.join(gone, column, "left_anti").select(*ledger.columns)


def check_constraints(fix: DataFrame, cve: DataFrame) -> DataFrame:
    """Rows of both ledgers that break a key, uniqueness, not-null or version rule."""
    def rules(df, ledger, nullable):
        # counted per id with a map-side aggregation, then joined back (every copy is listed)
        twice = df.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("id")
        dup_id = df.select("id").join(twice, "id")
        lowest = df.filter(F.col("sha").isNotNull() & F.col("branch").isNotNull()).groupBy(*KEY).agg(
            F.min("id").alias("_min")
        )
        dup_pair = df.join(lowest, KEY).filter(F.col("id") != F.col("_min")).select("id")
        cols = [c for c in df.columns if c != nullable]
        null = df.filter(F.greatest(*[F.col(c).isNull() for c in cols])).select("id")
        out = (
            dup_id.select(F.lit("duplicate_id").alias("rule"), "id")
            .unionByName(dup_pair.select(F.lit("duplicate_pair").alias("rule"), "id"))
            .unionByName(null.select(F.lit("null").alias("rule"), "id"))
        )
        return out.select(F.lit(ledger).alias("ledger"), "rule", "id")

    fix_out = rules(fix, "fix", "via").unionByName(
        fix.filter(~F.coalesce(F.col("sha").rlike(r"^[a-f0-9]{12}\z"), F.lit(False))).select(
            F.lit("fix").alias("ledger"), F.lit("bad_sha").alias("rule"), "id"
        )
    )
    kv = cve.groupBy("branch").agg(F.countDistinct("kver").alias("_k")).filter(F.col("_k") > 1)
    cve_out = rules(cve, "cve", "fixed_by").unionByName(
        cve.join(kv.select("branch"), "branch", "left_semi").select(
            F.lit("cve").alias("ledger"), F.lit("kver_conflict").alias("rule"), "id"
        )
    )
    return fix_out.unionByName(cve_out)


def expand_fixes(ledger: DataFrame, ordered: bool = False) -> DataFrame:
    """The readable fix ledger ``(id, done, subsys, branch, sha, via, created, updated)``;
    the ordered form sorts by subsys, branch, id. Ledger versions are stored in this
    expanded form, so no dimension joins are needed."""
    out = ledger.select("id", "done", "subsys", "branch", "sha", "via", "created", "updated")
    return out.orderBy("subsys", "branch", "id") if ordered else out
