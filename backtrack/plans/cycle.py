"""Working rounds over one stored ledger: several jobs, each continuing from the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backtrack.plans.backlog import overview
from backtrack.plans.imports import write_digest_import
from backtrack.plans.reconcile import write_prune
from backtrack.plans.review import write_review
from backtrack.sources.store import LedgerStore, new_run_dir


def weekly_refresh(spark: SparkSession, root: str, now=None, store_dir: str | None = None) -> DataFrame:
    """Import every digest, prune what the branches carry or blacklist, and count the
    open fixes per subsystem and branch. Both ledger versions and the prune audit are
    written to the same store; a report without a subject stops the run before any
    write."""
    store_dir = store_dir or new_run_dir(spark, "ledger")
    write_digest_import(spark, root, now, store_dir)
    return overview(write_prune(spark, root, store_dir).read("fixes"))


def ledger_work_cycle(spark: SparkSession, root: str, now=None, store_dir: str | None = None, cycle: str = "cycle") -> DataFrame:
    """Import the digests, apply the review answers, prune, and import the digests again.

    Each job writes one version, which names the job. A run that stopped in between goes on
    after the last job that was completed; ``cycle`` tells one round in a store from the next.
    """
    store_dir = store_dir or new_run_dir(spark, "ledger")
    jobs = [
        lambda step: write_digest_import(spark, root, now, store_dir, step),
        lambda step: write_review(spark, root, now, store_dir, step),
        lambda step: write_prune(spark, root, store_dir, step),
        lambda step: write_digest_import(spark, root, now, store_dir, step),
    ]
    steps = [f"{cycle}: job {n} of {len(jobs)}" for n in range(1, len(jobs) + 1)]
    store = LedgerStore(spark, store_dir)
    last = store.last_step()
    for n in range(steps.index(last) + 1 if last in steps else 0, len(jobs)):
        jobs[n](steps[n])
    return store.read("fixes")
