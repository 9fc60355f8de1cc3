"""Streaming jobs end in the same state as their batch counterparts, also when the input
arrives in several files and when a run is restarted."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from backtrack.plans.cve import record_cve_resolutions
from backtrack.sources.tables import read_table
from backtrack.streaming.imports import stream_advisory_import, stream_digest_import
from backtrack.streaming.review import stream_review_decisions
from tests.compare import assert_same


def split_table(src_root, name, col, parts, others):
    """A new folder holding ``name`` as ``parts`` files cut at ``col`` values (whole
    reports per file), written in arrival order, plus copies of ``others``."""
    dst = tempfile.mkdtemp(prefix="split-")
    t = pq.read_table(f"{src_root}/{name}.parquet")
    values = sorted(set(t.column(col).to_pylist()))
    size = -(-len(values) // parts)
    for i in range(parts):
        chunk = values[i * size:(i + 1) * size]
        path = f"{dst}/{name}-{i:03d}.parquet"
        pq.write_table(t.filter(pc.is_in(t.column(col), pa.array(chunk))), path)
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    for other in others:
        shutil.copy(f"{src_root}/{other}.parquet", f"{dst}/{other}.parquet")
    return dst


def test_stream_digest_restart_changes_nothing(spark, sf01):
    run = tempfile.mkdtemp(prefix="stream-")
    first = stream_digest_import(spark, sf01, run_dir=run).collect()
    again = stream_digest_import(spark, sf01, run_dir=run).collect()
    assert_same(again, first)


def test_stream_review_decisions_matches_batch_flags(spark, sf01):
    from backtrack.plans.review import apply_review_decisions

    batch = apply_review_decisions(spark, sf01).select("id", "sha", "branch", "done")
    assert_same(stream_review_decisions(spark, sf01).collect(), batch.collect())


def test_record_resolutions_latest_seq_wins(spark, sf01):
    res = read_table(spark, sf01, "cve_resolutions")
    top = res.groupBy("fix_id").agg(F.max(F.struct("seq", "fixed_by")).alias("m")).select(
        F.col("fix_id").alias("id"), F.col("m.fixed_by").alias("want")
    )
    got = record_cve_resolutions(spark, sf01).join(top, "id")
    assert got.filter(F.col("fixed_by") != F.col("want")).count() == 0


def test_daily_activity_with_late_rows_in_later_batches(spark, sf01):
    from backtrack.plans.expected_sql import expected_sql
    from backtrack.streaming.review import review_activity_daily
    from tests.compare import duckdb_rows

    root = split_table(sf01, "review_decisions", "seq", 4, [])
    want = duckdb_rows(sf01, expected_sql()["review_activity_daily"])
    assert_same(review_activity_daily(spark, root).collect(), want)


def test_daily_activity_restart_counts_once(spark, sf01):
    from backtrack.streaming.review import review_activity_daily

    run = tempfile.mkdtemp(prefix="daily-")
    first = review_activity_daily(spark, sf01, run_dir=run).collect()
    assert_same(review_activity_daily(spark, sf01, run_dir=run).collect(), first)


def test_daily_activity_counts_answers_delivered_months_late(spark):
    from datetime import date, datetime

    from backtrack.schemas import REVIEW_DECISIONS
    from backtrack.sources.store import LedgerStore
    from backtrack.streaming.review import review_activity_daily

    root, run = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="daily-")
    # The answers are made up for the test.
    first = [(1, 10, "y", datetime(2024, 3, 1, 9)), (2, 11, "n", datetime(2024, 6, 1, 9))]
    late = [(1, 10, "y", datetime(2024, 3, 1, 9)), (3, 12, "y", datetime(2024, 3, 1, 23)), (4, 10, "n", datetime(2024, 1, 5, 0))]
    for name, rows in (("review_decisions", first), ("review_decisions-1", late)):
        spark.createDataFrame(rows, REVIEW_DECISIONS).write.parquet(f"{root}/{name}.parquet")
        found = review_activity_daily(spark, root, run_dir=run).collect()
    assert sorted(map(tuple, found)) == [
        (date(2024, 1, 5), 1, 0, 1), (date(2024, 3, 1), 2, 2, 2), (date(2024, 6, 1), 1, 0, 1)]
    days = LedgerStore(spark, f"{run}/days").read("days").collect()
    assert sorted((r.day.month, r.final) for r in days) == [(1, True), (3, True), (6, False)]
