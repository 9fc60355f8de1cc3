"""Logs of what streams delivered, from which ledgers are built in a fixed order.

New fixes get ids in the order of the reports, not of their arrival, so a ledger can't be built
by adding each batch to the last one. Every batch is logged instead, reduced to the lines that
matter, and the ledger is the starting one with the whole log applied in report order. How
deliveries were cut or interleaved leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.functions.patterns import now_lit
from backtrack.operators.stored import Ledger, new_ledger, newest_ledger, write_ledger
from backtrack.sources.store import LedgerStore, path_exists


class BatchLog:
    """Rows by the batch that delivered them. A batch that is repeated replaces its own rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def add(self, rows: DataFrame, batch_id: int, now=None) -> None:
        rows.withColumn("seen", now_lit(now)).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def rows(self, *key: str) -> DataFrame:
        """All rows, once for each ``key``: as first delivered, with that batch's time as ``seen``."""
        schema = f"{self.schema}, seen TIMESTAMP_NTZ, batch BIGINT"
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema).drop("batch")
        log = self.spark.read.schema(schema).parquet(self.path)
        rest = [c for c in log.columns if c not in ("batch", *key)]
        return log.groupBy(*key).agg(F.min(F.struct("batch", *rest)).alias("first")).select(
            *key, *[F.col(f"first.{c}").alias(c) for c in rest])


def starting_ledger(spark: SparkSession, run_dir: str, exported: DataFrame, columns: dict[str, str]) -> Ledger:
    """The ledger that a stream began with; stored by its first run for all later ones."""
    path = f"{run_dir}/start"
    if LedgerStore(spark, path).latest() is None:
        write_ledger(spark, path, new_ledger(exported, columns))
    return newest_ledger(spark, path, lambda: exported, columns)


def with_first_seen(fixes: DataFrame, start: DataFrame, pairs: DataFrame) -> DataFrame:
    """New fixes were created when the first batch with their (sha, branch) arrived, as ``pairs`` tells."""
    first = pairs.groupBy("sha", "branch").agg(F.min("seen").alias("seen"))
    new = fixes.join(start.select("id"), "id", "left_anti").join(first, ["sha", "branch"], "left")
    new = new.withColumn("created", F.coalesce("seen", "created")).withColumn("updated", F.coalesce("seen", "updated"))
    return fixes.join(start.select("id"), "id", "left_semi").select(*fixes.columns).unionByName(new.select(*fixes.columns))
