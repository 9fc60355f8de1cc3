"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch is reduced to one row
per digest, compared with the index by a sort-merge anti-join that leaves the index where
it lies, and the digests that are new are appended to the same buckets.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.llm.common import lower_ascii, numbered, read, without
from backtrack.sources.store import materialize, new_run_dir


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text in UTF-8 with A-Z lower-cased; null is empty."""
    return F.sha2(lower_ascii(text), 256)


class DigestIndex:
    """Digests seen so far and the document that stands for each, kept below ``path``.

    The files outlive the session: opening the same path again declares the table anew.
    ``buckets`` must stay the same for the life of an index; choose it so that a bucket of
    the full index fits a task (about 20 million digests to a GB).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add_new(self, groups: DataFrame, batch: str | None = None) -> None:
        """Append the rows (text_sha256, keep_id) whose digest the index lacks, as found by ``batch``."""
        fresh = groups.select("text_sha256", "keep_id").join(
            self.read().select("text_sha256").hint("merge"), "text_sha256", "left_anti")
        # Written elsewhere first: a table can't be read and appended to in one job.
        fresh = materialize(fresh.withColumn("batch", F.lit(batch).cast("string")), "new-digests")
        fresh.repartition(self.buckets, "text_sha256").write.insertInto(self.table)


def find_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text",
                    row_col: str | None = None, batch: str | None = None) -> DataFrame:
    """One row per row of ``docs``: id_col, keep_id, group_size, kept, text_sha256 (and row_col).

    Of equal texts the row with the largest id stays; a text that the index already has
    stays with the document recorded there, and no row of this batch is kept for it.
    ``group_size`` counts the equal texts of this batch. Null texts count as empty ones. A
    null id is smaller than any other. Rows that repeat an id and its text are all marked
    kept unless ``row_col`` names a column that tells rows apart; then only one is.

    ``batch`` names the batch. One that is run again, say after a failure, gets the same
    answer, as the digests that it has recorded itself count as new.
    """
    order = [id_col] + ([row_col] if row_col else [])
    prints = materialize(
        docs.select(*dict.fromkeys(order), text_digest(F.col(text_col)).alias("text_sha256")), "digests")
    groups = prints.groupBy("text_sha256").agg(
        F.max(F.struct(*order)).alias("last"), F.count(F.lit(1)).alias("group_size"))
    known = index.read().where(~F.col("batch").eqNullSafe(F.lit(batch)) if batch else F.lit(True)).select("text_sha256", F.col("keep_id").alias("known_id"), F.lit(True).alias("known"))
    # Written before the join with all rows, so that both of its sides are shuffled and
    # Spark can split the partition of a text that very many documents share.
    groups = materialize(
        groups.join(known.hint("merge"), "text_sha256", "left").select(
            "text_sha256", "group_size", "last", "known",
            F.when(F.col("known"), F.col("known_id")).otherwise(F.col(f"last.{id_col}")).alias("keep_id")),
        "digest-groups")
    index.add_new(groups.where("known IS NULL"), batch)
    is_last = F.struct(*order).eqNullSafe(F.col("last"))
    return prints.join(groups, "text_sha256").select(
        *dict.fromkeys(order), "keep_id", "group_size",
        (F.col("known").isNull() & is_last).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text",
                    batch: str | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, one for each text that the index did not have, of any
    length; ``batch`` as in :func:`find_duplicates`."""
    docs, row = numbered(docs)
    gone = materialize(find_duplicates(docs, index, id_col, text_col, row, batch).where("NOT kept").select(row), "copies")
    return without(docs, row, gone).drop(row)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents repeat another one's text, and which row of each group stays."""
    index = DigestIndex(spark, new_run_dir(spark, "digest-index"))
    return find_duplicates(read(spark, folder, "documents"), index)
