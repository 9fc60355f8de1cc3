"""Readers for the exported tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backtrack.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one exported table below ``root``.

    A missing table raises (Spark's own "path does not exist" error) instead of
    yielding an empty frame, so a job never reports an empty backlog for a ledger
    that was never written.
    """
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one export folder: ``Tables(spark, root).fix_ledger``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
