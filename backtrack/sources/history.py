"""Readers for exported upstream history (commits and release tags)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backtrack.schemas import COMMIT_LOG, RELEASE_TAGS


def read_commits(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Commits exported as Parquet or JSON lines, with the explicit commit schema."""
    reader = spark.read.schema(COMMIT_LOG)
    if fmt == "json":
        return reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)
    return reader.parquet(path)


def read_tags(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Release tags exported as Parquet or JSON lines."""
    reader = spark.read.schema(RELEASE_TAGS)
    if fmt == "json":
        return reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)
    return reader.parquet(path)
