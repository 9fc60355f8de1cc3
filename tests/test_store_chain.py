"""Jobs that share a ledger store build on each other; streams read folders of part files."""

import os

import pytest
from pyspark.sql import functions as F

from backtrack.functions.patterns import CONSIDERED
from backtrack.schemas import TABLES
from backtrack.sources.tables import read_table
from backtrack.streaming.common import table_stream


def rows(df):
    return sorted(map(tuple, df.collect()))


def ids(df):
    return {r.id for r in df.select("id").collect()}


def test_stream_reads_a_table_stored_as_a_folder(spark, data_dir, tmp_path):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/digest_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "digest_lines.parquet"))
    out = str(tmp_path / "out")
    query = (
        table_stream(spark, str(tmp_path), "digest_lines", TABLES["digest_lines"]).writeStream.format("parquet")
        .option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start(out))
    query.awaitTermination()
    assert os.path.isdir(out) and spark.read.parquet(out).count() == lines.count()


def test_a_carriage_return_after_a_branch_is_no_match(spark):
    lines = spark.createDataFrame([("  Considered for br-0",), ("  Considered for br-0\r",)], "line string")
    assert [r.hit for r in lines.select(F.col("line").rlike(CONSIDERED).alias("hit")).collect()] == [True, False]
