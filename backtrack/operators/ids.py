"""Dense, ordered id assignment without moving all rows to one partition.

A global ``row_number`` over a whole table runs in a single task. Instead, rows are
numbered inside bounded slices of their document (in parallel), and each slice's offset
is a running sum over the per-slice counts, added up range by range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from backtrack.functions.running import BUCKET, running_total


def max_id(df: DataFrame, col: str = "id") -> int:
    """The largest id of a table, 0 when it is empty (one scalar to the Spark driver)."""
    return df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0]


def assign_ids(
    df: DataFrame,
    base: int | Column,
    doc_col: str,
    order_cols: list[str],
    id_col: str = "id",
    part: tuple[str, ...] = (),
) -> DataFrame:
    """Number rows base+1, base+2, ... in (doc_col, *order_cols) order, within each ``part``.

    ``doc_col`` is a whole number. When the first of ``order_cols`` is one too (a line
    number), rows are numbered inside buckets of at most ``BUCKET`` positions of a document,
    so even a document holding a third of all rows is numbered by many tasks; the offsets
    come from a table with one row per (document, bucket).
    """
    group = [*part, doc_col]
    if order_cols and isinstance(df.schema[order_cols[0]].dataType, (IntegerType, LongType)):
        df = df.withColumn("_bk", F.floor(F.col(order_cols[0]) / F.lit(BUCKET)).cast("bigint"))
        group.append("_bk")
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_total(counts, list(part), group[len(part):], "_n", "_off").drop("_n")
    in_group = Window.partitionBy(*group).orderBy(*order_cols)
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (
        df.join(offsets, group)
        .withColumn(id_col, (base_col + F.col("_off") + F.row_number().over(in_group)).cast("bigint"))
        .drop("_off", "_bk")
    )


def upsert_dimension(dim: DataFrame, rows: DataFrame, key: str, order_cols: list[str], part: tuple[str, ...] = ()) -> DataFrame:
    """Add keys of ``rows`` that ``dim(id, key, ...)`` lacks, with new ids in order of first
    appearance by ``order_cols``; existing rows never change. With ``part``, several
    dimensions lie in one table, each with ids of its own."""
    keys = [*part, key]
    extra = [c for c in dim.columns if c not in ("id", *keys)]
    first = rows.filter(F.col(key).isNotNull()).groupBy(*keys).agg(
        F.min(F.struct(*order_cols, *extra)).alias("_first")
    )
    new = first.join(dim.select(*keys), keys, "left_anti").select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in order_cols + extra]
    )
    if part:
        new = new.join(dim.groupBy(*part).agg(F.max("id").alias("_last")), list(part), "left")
        base: int | Column = F.coalesce("_last", F.lit(0))
    else:
        base = max_id(dim)
    numbered = assign_ids(new, base, order_cols[0], order_cols[1:] + [key], part=part)
    return dim.unionByName(numbered.select(*dim.columns))
