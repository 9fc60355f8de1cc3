"""Running values along an ordered sequence without one window per sequence.

A window partitioned by report puts a whole report into one task, which is fine for
ordinary reports but not for one that holds a third of all lines. Here the order is cut
into buckets of at most ``BUCKET`` positions: the running value inside a bucket is a
window over that bucket only, and the value carried in from earlier buckets comes from a
table with one row per bucket. No window ever sees more than one bucket of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 65536
#: Neighbouring reports whose sums are added up in one task.
RANGE = 4096


def running_total(df: DataFrame, part: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all earlier rows, by ``order`` within each
    ``part`` group. The first of ``order`` is a whole number; sums run within ranges of it,
    and then over a table with one row per range."""
    d = df.withColumn("_rt_range", F.floor(F.col(order[0]) / F.lit(RANGE)).cast("bigint"))
    within = Window.partitionBy(*part, "_rt_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*part).orderBy("_rt_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = d.groupBy(*part, "_rt_range").agg(F.sum(value).alias("_rt_sum"))
    before = totals.select(*part, "_rt_range", F.sum("_rt_sum").over(earlier).alias("_rt_before"))
    return d.withColumn("_rt_in", F.sum(value).over(within)).join(before, [*part, "_rt_range"]).withColumn(
        out, F.coalesce("_rt_in", F.lit(0)) + F.coalesce("_rt_before", F.lit(0))).drop("_rt_range", "_rt_in", "_rt_before")


def running_last(
    df: DataFrame, part: list[str], order: str, value: str, out: str, bucket: int | None = None, before: bool = False
) -> DataFrame:
    """Adds ``out``: the last non-NULL ``value`` at or before each row, in ``order``
    (an integer position) within each ``part`` group; with ``before``, only before it."""
    bucket = BUCKET if bucket is None else bucket
    d = df.withColumn("_rl_bk", F.floor(F.col(order) / F.lit(bucket)).cast("bigint"))
    in_bucket = Window.partitionBy(*part, "_rl_bk").orderBy(order).rowsBetween(Window.unboundedPreceding, -before)
    d = d.withColumn("_rl_in", F.last(F.col(value), True).over(in_bucket))
    buckets = d.groupBy(*part, "_rl_bk").agg(
        F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v")))).alias("_rl_m")
    )
    earlier = Window.partitionBy(*part).orderBy("_rl_bk").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*part, "_rl_bk", F.last(F.col("_rl_m.v"), True).over(earlier).alias("_rl_carry"))
    return (
        d.join(carry, [*part, "_rl_bk"], "left")
        .withColumn(out, F.coalesce(F.col("_rl_in"), F.col("_rl_carry")))
        .drop("_rl_bk", "_rl_in", "_rl_carry")
    )
