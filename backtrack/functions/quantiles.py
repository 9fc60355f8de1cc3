"""Exact per-group order statistics without gathering a group into one task.

``percentile_approx`` brackets the wanted rank within a narrow value range per group.
Rows below the bracket are only counted; rows inside it are reduced to (value, count)
pairs, and a running sum over those few distinct values finds the exact value. A group
holding a third of all rows therefore costs two aggregations, not one giant sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000


def exact_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``(*keys, n, median)``; with an even count the mean of the two middle values."""
    e = 2.0 / ACCURACY
    stats = df.groupBy(*keys).agg(
        F.count(F.col(value)).alias("n"),
        F.percentile_approx(value, [max(0.0, 0.5 - e), min(1.0, 0.5 + e)], ACCURACY).alias("_b"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    stats = stats.select(
        *keys,
        "n",
        # widen to the extremes when the bracket edge is the first or last value
        F.when(F.col("_b")[0] <= F.col("_min"), F.col("_min")).otherwise(F.col("_b")[0]).alias("lo"),
        F.when(F.col("_b")[1] >= F.col("_max"), F.col("_max")).otherwise(F.col("_b")[1]).alias("hi"),
        ((F.col("n") + 1) / 2).cast("bigint").alias("k1"),
        (F.col("n") / 2).cast("bigint").alias("_h"),
    ).withColumn("k2", F.col("_h") + 1).drop("_h")
    j = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull()).join(stats, keys)
    below = j.filter(F.col("_v") < F.col("lo")).groupBy(*keys).agg(F.count(F.lit(1)).alias("below"))
    mid = (
        j.filter((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    run = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    mid = mid.withColumn("cum", F.sum("c").over(run))
    mid = mid.join(stats.select(*keys, "k1", "k2"), keys).join(below, keys, "left").withColumn(
        "below", F.coalesce("below", F.lit(0))
    )
    first = F.col("below") + F.col("cum") - F.col("c") + 1
    last = F.col("below") + F.col("cum")
    picked = mid.groupBy(*keys).agg(
        F.max(F.when((first <= F.col("k1")) & (F.col("k1") <= last), F.col("_v"))).alias("v1"),
        F.max(F.when((first <= F.col("k2")) & (F.col("k2") <= last), F.col("_v"))).alias("v2"),
    )
    return stats.select(*keys, "n").join(picked, keys, "left").select(
        *keys, "n", ((F.col("v1") + F.col("v2")) / 2).alias("median")
    )
