"""The first release of every commit, kept between exports of the history.

New commits and tags change few labels: those of commits that no release had, and seldom
others. So the next export is labelled from the stored labels. The walk starts where a tag or
a new link undercuts them, and stays among commits that it can still improve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.operators.commits import distinct_commits
from backtrack.operators.graph import spread_labels
from backtrack.sources.store import LedgerStore, scratch_tables

LABEL = "STRUCT<tag_ts: TIMESTAMP_NTZ, tag: STRING>"
UNRELEASED = "no tag yet"


def label_history(spark: SparkSession, commits: DataFrame, tags: DataFrame, label_dir: str) -> LedgerStore:
    """Write the next version of ``labels(sha, v, old_tag)`` and ``tags``, for an export of all
    commits and tags.

    ``v`` is the earliest tag that contains the commit, or null. If commits or tags vanished or
    tags moved, all labels are found anew. Nothing is stored when parents form a cycle.
    """
    store = LedgerStore(spark, label_dir)
    tags = tags.select("tag", "sha", "tag_ts").distinct()
    with scratch_tables(spark, "label-update") as write:
        if store.latest():
            before, old_tags = store.read("labels").select("sha", "v"), store.read("tags")
        else:
            before, old_tags = spark.createDataFrame([], f"sha STRING, v {LABEL}"), tags.limit(0)
        old = before.select("sha", "v", F.coalesce("v.tag", F.lit(UNRELEASED)).alias("old_tag"))
        state = write(distinct_commits(commits, "parents").join(old, "sha", "left"))
        if state.filter("old_tag IS NOT NULL").count() < before.count() or not old_tags.join(
                tags, old_tags.columns, "left_anti").isEmpty():
            state = state.withColumn("v", F.lit(None).cast(LABEL))
        found = improved_labels(state, tags, write)
        labels = state.join(found, state["sha"] == found["node"], "left").select(
            "sha", F.when(F.col("found") < F.col("v"), F.col("found")).otherwise(F.coalesce("v", "found")).alias("v"), "old_tag")
        store.write({"labels": labels, "tags": tags})
    return store


def improved_labels(state: DataFrame, tags: DataFrame, write) -> DataFrame:
    """``(node, found)``: labels that reach commits of ``state(sha, parents, v, old_tag)`` from tags
    and links that are new. Where ``v`` is less, it stays right."""
    label = F.struct("tag_ts", "tag")
    from_tags = tags.join(state.select("sha", "v"), "sha").filter(F.col("v").isNull() | (label < F.col("v"))).select(
        F.col("sha").alias("node"), label.alias("v"))
    # An old commit's label passes on to parents that were missing.
    added = state.filter("old_tag IS NULL").select(F.col("sha").alias("node"))
    from_links = state.filter("v IS NOT NULL").select(F.explode("parents").alias("node"), "v").join(added, "node", "left_semi")
    seeds = write(from_tags.unionByName(from_links))
    least = seeds.agg(F.min("v").alias("v")).first().v
    if least is None:
        return seeds.withColumnRenamed("v", "found")
    bound = F.struct(F.lit(str(least.tag_ts)).cast("timestamp_ntz").alias("tag_ts"), F.lit(least.tag).alias("tag"))
    open_ = write(state.filter(F.col("v").isNull() | (F.col("v") > bound)).select("sha", "parents"))
    return write(spread_labels(open_, seeds, write).withColumnRenamed("v", "found"))


def first_releases(store: LedgerStore) -> DataFrame:
    """``(sha, tag)`` of the newest version; 'no tag yet' where no release has the commit."""
    return store.read("labels").select("sha", F.coalesce("v.tag", F.lit(UNRELEASED)).alias("tag"))


def label_changes(store: LedgerStore) -> DataFrame:
    """``(sha, old_tag, new_tag)`` of commits that the newest version added or labelled otherwise."""
    now = store.read("labels").select("sha", "old_tag", F.coalesce("v.tag", F.lit(UNRELEASED)).alias("new_tag"))
    return now.filter("NOT (old_tag <=> new_tag)")
