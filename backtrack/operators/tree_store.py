"""What the files of the product branches say about upstream commits, kept between exports.

Each version holds the files that can name commits, with a digest of their lines, and the
commits they name. The next export is compared by digest, and only new and changed files are
parsed; what vanished files named is forgotten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.operators.trees import carried, file_commits, source_tree
from backtrack.sources.store import LedgerStore, materialize

FILE = ["branch", "path"]
DIGEST = ["lines", "low", "high"]


def file_digests(tree: DataFrame) -> DataFrame:
    """``(branch, path, lines, low, high)`` for each patch file and blacklist: the number of lines
    and 128 bits over them. Lines add up in any order, so a long file spreads over many tasks."""
    files = source_tree(tree).filter((F.col("path") == "blacklist.conf") | F.col("path").startswith("patches."))
    return files.groupBy(F.col("ref").alias("branch"), "path").agg(
        F.count("*").alias("lines"), F.bit_xor(F.xxhash64("line_no", "line")).alias("low"),
        F.bit_xor(F.xxhash64(F.lit("high"), "line_no", "line")).alias("high"))


def take_in_tree(spark: SparkSession, tree: DataFrame, tree_dir: str) -> LedgerStore:
    """Write the next version of ``files`` and ``commits(branch, path, sha)`` for a new export.
    The report ``parsed`` lists the files that had to be parsed."""
    store = LedgerStore(spark, tree_dir)
    files = file_digests(tree)
    if not store.latest():
        store.write({"files": files, "commits": file_commits(tree).distinct()}, reports={"parsed": files.select(*FILE)})
        return store
    same = store.read("files").withColumn("same", F.lit(True))
    files = materialize(files.join(same, [*FILE, *DIGEST], "left"), "tree-files")
    changed = files.filter("same IS NULL").select(*FILE)
    lines = tree.join(changed.withColumnRenamed("branch", "ref"), ["ref", "path"], "left_semi")
    kept = store.read("commits").join(files.filter("same").select(*FILE), FILE, "left_semi")
    store.write({"files": files.drop("same"), "commits": kept.unionByName(file_commits(lines).distinct())},
                reports={"parsed": changed})
    return store


def carry_changes(store: LedgerStore) -> DataFrame:
    """``(branch, sha, old_patches, new_patches, old_blacklisted, new_blacklisted)`` where the two
    newest versions differ. Before the first export, no branch had anything."""
    versions = store.committed_versions()
    new = carried(store.read("commits"))
    old = carried(store.read("commits", versions[-2])) if len(versions) > 1 else new.limit(0)

    def named(state: DataFrame, age: str) -> DataFrame:
        return state.withColumnsRenamed({c: f"{age}_{c}" for c in ("patches", "blacklisted")})

    both = named(old, "old").join(named(new, "new"), ["branch", "sha"], "full").na.fill(0).na.fill(False)
    return both.filter("old_patches <> new_patches OR old_blacklisted <> new_blacklisted").select(
        "branch", "sha", "old_patches", "new_patches", "old_blacklisted", "new_blacklisted")
