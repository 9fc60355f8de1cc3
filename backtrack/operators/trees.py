"""Rules over exported source trees (``tree_lines``: repo, ref, path, line_no, line).

A product branch is ``repo = 'source'`` with ``ref`` = branch name; the stable queue is
``repo = 'stable'``. All rules are column expressions, so filters on repo, ref and path
reach the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backtrack.functions.patterns import (
    BLACKLIST_ENTRY,
    GIT_COMMIT,
    SRCVERSION,
    SRCVERSION_PREFIX,
    STABLE_UPSTREAM,
    extract,
)


def source_tree(tree: DataFrame) -> DataFrame:
    return tree.filter(F.col("repo") == "source")


def patch_refs(tree: DataFrame) -> DataFrame:
    """``(branch, path, line_no, sha)`` for each 'Git-commit:' line of a patch file:
    path starting 'patches.' without ':', line starting 'Git-commit:', white space and
    12 lower-case hex digits."""
    t = source_tree(tree).filter(F.col("path").startswith("patches.") & ~F.col("path").contains(":"))
    t = t.filter(F.col("line").startswith("Git-commit:"))
    return t.select(
        F.col("ref").alias("branch"), "path", "line_no", extract("line", GIT_COMMIT).alias("sha")
    ).filter(F.col("sha").isNotNull())


def blacklist_entries(tree: DataFrame) -> DataFrame:
    """``(branch, path, line_no, sha)`` for each line of 'blacklist.conf' starting with
    12 lower-case hex digits."""
    t = source_tree(tree).filter(F.col("path") == "blacklist.conf")
    return t.select(
        F.col("ref").alias("branch"), "path", "line_no", extract("line", BLACKLIST_ENTRY).alias("sha")
    ).filter(F.col("sha").isNotNull())


def file_commits(tree: DataFrame) -> DataFrame:
    """``(branch, path, sha)``: the upstream commits that each patch file and blacklist names."""
    return patch_refs(tree).unionByName(blacklist_entries(tree)).select("branch", "path", "sha")


def handled(named: DataFrame) -> DataFrame:
    """``(branch, sha, reason)`` for ``named(branch, path, sha)``, one row per hash of a branch.

    reason is 'blacklist.conf' when blacklisted, else the greatest patch path in byte
    order. A max over (priority, path) aggregates map-side per (branch, sha).
    """
    ranked = F.struct((F.col("path") == "blacklist.conf").alias("ruled_out"), "path")
    return named.groupBy("branch", "sha").agg(F.max(ranked).alias("_m")).select(
        "branch", "sha", F.col("_m.path").alias("reason"))


def handled_evidence(tree: DataFrame) -> DataFrame:
    """``(branch, sha, reason)``, one row per hash a branch carries or blacklists."""
    return handled(file_commits(tree))


def carried(named: DataFrame) -> DataFrame:
    """``(branch, sha, patches, blacklisted)`` for ``named(branch, path, sha)``."""
    ruled_out = F.col("path") == "blacklist.conf"
    return named.groupBy("branch", "sha").agg(
        F.countDistinct(F.when(~ruled_out, F.col("path"))).alias("patches"), F.max(ruled_out).alias("blacklisted"))


def carried_commits(tree: DataFrame) -> DataFrame:
    """``(branch, sha, patches, blacklisted)`` per hash a branch carries or blacklists."""
    return carried(file_commits(tree))


def branch_versions(tree: DataFrame) -> DataFrame:
    """``(branch, major, minor, kver)`` from the first 'SRCVERSION=' line of each
    branch's 'rpm/config.sh'; NULLs when that line carries no version."""
    cfg = source_tree(tree).filter(F.col("path") == "rpm/config.sh")
    first = cfg.groupBy(F.col("ref").alias("branch")).agg(
        F.min(F.when(F.col("line").startswith(SRCVERSION_PREFIX), F.struct("line_no", "line"))).alias("_f")
    )
    line = F.col("_f.line")
    major = extract(line, SRCVERSION, 1).try_cast("int")
    minor = extract(line, SRCVERSION, 2).try_cast("int")
    return first.select("branch", major.alias("major"), minor.alias("minor")).withColumn(
        "kver", (F.col("major") * 100 + F.col("minor")).cast("int")
    )


def glob_to_regex(glob: str) -> str:
    """A path glob as an anchored regex: '*' crosses '/', and a glob without '*' also
    covers everything below it as a directory."""
    if "*" in glob:
        return "^" + ".*".join(re.escape(p) for p in glob.split("*")) + "$"
    base = glob.rstrip("/")
    return "^" + re.escape(base) + "(?:/.*)?$"


def grep_tree(
    tree: DataFrame, repo: str, pattern: str, globs: list[str], refs: list[str] | None = None, mode: str = "lines"
) -> DataFrame:
    """Search trees for ``pattern`` (anywhere in a line, case sensitive) under ``globs``.

    ``mode`` 'lines' returns the matching lines, 'paths' the distinct files with a match
    and 'refs' one row per searched ref with ``matched`` telling whether any line matched.
    """
    if mode not in ("lines", "paths", "refs"):
        raise ValueError(f"unknown grep mode {mode!r}")
    hits = _grep_lines(tree, repo, pattern, globs, refs)
    if mode == "lines":
        return hits
    if mode == "paths":
        return hits.select("repo", "ref", "path").distinct()
    searched = tree.filter(F.col("repo") == repo).select("ref").distinct()
    if refs is not None:
        searched = tree.sparkSession.createDataFrame([(r,) for r in refs], "ref STRING")
    found = hits.select("ref").distinct().withColumn("matched", F.lit(True))
    return searched.join(found, "ref", "left").select(
        F.lit(repo).alias("repo"), "ref", F.coalesce("matched", F.lit(False)).alias("matched")
    )


def _grep_lines(tree: DataFrame, repo: str, pattern: str, globs: list[str], refs: list[str] | None) -> DataFrame:
    t = tree.filter(F.col("repo") == repo)
    if refs is not None:
        t = t.filter(F.col("ref").isin(list(refs)))
    path_ok = None
    for g in globs:
        if "*" not in g:
            base = g.rstrip("/")
            cond = (F.col("path") == base) | F.col("path").startswith(base + "/")
        else:
            cond = F.col("path").rlike("(?s)" + glob_to_regex(g))
        path_ok = cond if path_ok is None else (path_ok | cond)
    if path_ok is None:
        return t.limit(0).select("repo", "ref", "path", "line_no", "line")
    return t.filter(path_ok & F.col("line").rlike(pattern)).select("repo", "ref", "path", "line_no", "line")


def stable_upstream(tree: DataFrame) -> DataFrame:
    """``(ref, path, upstream)``: the upstream commit each stable file names on its first
    'commit <40 hex> upstream.' or '[ Upstream commit <40 hex> ]' line."""
    st = tree.filter((F.col("repo") == "stable") & F.col("line").rlike(STABLE_UPSTREAM))
    first = st.groupBy("ref", "path").agg(F.min(F.struct("line_no", "line")).alias("_f"))
    line = F.col("_f.line")
    up = F.coalesce(
        F.nullif(F.regexp_extract(line, STABLE_UPSTREAM, 1), F.lit("")),
        F.nullif(F.regexp_extract(line, STABLE_UPSTREAM, 2), F.lit("")),
    )
    return first.select("ref", "path", up.alias("upstream"))
