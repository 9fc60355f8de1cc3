"""Rules over the exported upstream history (``commit_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backtrack.functions.patterns import FIX_TRAILER, extract

# Abbreviations join on their first 12 digits, the usual length, if they have as many. Others
# join on 6, the least that a 'Fixes:' trailer may have.
KEY_LENGTHS = (12, 6)


def distinct_commits(commits: DataFrame, *cols: str) -> DataFrame:
    """One row per sha; a commit exported twice is an identical copy.

    Name the columns a job needs, so that the wide ones (``patch``, ``body``) are not
    read and shuffled when only hashes and parents are used.
    """
    keep = ["sha", *[c for c in cols if c != "sha"]] if cols else commits.columns
    return commits.select(*keep).dropDuplicates(["sha"])


def changed_files(commits: DataFrame) -> DataFrame:
    """``(sha, file_no, dir, file)`` per entry of ``files``; dir is '.' at top level."""
    c = distinct_commits(commits, "files").select("sha", F.posexplode("files").alias("pos", "entry"))
    has_dir = F.col("entry").contains("/")
    return c.select(
        "sha",
        (F.col("pos") + 1).cast("int").alias("file_no"),
        F.when(has_dir, F.regexp_extract("entry", r"(?s)^(.*)/[^/]*$", 1)).otherwise(F.lit(".")).alias("dir"),
        F.substring_index("entry", "/", -1).alias("file"),
    )


def resolve_abbreviations(abbrevs: DataFrame, commits: DataFrame) -> DataFrame:
    """``(abbr, n, one)`` for a frame of distinct lower-case abbreviations ``abbr``:
    how many distinct commit hashes start with it, and the smallest of them.

    Abbreviations of 12 or more digits join on their first 12, those of 6 to 11 on their
    first 6, with a residual ``startswith``. Shorter ones join by equality with a table
    of (prefix, count, smallest hash) over every commit's 1- to 5-digit prefixes; that
    table is aggregated map-side, so the hot one-digit prefixes cost no more than others
    and nothing is compared pair by pair.
    """
    shas = commits.select("sha").distinct()
    digits, above, found = F.length("abbr"), None, []
    for n in KEY_LENGTHS:
        fits = digits >= n if above is None else (digits >= n) & (digits < above)
        keyed = abbrevs.filter(fits).withColumn("_k", F.substring("abbr", 1, n))
        found.append(
            keyed.join(shas.withColumn("_k", F.substring("sha", 1, n)), "_k")
            .filter(F.col("sha").startswith(F.col("abbr"))).select("abbr", "sha"))
        above = n
    short = abbrevs.filter((digits < above) & (digits > 0))
    long_stats = found[0].unionByName(found[1]).groupBy("abbr").agg(
        F.count(F.lit(1)).alias("n"), F.min("sha").alias("one"))
    prefixes = shas.select(
        "sha", F.explode(F.expr(f"transform(sequence(1, {above - 1}), i -> substring(sha, 1, i))")).alias("abbr")
    )
    prefix_stats = prefixes.groupBy("abbr").agg(F.count(F.lit(1)).alias("n"), F.min("sha").alias("one"))
    short_stats = short.join(prefix_stats, "abbr")
    matched = long_stats.unionByName(short_stats)
    return abbrevs.join(matched, "abbr", "left").select("abbr", F.coalesce("n", F.lit(0)).alias("n"), "one")


def resolve_prefixes(df: DataFrame, commits: DataFrame, col: str, out: str = "full_sha") -> DataFrame:
    """Expand the abbreviated hash in ``col`` against the distinct commit hashes.

    Adds ``out`` (the single match, else NULL) and ``status`` ('ok', 'unknown' or
    'ambiguous'). Each distinct abbreviation is resolved once and joined back, so input
    rows keep their multiplicity.
    """
    keyed = df.withColumn("_abbr", F.lower(F.col(col)))
    resolved = resolve_abbreviations(keyed.select(F.col("_abbr").alias("abbr")).distinct(), commits)
    res = keyed.join(resolved.withColumnRenamed("abbr", "_abbr"), "_abbr", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    status = F.when(n == 1, "ok").when(n == 0, "unknown").otherwise("ambiguous")
    return res.withColumn(out, F.when(n == 1, F.col("one"))).withColumn("status", status).drop("_abbr", "n", "one")


def fix_trailers(commits: DataFrame) -> DataFrame:
    """``(sha, line_no, abbrev)``: at most one 'Fixes:'-style hash per body line.

    Copies of a commit are dropped after the extraction, so message bodies aren't shuffled.
    """
    lines = commits.select("sha", F.posexplode(F.split("body", "\n")).alias("pos", "line"))
    return lines.select(
        "sha", (F.col("pos") + 1).cast("int").alias("line_no"), extract("line", FIX_TRAILER).alias("abbrev")
    ).filter(F.col("abbrev").isNotNull()).dropDuplicates(["sha", "line_no"])


def fix_trailer_targets(commits: DataFrame) -> DataFrame:
    """``(sha, line_no, abbrev, fixed_sha, status)`` with the trailer hash resolved."""
    return resolve_prefixes(fix_trailers(commits), commits, "abbrev", "fixed_sha").select(
        "sha", "line_no", "abbrev", "fixed_sha", "status"
    )


def fix_edges(commits: DataFrame) -> DataFrame:
    """``(sha, fixed_sha)``: resolved 'Fixes:' edges, one per distinct pair."""
    return fix_trailer_targets(commits).filter(F.col("status") == "ok").select("sha", "fixed_sha").distinct()
