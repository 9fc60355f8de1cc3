"""Readers for raw text: report files and exported source trees.

Each file is read whole (``wholetext``), split into lines inside the JVM and numbered
from 1, so reports and tree files become the same line tables the jobs consume. Line
breaks are those of Python's ``str.splitlines``: CR LF, LF, CR, VT, FF, the file, group
and record separators, NEL and the Unicode line and paragraph separators; a final line
break does not start another line.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.schemas import REPORT_LINES, TREE_LINES

# The line breaks of str.splitlines, as a Java regular expression.
LINE_BREAK = "\\r\\n|[\\n\\r\\u000b\\u000c\\u001c\\u001d\\u001e\\u0085\\u2028\\u2029]"


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text`` (no trailing empty line after a final break)."""
    body = F.regexp_replace(text, f"(?:{LINE_BREAK})\\z", "")
    return F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK))


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def missing_reports(spark: SparkSession, paths: list[str]) -> list[str]:
    """The requested report paths that cannot be reached."""
    return [p for p in paths if not _exists(spark, p)]


def read_report_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``lines(doc_id, doc_seq, line_no, line)`` of many UTF-8 reports.

    doc_id is the path as given and doc_seq its position in ``paths`` (arrival order).
    Blank lines are kept. Unreachable reports are skipped; see :func:`missing_reports`.
    An empty report yields no rows.
    """
    present = [p for p in paths if _exists(spark, p)]
    if not present:
        return spark.createDataFrame([], REPORT_LINES)
    order = spark.createDataFrame(
        [(_qualified(spark, p), p, i) for i, p in enumerate(paths) if p in present],
        "uri STRING, doc_id STRING, doc_seq BIGINT",
    )
    raw = spark.read.text(present, wholetext=True).select("value", F.col("_metadata.file_path").alias("uri"))
    lines = raw.join(F.broadcast(order), "uri").select(
        "doc_id", "doc_seq", F.posexplode(split_lines(F.col("value"))).alias("pos", "line")
    )
    return lines.select("doc_id", "doc_seq", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def _uri_to_path(uri: Column) -> Column:
    """Undo the URI escaping of a file path, keeping a literal '+'."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def read_tree_lines(spark: SparkSession, root: str) -> DataFrame:
    """``tree(repo, ref, path, line_no, line)`` from exported trees laid out as
    ``<root>/<repo>/<ref, percent-encoded>/<path>``; a ref may contain '/'."""
    base = _qualified(spark, root).rstrip("/") + "/"
    # file_path is an escaped URI; compare it in unescaped form with the qualified root
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root, wholetext=True)
        .select("value", _uri_to_path(F.col("_metadata.file_path")).alias("uri"))
    )
    rel = F.expr(f"substring(uri, {len(base) + 1})")
    parts = raw.withColumn("_rel", rel).select(
        "value",
        F.substring_index("_rel", "/", 1).alias("repo"),
        F.substring_index(F.substring_index("_rel", "/", 2), "/", -1).alias("_ref"),
        F.expr("substring(_rel, length(substring_index(_rel, '/', 2)) + 2)").alias("path"),
    )
    lines = parts.select(
        "repo", F.url_decode(F.replace("_ref", F.lit("+"), F.lit("%2B"))).alias("ref"), "path", F.posexplode(split_lines(F.col("value"))).alias("pos", "line")
    )
    return lines.select(
        "repo", "ref", "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    ).select(*[F.col(f.name).cast(f.dataType) for f in TREE_LINES.fields])


def tree_file_path(root: str, repo: str, ref: str, path: str) -> str:
    """Where :func:`read_tree_lines` expects one file of a tree."""
    return f"{root.rstrip('/')}/{repo}/{quote(ref, safe='')}/{path}"

