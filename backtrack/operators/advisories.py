"""Parsing of security backport reports.

All reports form one stream in (doc_seq, line_no) order. A header line 'Security fix for
<ref> with CVSS ...' sets the current advisory, which carries over from one report to the
next; a request line '<branch>: MANUAL: [might need ]backport[ of] <hash> ' asks for a fix.

Within a report the current advisory is a running ``last`` over the report's lines,
computed in bounded buckets of lines. The carry-in from earlier reports comes from a table
with one row per report (its last header), ordered within ranges of reports and then range
by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backtrack.functions.patterns import ADVISORY_HEADER, BACKPORT_REQUEST, extract
from backtrack.functions.running import RANGE, running_last
from backtrack.operators.digests import distinct_lines


def report_last_refs(lines: DataFrame) -> DataFrame:
    """``(doc_id, doc_seq, last_ref, carry_in)``: each report's last header and the
    advisory current when it starts (the last header of any earlier report)."""
    ref = extract("line", ADVISORY_HEADER)
    docs = lines.groupBy("doc_id").agg(
        F.min("doc_seq").alias("doc_seq"),
        F.max(F.when(ref.isNotNull(), F.struct(F.col("line_no"), ref.alias("r")))).alias("_last"),
    )
    docs = docs.select("doc_id", "doc_seq", F.col("_last.r").alias("last_ref"))
    return running_last(docs, [], "doc_seq", "last_ref", "carry_in", RANGE, before=True)


def advisory_lines_with_ref(lines: DataFrame) -> DataFrame:
    """Every line with ``ref`` (the advisory current at it) and ``header`` (its own ref
    when it is a header line)."""
    clean = distinct_lines(lines)
    header = extract("line", ADVISORY_HEADER)
    within = running_last(clean.withColumn("header", header), ["doc_id"], "line_no", "header", "_in")
    carry = report_last_refs(clean).select("doc_id", "carry_in")
    ref = F.coalesce("_in", "carry_in")
    return within.join(carry, "doc_id", "left").withColumn("ref", ref).drop("_in", "carry_in")


def backport_requests(lines: DataFrame) -> DataFrame:
    """``(doc_id, doc_seq, line_no, branch, sha, potential, ref)`` per request line; ref
    is NULL when no header precedes it anywhere in the stream."""
    t = advisory_lines_with_ref(lines).filter(F.col("header").isNull() & F.col("line").rlike(BACKPORT_REQUEST))
    return t.select(
        "doc_id",
        "doc_seq",
        "line_no",
        F.regexp_extract("line", BACKPORT_REQUEST, 1).alias("branch"),
        F.regexp_extract("line", BACKPORT_REQUEST, 3).alias("sha"),
        (F.regexp_extract("line", BACKPORT_REQUEST, 2) != F.lit("")).alias("potential"),
        "ref",
    )


def advisory_refs(lines: DataFrame) -> DataFrame:
    """Every advisory reference named by a header, with its first position."""
    t = advisory_lines_with_ref(lines).filter(F.col("header").isNotNull())
    return t.groupBy(F.col("header").alias("ref")).agg(F.min(F.struct("doc_seq", "line_no")).alias("_f")).select(
        "ref", F.col("_f.doc_seq").alias("doc_seq"), F.col("_f.line_no").alias("line_no")
    )
