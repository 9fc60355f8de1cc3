"""Explicit schemas of every table the jobs read or write.

Tables are never read with schema inference: a report with an unexpected column type
should fail at the scan, not halfway through a join.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, B, T = StringType(), LongType(), IntegerType(), BooleanType(), TimestampNTZType()

REPORT_LINES = _s(("doc_id", S), ("doc_seq", L), ("line_no", I), ("line", S))

TREE_LINES = _s(("repo", S), ("ref", S), ("path", S), ("line_no", I), ("line", S))

COMMIT_LOG = _s(
    ("sha", S),
    ("parents", ArrayType(S)),
    ("subject", S),
    ("body", S),
    ("files", ArrayType(S)),
    ("patch", S),
    ("committed", T),
)

RELEASE_TAGS = _s(("tag", S), ("sha", S), ("tag_ts", T))

FIX_LEDGER = _s(
    ("id", L),
    ("sha", S),
    ("branch", S),
    ("subsys", S),
    ("via", S),
    ("done", B),
    ("created", T),
    ("updated", T),
)

CVE_LEDGER = _s(
    ("id", L),
    ("sha", S),
    ("branch", S),
    ("kver", I),
    ("ref", S),
    ("potential", B),
    ("fixed_by", S),
    ("created", T),
    ("updated", T),
)

REVIEW_DECISIONS = _s(("seq", L), ("fix_id", L), ("answer", S), ("answered_at", T))

CVE_RESOLUTIONS = _s(("seq", L), ("fix_id", L), ("fixed_by", S), ("recorded_at", T))

CONFIG_FILES = _s(("branch", S), ("dir", S), ("file", S), ("config", S))

CONFIG_VALUES = _s(("branch", S), ("config", S), ("arch", S), ("flavor", S), ("value", S))

TABLES = {
    "digest_lines": REPORT_LINES,
    "advisory_lines": REPORT_LINES,
    "tree_lines": TREE_LINES,
    "commit_log": COMMIT_LOG,
    "release_tags": RELEASE_TAGS,
    "fix_ledger": FIX_LEDGER,
    "cve_ledger": CVE_LEDGER,
    "review_decisions": REVIEW_DECISIONS,
    "cve_resolutions": CVE_RESOLUTIONS,
    "config_files": CONFIG_FILES,
    "config_values": CONFIG_VALUES,
}
