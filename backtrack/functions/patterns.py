"""Line rules of the report, tree and history formats, as Java regular expressions.

All of them run inside Spark's JVM expressions (``rlike``, ``regexp_extract``), never
in Python. ``(?U)`` makes ``\\s`` and ``\\S`` follow Unicode white space, ``(?s)`` lets
``.`` match any character of an already split line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A digest separator: a line starting with ten '='.
SEPARATOR_PREFIX = "=========="

# Digest subject: 'Subject: <any> Pending Fixes[ Update] (<no ')'>) for <subsys>', whole line.
SUBJECT = r"(?s)^Subject: .* Pending Fixes(?: Update)? \([^)]+\) for (.*)\z"

# A commit heading or hash line: starts with 12 lower-case hex digits.
HASH12_START = r"^([a-f0-9]{12})"

# A candidate line, whole line: indent, 'Considered for <branch>', optional via.
CONSIDERED = r"(?Us)^\s+Considered for (\S+)(?: (?:via|as fix for) (.+))?\z"

# Advisory header and manual backport request.
ADVISORY_HEADER = r"(?s)^Security fix for (.*) with CVSS"
BACKPORT_REQUEST = r"^([^:]+): MANUAL: (might need )?backport(?: of)? ([a-f0-9]+) "

# Build settings: the version after the last '=' directly followed by digits.digits.
SRCVERSION_PREFIX = "SRCVERSION="
SRCVERSION = r"(?s)^.*=([0-9]+)\.([0-9]+)"

# Patch reference and blacklist entry.
GIT_COMMIT = r"(?U)^Git-commit:\s+([a-f0-9]{12})"
BLACKLIST_ENTRY = HASH12_START

# A 'Fixes:' style trailer anywhere in a message line.
FIX_TRAILER = r"(?Us)(?:[Ff]ixes:|[Cc][Cc]:.*stable.*#)\s+([0-9a-fA-F]{6,})"

# A via that names a stable series: ends with 'Stable-' and digits and dots.
STABLE_VIA = r"Stable-([0-9.]+)\z"

# The run of hex digits after 'Stable-dep-of:' and optional white space.
STABLE_DEP = r"(?U)Stable-dep-of:\s*([a-f0-9]+)"

# The upstream commit a stable patch carries, on its first matching line.
STABLE_UPSTREAM = r"^(?:commit ([0-9a-f]{40}) upstream\.|\[ Upstream commit ([0-9a-f]{40}) \])"


def extract(col: Column | str, pattern: str, group: int = 1, optional: bool = False) -> Column:
    """``regexp_extract`` that gives NULL instead of '' when the line does not match.

    With ``optional``, an empty capture (an optional group that did not take part)
    is NULL too."""
    c = F.col(col) if isinstance(col, str) else col
    value = F.regexp_extract(c, pattern, group)
    if optional:
        value = F.nullif(value, F.lit(""))
    return F.when(c.rlike(pattern), value)


def answer_code(col: Column | str) -> Column:
    """A review answer trimmed of Unicode white space and upper-cased ('Y', 'N', ...)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def is_yes(col: Column | str) -> Column:
    return answer_code(col) == F.lit("Y")


def is_no(col: Column | str) -> Column:
    return answer_code(col) == F.lit("N")


def days_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in days as a fraction, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(86400.0 * 1e6)


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as a fraction."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3600.0 * 1e6)


DEFAULT_NOW = "2027-01-05 00:00:00"


def now_lit(now=None) -> Column:
    """The one timestamp a job stamps on every row it touches (zone-free)."""
    text = DEFAULT_NOW if now is None else str(now)
    return F.lit(text).cast("timestamp_ntz")
