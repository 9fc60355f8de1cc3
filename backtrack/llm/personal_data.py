"""Personal data in text: patterns propose spans, checksums confirm them, context adds to the score.

All work is done by SQL functions. A text is cut at the matches of each pattern; the pieces
in between give the matches' places, and pieces and matches together the words near them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from backtrack.llm.common import read


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` is a Java expression. ``needs`` is a cheap one that every text with a match
    satisfies. ``score`` is what a confirmed match has without any of the ``context`` words
    nearby, which add ``CONTEXT_SCORE``. The data is ``group`` of the pattern: one in a
    lookahead lets the search go on within data that its checksum may refuse.
    """

    name: str
    pattern: str
    needs: str
    score: float
    context: str
    base: bool = False
    group: int = 0


#: Countries by the number of characters in their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}"
                 for size, names in IBAN_COUNTRIES.items())

# Starts are tied to the start of a run of characters (or the last match), and runs are
# possessive: neither changes what matches, and long runs take linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         r"@", 0.8, r"e-?mail|contact|write", base=True),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6,
         r"\bip\b|address|host|server", base=True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9]{2}|[0-9][\x20-][0-9]", 0.8, r"card|visa|credit|payment|karte",
         base=True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, r"phone|\btel\b|call|mobile|fax", base=True),
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{_IBAN})\b))[A-Z0-9]{{4}}", r"[A-Z]{2}[0-9]{2}", 0.8,
         r"iban|bank|account|konto", group=1),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-", 0.4, r"\bssn\b|social security"),
    Kind("passport", r"\b[A-Z]{1,2}[0-9]{6,8}\b", r"[A-Z][0-9]{6}", 0.3, r"passport|passnummer|pasaporte|passeport"),
)
CONTEXT_SCORE = 0.2
CONTEXT_CHARS = 40
#: Data in a lookahead goes at most so far beyond its match; an IBAN has 33 characters and spaces between them.
MOST_BEYOND = 64
#: Kinds that are not base ones count from this score; weak patterns reach it by context only.
LEAST_SCORE = 0.5


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(digit: Column, i: Column) -> Column:
        n = digit.cast("int")
        return F.when(i % 2 == 0, n).otherwise(n * 2 - F.when(n > 4, 9).otherwise(0))

    each = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10 == 0


def mod97(code: Column) -> Column:
    """Whether an IBAN without spaces leaves 1 when divided by 97."""
    def step(rest: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    turned = F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4)))
    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _confirmed(kind: Column, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    n = F.length(digits)
    small = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (
        F.when(kind == "ip", hit.rlike(rf"\A{small}(?:\.{small}){{3}}\z"))
        .when(kind == "card", F.when(n.between(12, 19), luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(9, 15))
        .when(kind == "iban", mod97(F.replace(hit, F.lit(" "), F.lit(""))))
        .otherwise(True)
    )


def _proposed(text: Column, order: int, kind: Kind) -> Column:
    """An array with the matches of one kind: the gap before each, and whether context words are near."""
    found = lambda group: F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(group))
    ahead_chars = CONTEXT_CHARS + (MOST_BEYOND if kind.group else 0)
    parts = F.transform(F.arrays_zip(
        found(kind.group).alias("hit"), found(0).alias("taken"), F.split(text, kind.pattern, -1).alias("piece"),
    ), lambda x: F.struct(
        x.hit.alias("hit"), F.length(x.piece).alias("gap"), F.coalesce(F.length(x.taken), F.lit(0)).alias("taken"),
        F.right(x.piece, F.lit(CONTEXT_CHARS)).alias("before"),
        # The ends of a piece with its match: neighbours see each other's text through them.
        F.left(F.concat_ws("", x.piece, x.taken), F.lit(ahead_chars)).alias("head"),
        F.right(F.concat_ws("", x.piece, x.taken), F.lit(CONTEXT_CHARS)).alias("tail")))

    def matches(parts: Column) -> Column:
        # Each part but the last has a character or more, so this many always fill the context.
        def near(x: Column, i: Column) -> Column:
            behind = F.slice(parts, F.greatest(i - CONTEXT_CHARS + 1, F.lit(1)), F.least(i, F.lit(CONTEXT_CHARS))).tail
            ahead = F.array_join(F.slice(parts, i + 2, F.lit(CONTEXT_CHARS)).head, "")
            rest = F.substr(ahead, F.greatest(F.length(x.hit) - x.taken, F.lit(0)) + 1, F.lit(CONTEXT_CHARS))
            before = F.right(F.concat(F.array_join(behind, ""), x.before), F.lit(CONTEXT_CHARS))
            return F.lower(F.concat_ws(" ", before, rest)).rlike(kind.context)

        return F.transform(parts, lambda x, i: F.struct(
            F.lit(order).alias("order"), i.alias("nth"), x.hit.alias("hit"), x.gap.alias("gap"),
            x.taken.alias("taken"), (x.hit.isNotNull() & near(x, i)).alias("near")))

    # The array around the parts has them computed once, not again for each match.
    cut = F.flatten(F.transform(F.array(parts), matches))
    return F.when(text.rlike(kind.needs), cut).otherwise(F.array())


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The personal data of each row of ``docs``: id_col and ``spans``.

    A span has start, order (place of its kind in ``kinds``), kind, base, end (exclusive, in
    code points) and score. Spans of a kind don't overlap, but for IBANs that all pass their
    check; those of different kinds may. Null and empty texts have none. Rows that repeat an id
    are searched one by one. ``docs`` should be a stored table, read in the same order if a task is repeated.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    none = F.array(F.struct(
        F.lit(-1).alias("order"), F.lit(0).alias("nth"), F.lit(None).cast("string").alias("hit"), F.lit(0).alias("gap"),
        F.lit(0).alias("taken"), F.lit(False).alias("near")))
    hits = rows.select(
        "row", "id",
        # The element in front keeps texts without a match.
        F.explode_outer(F.concat(none, *(_proposed(F.col("text"), i, k) for i, k in enumerate(kinds)))).alias("m"),
    ).select("row", "id", "m.*")
    along = W.partitionBy("row", "order").orderBy("nth")
    start = F.sum(F.col("gap") + F.col("taken")).over(along) - F.col("taken")
    fact = lambda name: F.element_at(F.array(*(F.lit(getattr(k, name)) for k in kinds)), F.col("order") + 1)
    spans = (
        hits.withColumn("start", start)
        .where("hit IS NOT NULL OR order = -1")
        .withColumn("kind", F.when(F.col("order") >= 0, fact("name")))
        .where((F.col("order") < 0) | _confirmed(F.col("kind"), F.col("hit")))
        .withColumn("base", F.when(F.col("order") >= 0, fact("base")))
        .withColumn("score", F.when(F.col("order") >= 0, fact("score") + F.when(
            F.col("near"), CONTEXT_SCORE).otherwise(0.0)))
        .withColumn("end", F.col("start") + F.length("hit"))
    )
    counts = F.col("base") | (F.col("score") >= LEAST_SCORE)
    span = F.struct("start", "order", "kind", "base", "end", "score")
    return spans.groupBy("row").agg(
        F.first("id").alias(id_col), F.array_sort(F.collect_list(F.when(counts, span))).alias("spans")).drop("row")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read(spark, folder, "documents"))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")),
        F.sha2(told(F.filter("spans", lambda s: s.base)), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s.score)).alias("top_score"))
