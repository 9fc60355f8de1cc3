"""Licence notices in text, found by diagonal voting.

Every pair of consecutive words of a text is looked up among the word pairs of the notice
templates. A hit votes for the diagonal "place in the text minus place in the template": a
notice quoted in full puts all its votes on one diagonal, one with inserted or missing
words spreads them over neighbouring diagonals, which vote together and are merged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from backtrack.llm.common import lower_ascii, read

#: What separates words: every ASCII character but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A notice to look for. Phrases must stand word for word; others may differ a little."""

    label: str
    text: str
    phrase: bool = True
    base: bool = False


#: How the Creative Commons terms are spelled out in the names of its licences.
SHARE_ALIKE = ("sharealike", "share alike")
NON_COMMERCIAL = ("noncommercial", "non commercial")
NO_DERIVATIVES = ("noderivatives", "no derivatives", "noderivs", "no derivs", "no derivative works")


def creative_commons(label: str, *terms: tuple[str, ...]) -> tuple[Notice, ...]:
    """A phrase for each spelling of an attribution licence with more terms."""
    return tuple(Notice(label, " ".join(("creative commons attribution", *spelled))) for spelled in product(*terms))


NOTICES = (
    Notice("cc-by", "cc by", base=True),
    Notice("gpl", "general public license", base=True),
    Notice("reserved", "all rights reserved", base=True),
    Notice("apache", "apache license"),
    Notice("mit", "mit license"),
    Notice("mpl", "mozilla public license"),
    Notice("bsd", "bsd license"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nc-sa", "cc by nc sa"),
    Notice("cc-by-nc-nd", "cc by nc nd"),
    Notice("cc0", "cc0 1 0 universal"),
    *creative_commons("cc-by"),
    *creative_commons("cc-by-sa", SHARE_ALIKE),
    *creative_commons("cc-by-nc", NON_COMMERCIAL),
    *creative_commons("cc-by-nd", NO_DERIVATIVES),
    *creative_commons("cc-by-nc-sa", NON_COMMERCIAL, SHARE_ALIKE),
    *creative_commons("cc-by-nc-nd", NON_COMMERCIAL, NO_DERIVATIVES),
    Notice("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software""", phrase=False),
    Notice("apache", """Unless required by applicable law or agreed to in writing, software distributed under
        the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
        express or implied""", phrase=False),
    Notice("bsd", """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""", phrase=False),
    Notice("gpl", """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""", phrase=False),
    Notice("cc-by", """This work is licensed under the Creative Commons Attribution International
        License""", phrase=False),
)
#: Word pairs of all templates together that may be sent to every task (some 10 MB).
MAX_PAIRS = 200_000


def words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(text), SEPARATORS), "")


def template_pairs(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """One row per word pair of each template, with its place."""
    rows = []
    for n, notice in enumerate(notices):
        parts = [w for w in re.split(SEPARATORS, notice.text.lower()) if w]
        if len(parts) < 2:
            raise ValueError(f"a notice needs two words or more: {notice.text!r}")
        rows += [(n, notice.label, notice.phrase, notice.base, len(parts) - 1, i, *parts[i:i + 2])
                 for i in range(len(parts) - 1)]
    if len(rows) > MAX_PAIRS:
        raise ValueError(f"the templates have {len(rows)} word pairs; {MAX_PAIRS} may be broadcast")
    schema = "notice INT, label STRING, phrase BOOLEAN, base BOOLEAN, n_pairs INT, at INT, one STRING, two STRING"
    return spark.createDataFrame(rows, schema).withColumn("pair", F.xxhash64("one", "two"))


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, id_col: str = "doc_id",
                 text_col: str = "text", drift: int = 5, min_votes: int = 4, coverage: float = 0.8) -> DataFrame:
    """The notices of each row of ``docs``: id_col, n_words and ``spans``.

    A span has label, base, start (word number from 0), n_words and coverage, the share of
    the template's word pairs that it has: 1 for phrases, at least ``coverage`` for others.
    For those, diagonals merge when at most ``drift`` words apart; one counts if it and those
    as near to it have ``min_votes`` hits or more together. Null and empty texts have no words and no spans. Rows that repeat an id are
    scanned one by one. ``docs`` should be a stored table, read in the same order if a task
    is repeated.
    """
    split = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    pairs = split.withColumn("n_words", F.size("words")).withColumn(
        # The null in front finds nothing, so that each text keeps one row without a hit.
        "pairs", F.concat(F.array(F.lit(None).cast("long")), F.transform(
            F.slice("words", 1, F.greatest(F.col("n_words") - 1, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("words", i + 1)))))
    hits = (
        pairs.select("row", "id", "n_words", "words", F.posexplode_outer("pairs").alias("nth", "pair"))
        .withColumn("pos", F.col("nth") - 1)
        .join(F.broadcast(template_pairs(docs.sparkSession, notices)), "pair", "left")
        .withColumn("hit", F.coalesce(
            (F.get("words", "pos") == F.col("one")) & (F.get("words", F.col("pos") + 1) == F.col("two")), F.lit(False)))
        .where("hit OR nth = 0")
        .select("row", "id", "n_words", "hit", "notice", "label", "phrase", "base", "n_pairs", "at",
                (F.col("pos") - F.col("at")).alias("diagonal"))
    )
    what = ["row", "id", "n_words", "hit", "notice", "label", "phrase", "base", "n_pairs"]
    diagonals = hits.groupBy(*what, "diagonal").agg(F.collect_set("at").alias("at"))
    votes = F.size("at")
    along = W.partitionBy("row", "hit", "notice").orderBy("diagonal")
    strong = (
        diagonals.where(~F.col("hit") | ~F.col("phrase") | (votes == F.col("n_pairs")))
        .withColumn("votes", F.sum(votes).over(along.rangeBetween(-drift, drift)))
        .where(~F.col("hit") | F.col("phrase") | (F.col("votes") >= F.least(F.lit(min_votes), F.col("n_pairs"))))
    )
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > drift)
    spans = (
        strong.withColumn("place", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along))
        .groupBy(*what, "place")
        .agg(F.min(F.col("diagonal") + F.array_min("at")).alias("start"),
             F.max(F.col("diagonal") + F.array_max("at") + 2).alias("end"),
             F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("found"))
        .withColumn("coverage", F.col("found") / F.col("n_pairs"))
    )
    span = F.struct("start", "label", "base", (F.col("end") - F.col("start")).alias("n_words"), "coverage")
    found = F.when(F.col("hit") & (F.col("coverage") >= coverage), span)
    return spans.groupBy("row").agg(
        F.first("id").alias(id_col), F.first("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_list(found)).alias("spans")).drop("row")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: how many base phrases, where, and all labels.

    ``score`` is the largest coverage of a notice in the text, 0 without any.
    """
    found = find_notices(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s.base)
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")
    starts = F.transform(base, lambda s: s.start.cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s.coverage)), F.lit(0.0)).alias("score"))
