"""Benchmark passages in training text, found through a positional inverted index.

The index has a posting for each word of the texts that the benchmark has too: the word, the
text and the position. Of every passage the rarest words are looked up; their positions, less
the words' places in the passage, meet where the passage may begin. The postings there tell
whether all of it is in the text, word for word or nearly so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from backtrack.llm.common import lower_ascii, probable, read
from backtrack.llm.licenses import SEPARATORS
from backtrack.sources.store import materialize

#: So many of the rarest words of a passage must meet before all of them are compared.
RAREST = 2


def split_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z lower-cased; null has none."""
    return F.array_remove(F.split(lower_ascii(text), SEPARATORS), "")


def item_words(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, item_id, length, place, term): a row for each word of each benchmark item.

    Rows with equal words and ids are one item; null ids are ids like others.
    """
    words = items.select(F.col(id_col).alias("item_id"), split_words(F.col(text_col)).alias("words")).distinct()
    return materialize(words.select(
        F.xxhash64("item_id", "words").alias("item"), "item_id", F.size("words").alias("length"),
        F.posexplode("words").alias("place", "term")), "benchmark-words")


def build_index(docs: DataFrame, terms: DataFrame | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Postings (term, row, pos, id) of ``docs``, written in segments sorted by term.

    ``row`` numbers the rows of ``docs``, whatever their ids. ``terms`` limits the index to
    these words, give or take some. Each row also has a posting without a term: its id, and
    as pos the number of its words, 0 for null and empty texts.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), split_words(F.col(text_col)).alias("words"))
    # The null at the end of the words becomes the posting without a term.
    every = texts.select("row", "id", F.posexplode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("pos", "term"))
    if terms is not None:
        every = probable(every, "term", terms, or_null=True)
    return materialize(
        every.select("term", "row", "pos", F.when(F.col("term").isNull(), F.col("id")).alias("id"))
        .sortWithinPartitions("term", "row", "pos"), "positional-index")


def _anchors(words: DataFrame, index: DataFrame, n: int, rarest: int) -> DataFrame:
    """(item, place, term) of the ``rarest`` rarest words of every passage of ``n`` words."""
    counts = materialize(
        index.where("term IS NOT NULL").groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term-counts")
    passage = W.partitionBy("item").orderBy("place").rowsBetween(0, n - 1)
    found = words.join(counts, "term", "left").select(
        "item", "length", "place", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term").alias("word"))
    best = F.slice(F.array_sort(F.collect_list("word").over(passage)), 1, rarest)
    return materialize(
        found.withColumn("best", best).where(F.col("place") <= F.greatest(F.col("length") - n, F.lit(0)))
        .select("item", "length", F.explode("best").alias("word")).select("item", "length", "word.place", "word.term")
        .distinct(), "rarest-words")


def find_passages(index: DataFrame, words: DataFrame, n: int = 10, missing: int = 0, slack: int = 0) -> DataFrame:
    """(row, item, pos): the words of the indexed texts that lie in a passage of an item.

    A passage is ``n`` words in a row of :func:`item_words`, or all words of an item that has
    fewer. It is found word for word; with ``missing`` or ``slack``, also where up to so many
    of its words are missing or others, and the rest lie up to so many words off their
    places. Then an item of ``missing`` words or fewer is not looked for.
    """
    postings = index.where("term IS NOT NULL").select("term", "row", "pos")
    anchors = _anchors(words, index, n, RAREST + missing)
    start = F.col("pos") - F.col("place")
    met = postings.join(anchors, "term").select("item", "length", "row", "place", "pos", F.explode(
        F.sequence(start - slack, start + slack)).alias("start") if slack else start.alias("start"))
    least = F.greatest(F.lit(1), F.least(F.lit(RAREST), F.col("length") - missing))
    spots = met.groupBy("item", "length", "row", "start").agg(
        F.countDistinct("place").alias("met") if slack else F.count(F.lit(1)).alias("met"),
        F.min("place").alias("first"), F.max("place").alias("last")).where(
        (F.col("met") >= least) & (F.col("length") > missing))
    spots = materialize(spots, "passage-starts")

    # All words that can share a passage with those that met.
    places = spots.select("item", "length", "row", "start", F.explode(F.sequence(
        F.greatest(F.col("first") - n + 1, F.lit(0)), F.least(F.col("last") + n - 1, F.col("length") - 1))).alias("place"))
    wanted = places.join(words.select("item", "place", "term"), ["item", "place"]).withColumn(
        "pos", F.explode(F.sequence(F.col("start") + F.col("place") - slack, F.col("start") + F.col("place") + slack))
        if slack else F.col("start") + F.col("place"))
    # The texts with such a spot are few, so only their postings are shuffled.
    near = probable(postings, "row", spots.select("row")).withColumn("there", F.lit(True))
    of = ["item", "length", "row", "start", "place"]
    hits = wanted.join(near, ["row", "pos", "term"], "left").groupBy(*of).agg(
        F.min(F.when(F.col("there"), F.col("pos"))).alias("pos"))
    along = W.partitionBy("item", "row", "start").orderBy("place")
    size = F.least(F.lit(n), F.col("length"))
    whole = (F.count("pos").over(along.rowsBetween(0, n - 1)) >= size - missing) & (F.col("place") <= F.col("length") - size)
    return (
        hits.withColumn("whole", whole)
        .withColumn("inside", F.max("whole").over(along.rowsBetween(1 - n, 0)))
        .where("inside AND pos IS NOT NULL").select("row", "item", "pos").distinct())


def passage_spans(found: DataFrame) -> DataFrame:
    """(row, item, start, n_words): the words of :func:`find_passages` put together."""
    along = W.partitionBy("row", "item").orderBy("pos")
    return found.withColumn("nth", F.col("pos") - F.row_number().over(along)).groupBy("row", "item", "nth").agg(
        F.min("pos").alias("start"), F.count(F.lit(1)).alias("n_words")).drop("nth")


def contamination(docs: DataFrame, items: DataFrame, n: int = 10, id_col: str = "doc_id", item_col: str = "item_id",
                  text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: id_col, n_words, n_hit (words in a passage of an item) and item_ids.

    ``item_ids`` are the distinct ids, as sorted texts, of the items with a passage in the row's
    text; null ids are left out. Null and empty texts have no words, on either side. Rows that
    repeat an id are searched one by one, and texts of any length as a whole.
    """
    words = item_words(items, item_col, text_col)
    index = build_index(docs, words.select("term"), id_col, text_col)
    found = materialize(find_passages(index, words, n), "benchmark-hits")
    ids = words.select("item", F.col("item_id").cast("string").alias("name")).distinct()
    named = found.select("row", "item").distinct().join(ids, "item").groupBy("row").agg(
        F.array_sort(F.collect_set("name")).alias("item_ids"))
    hits = found.select("row", "pos").distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    facts = materialize(hits.join(named, "row", "left"), "benchmark-facts")
    rows = index.where("term IS NULL").select("row", F.col("id").alias(id_col), F.col("pos").cast("long").alias("n_words"))
    return rows.join(facts, "row", "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, by passages of ten words."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
