"""Mixing sources to target weights by Pareto order sampling.

A source whose target is 2.3 times its size gives every document twice for certain; a
sample of the documents gives the rest. The sample ranks documents by their random odds
divided by the odds of their inclusion and takes them in that order up to the number of
words wanted, so its size is fixed although the chances of documents differ. What a source
gives is settled by one small row of cut-off ranks, which every document is compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from backtrack.llm.common import read, unused
from backtrack.sources.store import materialize

#: Documents of a source are ranked exactly only within one bin; a bin has about so many.
BIN_ROWS = 20_000


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: shares of the total size.

    Shares follow the weights; one that passes ``most`` times its source's size stops
    there, and the excess goes to the others by weight until none is above.
    """
    sources = materialize(sources, "mix-sources")
    room, weight = F.col("source_size") * most, F.col("weight").cast("double")
    total, weights = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    level = total / weights if weights else 0.0
    while weights:
        full = room < weight * level
        used, rest = sources.agg(F.sum(F.when(full, room)), F.sum(F.when(~full, weight))).first()
        higher = (total - (used or 0.0)) / rest if rest else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(room, weight * level))


def _rank(id_col: str, seed: int, gain: Column) -> list[Column]:
    """A document's place in its source's order from 0 to 1, and what breaks ties."""
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = u / (1 - u) / gain
    return [(odds / (1 + odds)).alias("rank"), F.xxhash64(F.lit(seed + 1), F.col(id_col)).alias("tie")]


def mix(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source",
        text_col: str = "text", importance: Column | None = None, most: float = 3.0, seed: int = 17) -> DataFrame:
    """``docs`` with size, source_size, target (of its source) and copies, the times it is taken.

    ``weights`` has one row (source, weight) for each source, null among them; a source
    without a weight gives nothing. All sources together give as many words as they have.
    ``importance`` multiplies a document's odds of inclusion in the sampled part (null
    or nothing positive counts as 1); by default longer texts have up to three times the odds.
    Documents are ranked in bins, which stay even if the odds differ by small factors. A last
    document, the one nearest in size to what is missing, closes the gap to the target. Empty texts have size 0 and may have copies.
    Rows that repeat an id are taken alike. Results depend on ids and ``seed`` alone. New
    columns replace those of the same name.
    """
    words = count_words(F.col(text_col))
    given = F.least(F.lit(3.0), 1 + words / 500) if importance is None else importance.cast("double")
    gain = F.when(given > 0, given).otherwise(1.0)
    sized = materialize(
        docs.select(F.col(source_col).alias("source"), words.alias("size"),
                    *_rank(id_col, seed, gain)), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    named = weights.select(F.col("source").alias("named"), "weight")
    sources = sources.join(named, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = materialize(
        source_targets(sources.fillna({"weight": 0.0}), most)
        .withColumn("whole", F.floor(rate + F.lit(1e-12)).cast("int"))
        .withColumn("wanted", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))),
        "mix-targets")
    cuts = materialize(_cuts(sized, sources), "mix-cuts")

    rank, tie = _rank(id_col, seed, gain)
    at = F.struct("rank", "tie")
    taken = F.coalesce(at <= F.col("cut"), F.lit(False)) | F.coalesce(at == F.col("last"), F.lit(False))
    new = ["size", "source_size", "target", "copies"]
    kept = [c for c in docs.columns if c.lower() not in new]
    # The documents' columns travel in a struct, where their names can't clash with others.
    out = docs.select(F.struct(*kept).alias("document"), F.col(source_col).alias("of"), words.alias("size"), rank, tie)
    return out.join(cuts, F.col("of").eqNullSafe(F.col("source"))).select(
        "document.*", "size", "source_size", "target", (F.col("whole") + taken.cast("int")).alias("copies"))


def repeat_documents(docs: DataFrame, weights: DataFrame, **options: object) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; options are those of :func:`mix`."""
    whole = unused(docs, "document")
    taken = mix(docs.withColumn(whole, F.struct("*")), weights, **options)
    return taken.where("copies > 0").select(whole, F.explode(F.sequence(F.lit(1), "copies"))).select(f"{whole}.*")


def _cuts(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source the rank up to which documents are taken once more, and the last one."""
    bins = F.greatest(F.lit(1), F.ceil(F.col("n") / BIN_ROWS))
    facts = sources.select(F.col("source").alias("of"), "n", "wanted")
    ranked = sized.join(facts, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "bin", F.floor(F.col("rank") * bins))
    before = (W.partitionBy("source").orderBy("bin").rowsBetween(W.unboundedPreceding, -1))
    sums = (
        ranked.groupBy("source", "bin", "wanted").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where("before <= wanted AND before + words > wanted")
        .select(F.col("source").alias("of"), F.col("bin").alias("cut_bin"), "before")
    )
    sums = materialize(sums, "mix-bins")
    within = ranked.drop("of").join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("cut_bin")))
    upto = F.col("before") + F.sum("size").over(W.partitionBy("source").orderBy("rank", "tie"))
    place = F.struct("rank", "tie")
    cut = within.withColumn("upto", upto).where("upto <= wanted").groupBy("source").agg(
        F.max(place).alias("cut"), F.max("upto").alias("upto"))
    # No document of the bin fits: all bins before it are taken.
    start = F.struct((F.col("cut_bin") / bins).alias("rank"), F.lit(-(1 << 63)).alias("tie"))
    cut = (
        sources.join(sums, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
        .join(cut.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
        .withColumn("cut", F.coalesce("cut", start))
        .withColumn("gap", F.col("wanted") - F.coalesce("upto", "before"))
    )
    cut = materialize(cut, "mix-cut-ranks")
    gaps = cut.select(F.col("source").alias("of"), "cut", "gap")
    off = F.abs(F.col("gap") - F.col("size"))
    last = (
        sized.join(gaps, F.col("source").eqNullSafe(F.col("of")))
        .where((place > F.col("cut")) & (off < F.col("gap")))
        .groupBy("of").agg(F.min_by(place, F.struct(off, place)).alias("last"))
    )
    return cut.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "whole", "cut", "last")


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """(source, weight): ``weights`` in turn for the sources by code point, null last."""
    nth = F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1
    turn = F.array(*map(F.lit, weights))
    return docs.select("source").distinct().select("source", F.get(turn, nth % len(weights)).alias("weight"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, repeats counted."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return mix(docs, cycled_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
