"""WARC archives: writing pages, and reading records back by verified boundaries.

A record begins with a magic word that may also stand inside a payload. Every place with
the magic word is a candidate that names its successor, the byte after the length that its
header gives. Following successors from the start of the file by pointer jumping reaches
the true records alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from backtrack.llm.common import probable, read
from backtrack.sources.store import materialize, new_run_dir

#: What records of any version begin with, and the version written here.
MAGIC, VERSION, END = "WARC/", "1.1\r\n", "\r\n\r\n"
#: Equal payloads of so many bytes are stored once.
REVISIT_BYTES = 100
#: Records in one archive.
FILE_RECORDS = 20_000
#: Lengths that a header may give; a record without one of these has an empty body.
MOST_BYTES = 1 << 50
SHA256 = "sha256:"


def with_first_pages(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """page_id, url, payload, its digest and size, and refers_to for repeated payloads.

    Of equal payloads of ``least`` bytes or more the smallest page_id keeps it. Null html is
    an empty payload. Rows with a null page_id keep theirs; so do rows that repeat the
    smallest page_id of their payload.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    first = materialize(
        pages.where(F.col("size") >= least).groupBy("digest").agg(
            F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1"), "first-pages")
    return pages.join(first.drop("n"), "digest", "left").withColumn(
        "refers_to", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))).drop("first_id")


def write_warc(pages: DataFrame, path: str) -> None:
    """Write one WARC record for each row of :func:`with_first_pages`, in files below ``path``.

    Records have CR LF CR LF after them, which is what Spark's text writer puts between
    rows, so the archives can go to any file system that Spark writes to. Files are compressed
    and have at most FILE_RECORDS records, as one task reads each of them.
    """
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")
    header = F.concat(
        F.lit(MAGIC + VERSION), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page(F.col("page_id"))), line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit(SHA256), "digest")),
        line("X-Payload-Length", F.col("size").cast("string")),
        F.when(revisit, line("WARC-Refers-To", page(F.col("refers_to")))).otherwise(""),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("size").cast("string"))), F.lit("\r\n"))
    pages.select(F.concat(header, F.when(revisit, "").otherwise(F.col("payload"))).alias("value")).write.option(
        "lineSep", END).option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(path)


def _chunks(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Places (file, start, nth, header) and values (file, nth, header, value) of all chunks.

    A chunk is what follows a magic word, up to the next one; start is where that word begins,
    below 0 for what precedes the first one of a file. Spark reads the pieces of a file in
    parallel. The lengths of the chunks, summed up piece by piece, give their places.
    """
    parts = materialize(
        spark.read.option("lineSep", MAGIC).text(path).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("nth"), "value",
            (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
            F.substring_index("value", END, 1).alias("header")), "warc-chunks")
    within = F.sum("size").over(
        W.partitionBy("file", "block").orderBy("nth").rowsBetween(W.unboundedPreceding, W.currentRow))
    blocks = parts.groupBy("file", "block").agg(F.sum("size").alias("total"))
    before = F.sum("total").over(W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1))
    blocks = blocks.select("file", "block", F.coalesce(before, F.lit(0)).alias("before"))
    return parts.withColumn("upto", within).join(blocks, ["file", "block"]).select(
        "file", (F.col("before") + F.col("upto") - F.col("size") - len(MAGIC)).alias("start"), "nth", "header"), parts


def field(header: Column, name: str) -> Column:
    """Value of a header line, null without one; names are compared in any case."""
    found = F.regexp_extract(header, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def reachable(records: DataFrame) -> DataFrame:
    """(file, start) of the records that successors lead to from the start of each file.

    ``records`` has file, start and next. Each round doubles how far the pointers jump, so
    a file with n records takes about log2(n) rounds.
    """
    state = materialize(records.select("file", "start", "next", (F.col("start") == 0).alias("reached")), "warc-jumps")
    while not state.where("reached AND next IS NOT NULL").isEmpty():
        there = state.select("file", F.col("start").alias("next"), F.col("next").alias("further"))
        hit = state.where("reached AND next IS NOT NULL").select("file", F.col("next").alias("start"), F.lit(True).alias(
            "hit")).distinct()
        state = materialize(
            state.join(there, ["file", "next"], "left").join(hit, ["file", "start"], "left").select(
                "file", "start", F.col("further").alias("next"),
                (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached")), "warc-jumps")
    return state.where("reached").select("file", "start")


def content_length(header: Column) -> Column:
    """The length that a header gives, 0 if it has none or one that can't be right."""
    length = field(header, "Content-Length").try_cast("long")
    return F.when(length.between(0, MOST_BYTES), length).otherwise(0)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives below ``path``: file, record, header and payload (text in UTF-8).

    ``record`` is a number that no other record has. Archives may have any WARC version, and be
    compressed as a whole; the header is without the version line. Magic words inside payloads begin no
    record, whatever follows them. A record cut off at the end of its file is returned as far
    as it goes. A file without a record at its start has none.
    """
    places, values = _chunks(spark, path)
    end = F.col("start") + len(MAGIC) + F.octet_length("header") + len(END) * 2 + content_length(F.col("header"))
    places = materialize(places.withColumn("next", end).drop("header"), "warc-places")
    starts = reachable(places).withColumn("begins", F.lit(True))
    # A chunk that begins no record continues the payload of the last record before it.
    owner = F.last(F.when(F.col("begins"), F.col("nth")), ignorenulls=True).over(W.partitionBy("file").orderBy("start"))
    chunks = materialize(
        places.join(starts, ["file", "start"], "left").withColumn("record", owner).select("nth", "start", "record", "begins"), "warc-records")
    # Only records in several chunks have to be put together; the others stay where they are.
    several = chunks.where("begins IS NULL").select("record").distinct()
    split = materialize(
        chunks.where("record IS NULL").unionByName(chunks.join(several, "record", "left_semi").select(*chunks.columns)),
        "warc-split-records")
    cut = F.regexp_replace(F.substr("value", F.length("header") + len(END) + 1), r"\r\n\r\n\z", "")
    rows = lambda df: df.select("file", F.col("nth").alias("record"), F.regexp_replace(
        "header", r"\A[^\r\n]*\r\n", "").alias("header"), cut.alias("payload"))
    maybe = probable(values, "nth", split.select("nth"))
    pieces = maybe.join(split.where("record IS NOT NULL"), "nth").groupBy("file", "record").agg(
        F.max(F.when(F.col("begins"), F.col("header"))).alias("header"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "value"))), lambda x: x.value), MAGIC)
        .alias("value")).withColumnRenamed("record", "nth")
    whole = probable(values, "nth", split.select("nth"), how="left_anti")
    return rows(whole).unionByName(rows(maybe.join(split.select("nth"), "nth", "left_anti"))).unionByName(rows(pieces))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and return what the archives say about each, read back from them."""
    path = new_run_dir(spark, "warc")
    write_warc(with_first_pages(read(spark, folder, "pages")), path)
    header, page = F.col("header"), r"<urn:page:(-?[0-9]+)>"
    revisit = field(header, "WARC-Type") == "revisit"
    id_of = lambda name: F.expr("try_cast(regexp_extract({}, '{}', 1) AS BIGINT)".format(name, page))
    return (
        read_warc(spark, path)
        .withColumn("own", field(header, "WARC-Record-ID")).withColumn("other", field(header, "WARC-Refers-To"))
        .select(
            id_of("own").alias("page_id"),
            F.when(revisit, field(header, "X-Payload-Length").try_cast("long")).otherwise(
                F.octet_length("payload")).cast("long").alias("payload_bytes"),
            F.when(revisit, F.replace(field(header, "WARC-Payload-Digest"), F.lit(SHA256), F.lit(""))).otherwise(
                F.sha2("payload", 256)).alias("payload_digest"),
            field(header, "WARC-Type").alias("record_type"), id_of("other").alias("refers_to")))
