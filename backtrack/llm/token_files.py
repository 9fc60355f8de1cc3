"""Token ids in ORC files, in ascending order of document ids.

ORC stores the ids with run-length encoded integers and keeps row indexes and a Bloom filter
of the document ids for every stripe: readers take stripes in parallel, and a search for one
document skips those that can't have it.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from backtrack.llm.common import id_lists, pack, read, unpack
from backtrack.sources.store import materialize, new_run_dir

#: Words whose ids a Python worker remembers at most; it starts anew beyond that.
CACHED_WORDS = 800_000
#: Documents that a task unpacks as Python objects at once.
SLICE_ROWS = 256
#: Bytes of text that a task encodes at once, if a document isn't longer.
SLICE_BYTES = 4_000_000
#: Letters that are the same in all normal forms, in lower case.
PLAIN = re.compile("[a-zß-öø-ÿ]+").fullmatch
UPPER = str.maketrans(ascii_lowercase, ascii_uppercase)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> Callable[[pa.Array], list[np.ndarray]]:
    """Encodes texts with a tokenizer that drops white space.

    Such a tokenizer treats the words between spaces and line breaks separately, so each
    distinct word is encoded once. If it also ignores case and parts words from the comma or stop
    behind them, as most do, there are fewer distinct words; those of letters alone then go
    straight to its model. A worker keeps the encoder, and the words it knows, for its later
    tasks. Each task has one core, so the library starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = Tokenizer(tokenizer.model)
    model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    known = {"": b""}

    def learn(words: list[str], encoder: Tokenizer) -> None:
        for w, e in zip(words, encoder.encode_batch_fast(words, add_special_tokens=False), strict=True):
            known[w] = array("I", e.ids).tobytes()

    sample = [ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ", ".,", "x", ",", "y", "."]
    folds = tokenizer.encode(sample[0].translate(UPPER) + ".,X,y.", add_special_tokens=False).ids == [
        i for e in model.encode_batch_fast(sample, add_special_tokens=False) for i in e.ids]

    def encode(texts: pa.Array) -> list[np.ndarray]:
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        if folds:
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), "([a-z])([.,])", r"\1 \2")
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in words if w not in known]
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            known[""] = b""
            new = [w for w in words if w]
        plain = [w for w in new if folds and PLAIN(w)]
        learn(plain, model)
        learn([w for w in new if w not in known], tokenizer)
        # The ids of all distinct words in a row, then those of each place in the texts.
        found = list(map(known.__getitem__, words))
        ids, size = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), "i8", len(found)) // 4
        code = coded.indices.to_numpy()
        n = size[code]
        ends = np.cumsum(n)
        ids = ids[np.repeat((np.cumsum(size) - size)[code] - (ends - n), n) + np.arange(n.sum())]
        return np.split(ids, np.concatenate([[0], ends])[lists.offsets.to_numpy()[1:-1]])

    return encode


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of parts that have some ``SLICE_BYTES``, or one longer text."""
    ends, start = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype="i8"), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield start, stop - start
        start = stop


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write the token ids of every text, ended by ``end_id``, as ORC files below ``path``.

    The files have doc_id and ids, sorted by doc_id over all files (null first). Null and
    empty texts have the end id alone. Repeated ids have a row each.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer.value)
        for batch in batches:
            for start, rows in slices(batch["text"]):
                b = batch.slice(start, rows)
                ids = [pack(np.append(x, np.uint32(end_id)), level=1) for x in encode(b["text"])]
                yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "packed"])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                b = batch.slice(start, SLICE_ROWS)
                ids = id_lists([unpack(x).tobytes() for x in b["packed"].to_pylist()])
                yield pa.RecordBatch.from_arrays([b["doc_id"], ids], ["doc_id", "ids"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    # Written first, as dealing rows out by range reads them twice; ids travel compressed.
    tokens = materialize(texts.mapInArrow(encoded, f"doc_id {kind}, packed BINARY"), "token-ids")
    (
        tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(unpacked, f"doc_id {kind}, ids ARRAY<INT>").write
        .option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01").option("compression", "zstd").orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """For each document of the files: doc_id, start, n_tokens and the CRC-32 of its ids.

    ``start`` counts the ids of all documents before it. Files hold separate ranges of ids,
    so their totals give where each begins; no task orders more than one file's documents.
    """
    @F.pandas_udf("long")
    def crc32(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4")))

    rows = materialize(
        read_tokens(spark, path).select(
            F.col("_metadata.file_path").alias("file"), "doc_id", F.size("ids").cast("long").alias("n_tokens"),
            crc32("ids").alias("ids_crc32")), "token-counts")
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(W.orderBy("first_id").rowsBetween(W.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.sum("n_tokens").over(W.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(
        W.unboundedPreceding, W.currentRow))
    return rows.withColumn("upto", within).join(files, "file").select(
        "doc_id", (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids as ORC and return where each document lies in them."""
    path = new_run_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(read(spark, folder, "documents"), path, tokenizer, end_id=2)
    return token_offsets(spark, path)
