"""Byte-level BPE over a whole corpus, each distinct word encoded once.

Texts are split into pre-tokens. Chunks of documents keep them as small numbers for the
words of the chunk, in order of position. The chunks' word lists are shuffled by word, each
distinct word is encoded once, its token ids are joined back to the chunks that have it,
and each text is put together again by position. Lists travel compressed.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.llm.common import id_lists, pack, read, unpack
from backtrack.sources.store import materialize

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A chunk ends with the document that brings it to so many characters. Tasks need some 15 bytes
#: of memory for each; larger chunks repeat fewer words on disk.
CHUNK_CHARS = 24_000_000
#: The tokens of so many texts are handed on at once.
AT_ONCE = 1000


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class _Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


def _pack_words(words: list[str]) -> tuple[bytes, bytes]:
    data = [w.encode() for w in words]
    text = b"".join(data)
    return pack(np.array([len(x) for x in data], "u4")), len(text).to_bytes(8, "little") + pa.Codec(
        "zstd", compression_level=9).compress(text, asbytes=True)


def _unpack_words(lengths: bytes, text: bytes) -> list[str]:
    data = pa.decompress(text[8:], int.from_bytes(text[:8], "little"), codec="zstd", asbytes=True)
    ends = np.cumsum(unpack(lengths), dtype="i8").tolist()
    return [data[a:b].decode() for a, b in zip([0, *ends], ends, strict=False)]


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS, then: Callable[[pa.Table], pa.Table] | None = None,
           columns: str | None = None) -> DataFrame:
    """The token ids of each text: id_col and ids.

    They are those of the tiktoken library without special tokens. Null and empty texts
    have none. Every row is encoded, rows with null or repeated ids too.

    ``then`` is for jobs that want something made from the ids, not the ids themselves. It gets
    them in the task that has them, some texts at a time, and returns what takes their place,
    with ``columns`` as its schema. The ids then needn't pass through a second Python process.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(load_ranks(ranks_file))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each chunk (ids, ends, codes, dealt), and one for each part of its words."""
        import regex

        find = regex.compile(PATTERN).findall
        chunk, codes, size, ids, found = TaskContext.get().partitionId() << 32, _Codes(), 0, [], []

        def rows() -> pa.RecordBatch:
            code = np.concatenate(found)
            order = np.argsort(-np.bincount(code, minlength=len(codes)), kind="stable")
            place = np.empty(len(order), "u4")
            place[order] = np.arange(len(order))  # frequent words get small codes, which compress well
            words = list(codes)
            words = [words[i] for i in order.tolist()]
            dealt = np.array([zlib.crc32(w.encode()) % parts for w in words], "u4")
            n = int(dealt.max(initial=0)) + 1 if len(words) else 0
            lists = [_pack_words([words[i] for i in np.flatnonzero(dealt == p).tolist()]) for p in range(n)]
            ends = np.cumsum([len(x) for x in found])
            return pa.RecordBatch.from_arrays([
                pa.array([chunk] * (n + 1), pa.int64()), pa.array([None, *range(n)], pa.int32()),
                pa.array([ids] + [None] * n, pa.list_(id_type)),
                *(pa.array([pack(x)] + [None] * n, pa.binary()) for x in (ends, place[code], dealt)),
                pa.array([None] + [x for x, _ in lists], pa.binary()), pa.array([None] + [x for _, x in lists], pa.binary()),
            ], ["chunk", "part", "ids", "ends", "codes", "dealt", "lengths", "words"])

        for b in batches:
            id_type = b.schema.field("id").type
            for row, text in zip(b["id"].to_pylist(), b["text"], strict=True):
                text = text.as_py() or ""
                ids.append(row)
                found.append(np.array(list(map(codes.__getitem__, find(text))), "u4"))
                size += len(text)
                if size >= chunk_chars:
                    yield rows()
                    chunk, codes, size, ids, found = chunk + 1, _Codes(), 0, [], []
        if ids:
            yield rows()

    def encoded(lists: pa.Table) -> pa.Table:
        """Encodes the words of one part; each distinct word once."""
        import tiktoken

        bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        lists = lists.select(["chunk", "part", "lengths", "words"]).to_pylist()
        words = [_unpack_words(x["lengths"], x["words"]) for x in lists]
        distinct = list(set().union(*words))
        ids = dict(zip(distinct, bpe.encode_ordinary_batch(distinct, num_threads=1), strict=True))
        out = []
        for x, own in zip(lists, words, strict=True):
            tokens = [ids[w] for w in own]
            out.append((x["chunk"], x["part"], pack(np.array([len(t) for t in tokens], "u4")),
                        pack(np.array([i for t in tokens for i in t], "u4"))))
        return pa.table([pa.array(c, t) for c, t in zip(
            zip(*out, strict=True), (pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
            ["of_chunk", "part", "counts", "tokens"])

    def joined(chunks: pa.Table, parts: pa.Table) -> pa.Table:
        """Puts the texts of a chunk together from the tokens of its words."""
        chunk = chunks.to_pylist()[0]
        dealt = unpack(chunk["dealt"])
        table: list[bytes] = [b""] * len(dealt)
        for p in parts.to_pylist():
            ends, tokens = (np.cumsum(unpack(p["counts"]), dtype="i8") * 4).tolist(), unpack(p["tokens"]).tobytes()
            for i, a, b in zip(np.flatnonzero(dealt == p["part"]).tolist(), [0, *ends], ends, strict=False):
                table[i] = tokens[a:b]
        codes, ends = unpack(chunk["codes"]), [0, *unpack(chunk["ends"]).tolist()]
        rows, out = pa.array(chunk["ids"], chunks.schema.field("ids").type.value_type), []
        for i in range(0, len(rows), AT_ONCE):
            own = ends[i:i + AT_ONCE + 1]
            ids = [b"".join(map(table.__getitem__, codes[a:b].tolist())) for a, b in pairwise(own)]
            tokens = pa.table({id_col: rows.slice(i, AT_ONCE), "ids": id_lists(ids)})
            out.append(then(tokens) if then else tokens)
        return pa.concat_tables(out)

    chunks = materialize(texts.mapInArrow(
        split, f"chunk BIGINT, part INT, ids ARRAY<{kind}>, ends BINARY, codes BINARY, dealt BINARY, "
        "lengths BINARY, words BINARY"), "pre-tokens")
    words = chunks.where("part IS NOT NULL").groupBy("part").applyInArrow(
        encoded, "of_chunk BIGINT, part INT, counts BINARY, tokens BINARY")
    chunks = chunks.where("part IS NULL").select("chunk", "ids", "ends", "codes", "dealt")
    return chunks.groupBy("chunk").cogroup(words.groupBy("of_chunk")).applyInArrow(
        joined, columns or f"`{id_col}` {kind}, ids ARRAY<INT>")


def decoder(spark: SparkSession, ranks_file: str) -> Callable[[Iterable[np.ndarray | None]], list[bytes]]:
    """A function for use in tasks: the bytes that each of some lists of ids stands for; null has none.

    The table of token bytes is sent to every executor; it is as long as the vocabulary.
    """
    table = spark.sparkContext.broadcast({rank: token for token, rank in load_ranks(ranks_file).items()})

    def decoded(lists: Iterable[np.ndarray | None]) -> list[bytes]:
        token = table.value.__getitem__
        return [b"" if x is None else b"".join(map(token, x.tolist())) for x in lists]

    return decoded


def decode(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that the column ids stands for; null has none."""
    decoded = decoder(tokens.sparkSession, ranks_file)

    @F.pandas_udf("binary")
    def joined(ids: pd.Series) -> pd.Series:
        return pd.Series(decoded(ids), dtype=object)

    return tokens.withColumn("decoded", joined("ids"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs, decoded = read(spark, folder, "documents"), decoder(spark, ranks)

    def digests(tokens: pa.Table) -> pa.Table:
        ids = tokens["ids"].to_pandas()
        return pa.table({
            "doc_id": tokens["doc_id"], "n_tokens": pa.array(map(len, ids), pa.int64()),
            # ids as little-endian 32-bit integers
            "ids_sha256": pa.array((hashlib.sha256(np.asarray(x, "<u4")).hexdigest() for x in ids), pa.string()),
            "decoded_sha256": pa.array((hashlib.sha256(x).hexdigest() for x in decoded(ids)), pa.string())})

    return encode(docs, ranks, then=digests, columns=f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                  "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING")
