"""Spelling variants of words, grouped under the form that is written most.

Two words are near when one inserted, deleted or replaced character turns one into the other.
All such edits of every word are generated and looked up in Bloom filters of the vocabulary,
one for each length, which every task has. What they let through is joined with the
vocabulary itself, so wrong hits vanish.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backtrack.llm.common import lower_ascii
from backtrack.llm.word_hashes import mix
from backtrack.sources.store import materialize

#: Letters of western European languages.
LETTERS = r"A-Za-zÀ-ÿ"
#: Filter bits for each word, and the most 64-bit blocks that all filters may have together.
BITS, MOST_BLOCKS = 16, 1 << 21
#: Edits looked up at a time.
PROBES = 1 << 20
BASE = 0x9E3779B97F4A7C15


def text_words(docs: DataFrame, least: int = 1, text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """``docs`` with a row for each word of each text, as ``word``; the text is left out.

    Words are runs of ``letters``, at least ``least`` long, with A-Z lower-cased. Null and
    empty texts have none.
    """
    kept = [c for c in docs.columns if c not in (text_col, "word")]
    found = F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(f"[{letters}]{{{least},}}"), F.lit(0))
    return docs.select(*kept, F.explode(found).alias("word"))


def _numbers(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.array(words).view("u4").reshape(len(words), -1).astype("u8")


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [BASE] * n, "u8"))


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number that chooses the block, and the four bits that a word has there."""
    h = mix(hashes)
    bits = np.uint64(1) << (h & np.uint64(63))
    for shift in (6, 12, 18):
        bits |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
    return h >> np.uint64(32), bits


def build_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """For each length a Bloom filter of the ``word`` values that have it.

    All bits of a word lie in one block of 64. Beyond 8 million words the filters stop
    growing (16 MB) and let more through.
    """
    counts = words.where("word <> ''").groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    # Rows of this table are lengths of words, up to the longest one.
    sizes = {r.length: r.n * BITS / 64 for r in counts.collect()}
    scale = min(1.0, MOST_BLOCKS / max(sum(sizes.values()), 1))
    filters = {length: np.zeros(int(n * scale) + 1, "u8") for length, n in sizes.items()}
    blocks = {length: len(x) for length, x in filters.items()}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for length, group in _by_length(b["word"].to_pylist()):
                code = _numbers(group)
                block, bits = _bits((code * _powers(length)[:length]).sum(1, dtype="u8"))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(group), length, "i4")), pa.array((block % np.uint64(blocks[length])).astype("i8")),
                    pa.array(bits.view("i8"))], ["length", "block", "bits"])

    table = words.select("word").mapInArrow(placed, "length INT, block BIGINT, bits BIGINT").groupBy(
        "length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (table[c].to_numpy() for c in ("length", "block", "bits"))
    for n, blocks_of in filters.items():
        blocks_of[block[length == n]] = bits[length == n].view("u8")
    return filters


def _by_length(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    groups: dict[int, list[str]] = {}
    for w in words:
        if w:
            groups.setdefault(len(w), []).append(w)
    yield from groups.items()


def probable_neighbours(words: list[str], letters: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``words``, all of one length, and edits of these words that the filters let through.

    Edits that give the same string are made once. ``letters`` are the code points to put in.
    """
    code = _numbers(words)
    n = code.shape[1]
    up, down = _powers(n + 1), np.uint64(pow(BASE, -1, 1 << 64))
    value = code * up[:n]
    before = np.concatenate([np.zeros((len(code), 1), "u8"), np.cumsum(value, 1, dtype="u8")], 1)
    whole = before[:, -1]

    def known(hashes: np.ndarray, length: int) -> np.ndarray:
        if length not in filters:
            return np.zeros(hashes.shape, bool)
        block, bits = _bits(hashes)
        return filters[length][block % np.uint64(len(filters[length]))] & bits == bits

    for i in range(n + 1):
        left, right = code[:, :i], code[:, i:]
        if i < n:
            # Of equal characters in a row, the first one is deleted.
            hit = known(before[:, i] + (whole - before[:, i + 1]) * down, n - 1)
            if i:
                hit &= code[:, i] != code[:, i - 1]
            at = np.flatnonzero(hit)
            yield at, np.concatenate([left[at], right[at, 1:]], 1)
            at, letter = np.nonzero(known(
                (whole - value[:, i])[:, None] + letters * up[i], n) & (letters != code[:, i, None]))
            yield at, np.concatenate([left[at], letters[letter, None], right[at, 1:]], 1)
        # A character is put before equal ones, not after them.
        hit = known((before[:, i] + (whole - before[:, i]) * up[1])[:, None] + letters * up[i], n + 1)
        if i:
            hit &= letters != code[:, i - 1, None]
        at, letter = np.nonzero(hit)
        yield at, np.concatenate([left[at], letters[letter, None], right[at]], 1)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, n): for every ``word`` of ``vocabulary`` (word, n) all near ones, with their n."""
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("c")).distinct().where("c <> ''")
    # At most as many as Unicode has characters.
    letters = np.array(sorted(ord(r.c) for r in letters.collect()), "u8")
    shared = vocabulary.sparkSession.sparkContext.broadcast((letters, build_filters(vocabulary)))

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, filters = shared.value
        step = max(1, PROBES // max(1, len(letters)))
        for b in batches:
            for _, group in _by_length(b["word"].to_pylist()):
                for start in range(0, len(group), step):
                    part = group[start:start + step]
                    names = pa.array(part, pa.string())
                    for at, edits in probable_neighbours(part, letters, filters):
                        if len(at) and edits.shape[1]:
                            near = np.ascontiguousarray(edits.astype("u4")).view(f"U{edits.shape[1]}").ravel()
                            yield pa.RecordBatch.from_arrays(
                                [names.take(pa.array(at)), pa.array(near.tolist(), pa.string())], ["word", "near"])

    proposed = vocabulary.select("word").mapInArrow(probed, "word STRING, near STRING")
    return proposed.join(vocabulary.select(F.col("word").alias("near"), "n"), "near")


def spelling_groups(words: DataFrame, word_col: str = "word", least_length: int = 7, least_count: int = 2,
                    ratio: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for the distinct words in ``words``.

    Words have ``least_length`` characters and stand in ``least_count`` rows or more; n counts
    them. ``form`` is the near word with the largest n (of equal ones the first by code point),
    if that is ``ratio`` (2 or more) times the word's own n; else it is null. ``root`` is where forms lead
    in the end, the word itself without one. Null and empty words are left out.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants")
    named = words.select(F.col(word_col).alias("word")).where((F.length("word") >= max(1, least_length)))
    vocabulary = materialize(
        named.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "vocabulary")
    near = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))
    frequent = -F.col("best.n") >= F.col("n") * ratio
    found = materialize(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")), "forms")
    return found.join(_roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def _roots(forms: DataFrame) -> DataFrame:
    """Where ``root`` leads for each ``word``. Each round doubles the steps, and counts grow along the way."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = materialize(forms.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")
