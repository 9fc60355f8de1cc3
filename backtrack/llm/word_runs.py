"""Stretches of text that repeat the same words over and over.

Words are appended one after the other. For every power of two a catcher keeps the latest
completed blocks of so many words, and each appended word compares the words before it with
them. A match says that the text repeats itself at that distance: a square. Squares at one
distance merge into a run, which is as long as the repetition goes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backtrack.llm.word_hashes import mix, word_hashes

#: Texts are read in blocks of about so many bytes, and appended in steps of so many words.
BLOCK, STEP = 1 << 22, 1 << 20


class SquareCatcher:
    """Catches squares in a growing sequence of words, given as numbers.

    Level k compares the last 2**k words with the one completed block of 2**k words that
    ended 2**k to 2**(k+1)-1 words earlier. Two matches in a row at one distance span more
    words than the distance itself, so the words before them are repeated in full. Of a run
    with four periods or more, at least one square is caught. ``longest`` is the length of
    the longest run to be found.
    """

    def __init__(self, longest: int):
        self.length = 0
        #: For each level, fingerprints of the 2**k words that end at each of the last words.
        self.tails = [np.zeros(0, "u8") for k in range(max(longest, 4).bit_length() - 2)]

    def append(self, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level, the last words and the periods of the squares that ``words`` complete."""
        counts = np.arange(self.length + 1, self.length + len(words) + 1)
        found, prints = [], words
        for k, tail in enumerate(self.tails):
            size = 1 << k
            prints = np.concatenate([np.zeros(3 * size - len(tail), "u8"), tail, prints])
            new = prints[3 * size:]
            period = (counts & (size - 1)) + size
            at = np.arange(3 * size, len(prints))
            hit = np.flatnonzero((new == prints[at - period]) & (counts >= period + 2 * size))
            before = hit + 2 * size
            hit = hit[prints[before] == prints[before - period[hit]]]
            found.append((counts[hit] - 1, period[hit]))
            self.tails[k] = prints[-3 * size:]
            prints = mix(prints[2 * size:-size] * np.uint64(3) + new)
        self.length += len(words)
        return found


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many numbers at the start of ``a`` and ``b`` are equal."""
    at, step, n = 0, 64, min(len(a), len(b))
    while at < n:
        other = a[at:min(at + step, n)] != b[at:min(at + step, n)]
        if other.any():
            return at + int(other.argmax())
        at, step = at + step, step * 2
    return n


def merge_squares(words: np.ndarray, squares: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Runs (start, length, period) that the squares of each level belong to, by start and period.

    Periods are the smallest ones: a square of a longer period inside a run says nothing new.
    """
    runs: list[tuple[int, int, int]] = []
    for k, (last, period) in enumerate(squares):
        first = last - period - (2 << k) + 1
        if runs:
            known = np.array(sorted(runs))
            reach = np.maximum.accumulate(known[:, 0] + known[:, 1])
            before = np.searchsorted(known[:, 0], first, "right") - 1
            inside = (before >= 0) & (reach[before] > last)
            last, period, first = last[~inside], period[~inside], first[~inside]
        start = end = 0
        new = set()
        for i, p, a in zip(last.tolist(), period.tolist(), first.tolist(), strict=True):
            if a >= start and i < end:
                continue
            end = i + 1 + _same(words[i + 1:], words[i + 1 - p:])
            start = i + 1 - p - _same(words[i::-1], words[i - p::-1])
            new.add((start, end - start, p))
        runs += new
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), "i8").reshape(-1, 3)


def text_runs(texts: list[bytes], least_words: int, least_periods: int) -> tuple[list[np.ndarray], list[bytes]]:
    """Runs of each text, and each text without repetitions, its words joined by one space."""
    data = b"\n".join(texts) + b"\n"
    hashes, begin, end = word_hashes(data)
    bound = np.searchsorted(begin, np.cumsum([0] + [len(t) + 1 for t in texts]))
    # A number of its own before each text keeps runs from crossing into the next one.
    apart = mix(np.arange(1, len(texts) + 1, dtype="u8") << np.uint64(32))
    words = np.insert(hashes, bound[:-1], apart)
    catcher = SquareCatcher(int(np.diff(bound).max(initial=0)))
    steps = [catcher.append(words[i:i + STEP]) for i in range(0, len(words), STEP)]
    runs = merge_squares(words, [tuple(map(np.concatenate, zip(*level, strict=True))) for level in zip(*steps, strict=True)])
    runs = runs[runs[:, 1] >= np.maximum(least_words, least_periods * runs[:, 2])]
    of = np.searchsorted(bound[:-1] + np.arange(len(texts)), runs[:, 0], "right") - 1
    runs[:, 0] -= of + 1  # from here on numbers of words in the whole block
    change = np.zeros(len(hashes) + 1, "i8")
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    runs[:, 0] -= bound[of]
    found = np.split(runs, np.searchsorted(of, np.arange(1, len(texts))))

    # Bytes of the words that stay, each with the white space after it as one space.
    buf = np.frombuffer(data, "u1").copy()
    buf[end] = 32
    edge = np.zeros(len(buf) + 1, "i1")
    edge[begin[kept]] += 1
    edge[end[kept] + 1] -= 1
    stays = np.cumsum(edge[:-1], dtype="i1").view(bool)
    sizes = np.concatenate([[0], np.cumsum(np.where(kept, end - begin + 1, 0))])[bound]
    out = buf[stays].tobytes()
    return found, [out[a:b - 1] if b > a else b"" for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist(), strict=True)]


def periodic_runs(docs: DataFrame, least_words: int = 6, least_periods: int = 4, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: id_col, runs and collapsed.

    Words are separated by ASCII white space. A run is a stretch of words that equal those
    one period earlier, as long as it can be, with at least ``least_words`` words and
    ``least_periods`` (4 or more) times its period. ``runs`` lists start (from 0), length and
    period in words, by start and period. ``collapsed`` has the text's words but those that a
    run repeats, joined by single spaces. Null and empty texts have no runs and an empty
    ``collapsed``. Rows with null or repeated ids are searched like others. A text is searched
    as a whole however long it is; a task needs some 200 bytes for each of its words.
    """
    if least_periods < 4:
        raise ValueError("runs of fewer than four periods can't all be found")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(t.as_py() or "") for t in batch["text"]]) // BLOCK
            for at in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(sizes)) + 1):
                if not len(at):
                    continue
                b = batch.slice(at[0], len(at))
                runs, texts = text_runs([(t or "").encode() for t in b["text"].to_pylist()], least_words, least_periods)
                values = np.concatenate(runs)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(values[:, i]) for i in range(3)], fields=list(run)))
                yield pa.RecordBatch.from_arrays(
                    [b["id"], lists, pa.array(texts, pa.binary()).cast(pa.string())], [id_col, "runs", "collapsed"])

    return rows.mapInArrow(
        found, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, "
        "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING")


def run_summary(found: DataFrame) -> DataFrame:
    """The rows of :func:`periodic_runs` as counts, the longest run and digests.

    The longest run has start, length, period and exponent_milli, its length in thousandths
    of its period; of equally long ones the first counts, then the one of the smaller period.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    kept = [c for c in found.columns if c not in ("runs", "collapsed")]
    return found.withColumn("longest", longest).select(
        *kept, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
