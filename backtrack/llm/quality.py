"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad. Features of the line and its neighbours speak for either, and
neighbouring lines tend to agree. The chance that a line is good follows from all lines of
its text (forward-backward); their mean, weighted by length, is the quality of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backtrack.llm.common import read
from backtrack.llm.word_hashes import SPACE, word_hashes

BYTES = np.arange(256)
UPPER = (BYTES >= 65) & (BYTES <= 90)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
LETTER = UPPER | (BYTES >= 97) & (BYTES <= 122) | (BYTES >= 128)
SYMBOL = ~(SPACE | DIGIT | LETTER) & (BYTES > 32)
ORDINARY = np.isin(BYTES, np.frombuffer(b".,;:'\"()-?", "u1"))
#: Texts are measured in blocks of about so many bytes.
BLOCK = 1 << 20


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths, and the number of lines of each text."""
    data = b"\n".join(texts) + b"\n"
    buf = np.frombuffer(data, "u1")
    n_lines = np.array([t.count(b"\n") + 1 for t in texts])
    end = np.flatnonzero(buf == 10)
    start = np.concatenate([[0], end[:-1] + 1])
    size = end - start
    total = np.maximum(size, 1)

    def share(mask: np.ndarray) -> np.ndarray:
        # The line break closes each line, so no slice is empty.
        return np.add.reduceat(mask, start, dtype="i8") / total

    hashes, at, stop = word_hashes(data)
    line = np.searchsorted(start, at, "right") - 1
    words = np.bincount(line, minlength=len(start))
    same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])]) if len(at) else at
    repeated = np.bincount(line, weights=same, minlength=len(start)) / np.maximum(words, 1)
    letters, upper = share(LETTER[buf]), share(UPPER[buf])
    symbol = SYMBOL[buf]
    runs = symbol & np.concatenate([[False], buf[1:] == buf[:-1]])
    own = np.column_stack([
        np.log1p(size) / 5, letters, upper / np.maximum(letters, 0.01), np.sqrt(share(DIGIT[buf])),
        np.sqrt(share(symbol & ~ORDINARY[buf])), np.sqrt(share(ORDINARY[buf])), np.sqrt(share(runs)), np.sqrt(repeated), np.bincount(line, weights=stop - at, minlength=len(start))
        / np.maximum(words, 1) / 20, size == 0,
    ]).clip(0, 5)
    first = _first(n_lines)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[np.roll(first, -1)] = 0, 0
    return np.column_stack([own, before, after, first, np.roll(first, -1), np.ones(len(start))]), size, n_lines


@dataclass
class LineField:
    """A field with the labels bad (0) and good (1): weights of features, and of label pairs."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, x: np.ndarray, n_lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each line is good; chances of the label pairs that end at each line."""
        score = np.column_stack([np.zeros(len(x)), x @ self.weights])
        order = np.argsort(-n_lines, kind="stable")
        begin, n = (np.cumsum(n_lines) - n_lines)[order], n_lines[order]
        alive = [int(np.searchsorted(-n, -t, "left")) for t in range(n[0] if len(n) else 0)]
        alpha, beta = np.empty_like(score), np.zeros_like(score)
        for t, k in enumerate(alive):
            at = begin[:k] + t
            alpha[at] = score[at] if not t else score[at] + np.logaddexp.reduce(
                alpha[at - 1][:, :, None] + self.pairs, axis=1)
        for t in range(len(alive) - 1, 0, -1):
            at = begin[:alive[t]] + t
            beta[at - 1] = np.logaddexp.reduce(self.pairs + (score[at] + beta[at])[:, None, :], axis=2)
        last = np.cumsum(n_lines) - 1
        log_z = np.repeat(np.logaddexp(*alpha[last].T), n_lines)
        good = np.exp(alpha[:, 1] + beta[:, 1] - log_z)
        pairs = np.zeros((len(x), 2, 2))
        at = np.flatnonzero(~_first(n_lines))
        pairs[at] = np.exp(alpha[at - 1][:, :, None] + self.pairs + (score[at] + beta[at])[:, None, :]
                           - log_z[at, None, None])
        return good, pairs


def _first(n_lines: np.ndarray) -> np.ndarray:
    """Which lines begin a text."""
    first = np.zeros(n_lines.sum(), bool)
    first[np.cumsum(n_lines) - n_lines] = True
    return first


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> LineField:
    """Fit a field by maximum likelihood (Adam); every line is taught its text's label.

    Texts weigh the same whatever their length, and so do both labels, however rare one is.
    """
    x, _, n_lines = line_features(texts)
    share = np.bincount(labels, minlength=2) / len(labels)
    weight = np.repeat(0.5 / np.maximum(share, 1e-9)[labels] / n_lines / len(labels), n_lines)
    y, inner = np.repeat(labels, n_lines), ~_first(n_lines)
    seen = np.diag(np.bincount(y[inner], weights=weight[inner], minlength=2))
    values, m, v = np.zeros((3, x.shape[1] + 4))
    for step in range(1, steps + 1):
        good, pairs = LineField(values[4:], values[:4].reshape(2, 2)).marginals(x, n_lines)
        slope = np.concatenate([((pairs * weight[:, None, None]).sum(0) - seen).ravel(), x.T @ ((good - y) * weight)])
        slope += penalty * values
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        values = values - 0.2 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return LineField(values[4:], values[:4].reshape(2, 2))


def score_texts(field: LineField, texts: list[bytes]) -> np.ndarray:
    """Quality from 0 to 1; an empty text is one empty line."""
    out, block, size = [], [], 0
    for i, text in enumerate(texts, 1):
        block.append(text)
        size += len(text)
        if size >= BLOCK or i == len(texts):
            x, length, n_lines = line_features(block)
            good, _ = field.marginals(x, n_lines)
            start = np.cumsum(n_lines) - n_lines
            length = length + 1.0
            out.append(np.add.reduceat(good * length, start) / np.add.reduceat(length, start))
            block, size = [], 0
    return np.concatenate(out).clip(0, 1) if out else np.empty(0)


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> LineField:
    """Fit a field on at most ``sample`` labelled texts, half of them of each label if there are.

    The sample is the same in every run. Ids with a null label or with several are left
    out; without labels of both kinds there is nothing to learn, which is an error.
    """
    known = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(id_col)
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("other")).where("label = other"))
    at = F.xxhash64(id_col)
    chosen = [known.where(F.col("label") == i).orderBy(at, id_col).limit(sample // 2) for i in (0, 1)]
    # The sample has a fixed size, so it can be sent to every task that reads texts.
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]).select(F.col(id_col).alias("chosen"), "label"))
    rows = docs.join(chosen, F.col(id_col) == F.col("chosen")).select("label", F.col(text_col).alias("text")).collect()
    rows = sorted((r.label, r.text or "") for r in rows)
    if len({label for label, _ in rows}) < 2:
        raise ValueError("quality can be learnt only from texts of both labels")
    return fit([text.encode() for _, text in rows], np.array([label for label, _ in rows]))


def score(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col and score, from 0 to 1, of every row; null and empty texts count as one empty line."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = score_texts(field, [(t or "").encode() for t in b["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(values, pa.float64())], [id_col, "score"])

    return texts.mapInArrow(scored, f"`{id_col}` {texts.schema['id'].dataType.simpleString()}, score DOUBLE")


def good_texts(docs: DataFrame, field: LineField, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns.

    Null and empty texts are scored like one empty line; rows that repeat each other stay or
    go together. Each text is scored as a whole, and rows go through without a shuffle.
    """
    at = docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(score_texts(field, [(t or "").encode() for t in b.column(at).to_pylist()]) >= least))

    return docs.mapInArrow(kept, docs.schema)


def fold() -> Column:
    """Documents of fold 0 are held out; the others may teach."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def document_field(spark: SparkSession, folder: str) -> LineField:
    """The field learnt from the labelled documents that are not held out."""
    labels = read(spark, folder, "labels").select("doc_id", "quality")
    return train(read(spark, folder, "documents"), labels.where(fold() != 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from learning."""
    scores = score(read(spark, folder, "documents"), document_field(spark, folder))
    return scores.select(
        "doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
