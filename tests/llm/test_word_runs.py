"""Periodic runs against a direct search."""

from __future__ import annotations

import random

import numpy as np

from backtrack.llm.word_runs import SquareCatcher, periodic_runs, text_runs


def direct(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs of six words and four periods or more, by trying every period."""
    n, found = len(words), {}
    for p in range(1, n // 4 + 1):
        i = p
        while i < n:
            j = i
            while j < n and words[j] == words[j - p]:
                j += 1
            if j - i + p >= max(6, 4 * p):
                found.setdefault((i - p, j - i + p), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, p in runs for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts() -> list[list[str]]:
    """Random words with repetitions in them, of all periods and with faults."""
    rng, out = random.Random(5), [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 3000]
    for _ in range(300):
        words: list[str] = []
        while len(words) < rng.choice((10, 60, 400)):
            part = [rng.choice("abcd") for _ in range(rng.choice((1, 1, 2, 3, 5, 8, 13, 40)))]
            words += part * rng.choice((1, 1, 2, 3, 4, 5, 9)) + part[:rng.randrange(len(part) + 1)]
        out.append(words)
    # The Thue-Morse sequence repeats nothing three times.
    out.append(["ab"[i.bit_count() % 2] for i in range(5000)])
    return out


def test_runs_equal_those_of_a_direct_search():
    texts = made_up_texts()
    runs, kept = text_runs([" \n".join(t).encode() for t in texts], 6, 4)
    for words, found, text in zip(texts, runs, kept, strict=True):
        want = direct(words) if len(words) < 3000 else [(0, 3000, 1)] if len(words) == 3000 else []
        assert [tuple(r) for r in found.tolist()] == sorted(want, key=lambda r: (r[0], r[2]))
        assert text.decode() == collapsed(words, want)


def test_squares_do_not_depend_on_how_words_arrive():
    words = np.random.default_rng(1).integers(0, 2, 400).astype("u8")
    whole = SquareCatcher(400).append(words)
    catcher = SquareCatcher(400)
    single = [catcher.append(words[i:i + 1]) for i in range(400)]
    for k, (last, period) in enumerate(whole):
        assert last.tolist() == [x for s in single for x in s[k][0]]
        assert period.tolist() == [x for s in single for x in s[k][1]]


def test_rows_of_any_kind(spark):
    rows = [(1, None, 0), (2, "", 0), (None, "x " * 8, 0), (3, "\tx y x y x y x y\u00a0", 0), (3, "x y x y x y x y z", 0)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, runs INT")
    found = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()))
    assert found == [
        (0, [(0, 8, 1)], "x"), (1, [], ""), (2, [], ""), (3, [], "x y x y x y x y\u00a0"), (3, [(0, 8, 2)], "x y z")]
    assert periodic_runs(docs.limit(0)).count() == 0
