"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from backtrack.llm.spelling import spelling_groups, text_words


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def direct(words: list[str], least_length: int, least_count: int, ratio: int) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= least_length and c >= least_count}
    out = {}
    for w in n:
        others = [x for x in n if near(w, x)]
        form = min(others, key=lambda x: (-n[x], x), default=None)
        form = form if form and n[form] >= ratio * n[w] else None
        out[w] = [n[w], len(others), form, n.get(form), w]
    for w in n:
        while out[out[w][4]][2]:
            out[w][4] = out[out[w][4]][2]
    return {w: tuple(x) for w, x in out.items()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    words = []
    for _ in range(600):
        w = "".join(rng.choice("abé𝒳") for _ in range(rng.choice((1, 2, 3, 4, 5, 5, 6))))
        words += [w] * rng.choice((1, 1, 2, 3, 10, 40, 300))
    words += ["x" * 3000, "x" * 3001] * 2
    rows = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word STRING, n INT").repartition(4)
    for least_length, least_count, ratio in ((1, 2, 10), (3, 1, 3)):
        found = spelling_groups(rows, "word", least_length, least_count, ratio)
        got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found.collect()}
        assert got == direct(words, least_length, least_count, ratio)


def test_words_of_texts(spark):
    docs = spark.createDataFrame(
        [(1, "Été, ÀB_abc d'Abc"), (2, None), (3, ""), (None, "ABC")], "doc_id INT, text STRING")
    assert sorted((r.doc_id or 0, r.word) for r in text_words(docs, 2).collect()) == [
        (0, "abc"), (1, "abc"), (1, "abc"), (1, "Àb"), (1, "Été")]
    assert spelling_groups(text_words(docs.limit(0))).count() == 0
