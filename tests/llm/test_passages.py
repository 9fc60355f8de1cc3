"""Benchmark passages against a direct comparison of all word sequences."""

from __future__ import annotations

import random
import re

from backtrack.llm.passages import build_index, contamination, find_passages, item_words, passage_spans


def words(text: str | None) -> list[str]:
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def direct(text: str | None, items: list[tuple], n: int) -> tuple:
    """Number of words, words in a shared passage, and the ids of the items that share one."""
    doc, hit, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(n, len(w))
        passages = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i:i + size]) in passages:
                hit |= set(range(i, i + size))
                ids |= {str(item_id)} - {"None"}
    return len(doc), len(hit), sorted(ids)


def test_contamination_equals_a_direct_comparison(spark):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(("a", "B", "c,", "ü", "7", "(d)")) for _ in range(n))
    # Few different words, so that passages share many parts with each other.
    items = [(i, some(rng.choice((1, 3, 5, 9, 30)))) for i in range(30)]
    items += [(3, items[3][1]), (3, some(12)), (None, some(8)), (50, None), (51, ""), (52, "?!"), (53, "é zeta")]
    docs = [(i, some(rng.choice((0, 4, 20, 80)))) for i in range(60)]
    docs += [(i, f"{some(5)} {items[i][1]} {some(5)}") for i in range(30)]
    docs += [(None, items[8][1]), (7, None), (7, "É zeta, é ZETA!"), (8, "a " * 3000 + items[9][1])]
    found = contamination(
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id INT, text STRING, row INT, term STRING").repartition(5),
        spark.createDataFrame([(*i, 1) for i in items], "item_id INT, text STRING, place INT"), n=5)
    key = lambda r: tuple(map(repr, r))
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()), key=key)
    assert got == sorted(((i, *direct(text, items, 5)) for i, text in docs), key=key)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id INT, item_id INT, text STRING")
    one = spark.createDataFrame([(1, 1, "some words")], none.schema)
    assert contamination(none, one).count() == 0
    assert [tuple(r) for r in contamination(one, none).collect()] == [(1, 2, 0, [])]


def test_passages_with_changed_and_added_words(spark):
    items = item_words(spark.createDataFrame([(1, "the quick brown fox jumps over the lazy dog again")], "item_id INT, text STRING"))
    docs = spark.createDataFrame([
        (0, "see the quick brown fox jumps over the lazy dog again"), (1, "the quick brown cat jumps over the lazy dog again"),
        (2, "the quick brown fox jumps right over the lazy dog again"), (3, "a lazy fox and the brown dog")], "doc_id INT, text STRING")
    index = build_index(docs)
    ids = {r.row: r.id for r in index.where("term IS NULL").collect()}
    spans = lambda **near: sorted(
        (ids[r.row], r.start, r.n_words) for r in passage_spans(find_passages(index, items, 10, **near)).collect())
    assert spans() == [(0, 1, 10)]
    assert spans(missing=1) == [(0, 1, 10), (1, 0, 3), (1, 4, 6)]
    assert {i for i, _, _ in spans(slack=1)} == {0, 2}
