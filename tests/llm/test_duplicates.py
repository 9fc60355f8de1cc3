"""Exact and near duplicates against brute-force versions, on texts made up for the tests."""

import random
from itertools import combinations

import pytest

from backtrack.llm import near_duplicates
from backtrack.llm.common import numbered, without
from backtrack.llm.components import components
from backtrack.llm.exact_dedup import DigestIndex, drop_duplicates, find_duplicates
from backtrack.llm.near_duplicates import near_duplicates as near
from backtrack.sources.store import materialize

SCHEMA = "doc_id BIGINT, text STRING, keep_id STRING, row_number INT"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked(texts):
    """Smallest index reachable by links, for each text."""
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((label[a], label[b]))
            label = [x if v == y else v for v in label]
    return label


def test_largest_id_of_equal_texts_stays(spark, tmp_path):
    rows = [(1, "Ab", "x", 1), (5, "aB", "x", 2), (3, "É", "x", 3), (4, "é", "x", 4), (6, None, "x", 5), (7, "", "x", 6),
            (None, "ab", "x", 7), (7, "", "x", 6)]
    docs = spark.createDataFrame(rows, SCHEMA)
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_duplicates(docs, index).collect()}
    assert found == {(1, 5, 3, False), (5, 5, 3, True), (None, 5, 3, False), (3, 3, 1, True), (4, 4, 1, True),
                     (6, 7, 3, False), (7, 7, 3, True)}
    again = find_duplicates(spark.createDataFrame([(9, "AB", "", 0), (8, "new", "", 0)], SCHEMA), index).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in again} == {(9, 5, False), (8, 8, True)}
    kept = drop_duplicates(docs, DigestIndex(spark, str(tmp_path / "other"), buckets=4))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 7]


@pytest.mark.parametrize("tree_sets", [5_000, 3])
def test_links_equal_brute_force(spark, monkeypatch, tree_sets):
    monkeypatch.setattr(near_duplicates, "TREE_SETS", tree_sets)
    rng = random.Random(tree_sets)
    bases = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)] for n in (3, 6, 30, 60, 200)]
    texts = [None, "", " \n", "one", "ONE", "one two"]
    for _ in range(60):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice("xyz")
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in near(docs).collect()}
    assert [found[i].n_shingles for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert [found[i].component_id for i in range(len(texts))] == linked(texts)


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert near(none).count() == 0
    assert find_duplicates(none, DigestIndex(spark, str(tmp_path / "index"), buckets=4)).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.range(1, 40).selectExpr("id AS a", "id - 1 AS b").unionByName(spark.range(50, 52).selectExpr("id AS a", "52 AS b"))
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {i: 0 for i in range(40)} | {i: 50 for i in (50, 51, 52)}


def test_a_batch_that_is_run_again_keeps_the_same_documents(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", "", 0), (2, "A", "", 0), (3, "b", "", 0)], SCHEMA)
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=2)
    for batch, kept in (("monday", [2, 3]), ("monday", [2, 3]), ("tuesday", [])):
        assert sorted(r.doc_id for r in drop_duplicates(docs, index, batch=batch).collect()) == kept


def test_rows_of_written_files_are_numbered_in_place(spark, tmp_path):
    spark.range(100).selectExpr("id % 7 AS doc_id", "'x' AS row_number").repartition(5).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    rows, row = numbered(docs)
    assert rows.columns == [*docs.columns, row] and rows.select(row).distinct().count() == 100
    gone = materialize(rows.where("doc_id = 3").select(row))
    assert sorted(r.doc_id for r in without(rows, row, gone).collect()) == sorted(i % 7 for i in range(100) if i % 7 != 3)
