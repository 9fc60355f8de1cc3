"""Quality, mixing, archives and neighbours, on rows made up for the tests."""

import random
from collections import Counter

import numpy as np

from backtrack.llm import mixing, nearest, neighbour_graph, quality, warc


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    good = lambda: "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(rng.randint(1, 9)))
    bad = lambda: "\n".join(f"{word()}!!### " * 12 for _ in range(rng.randint(1, 9)))
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, quality INT")
    field = quality.train(docs.drop("quality"), docs.where("doc_id < 200").select("doc_id", "quality"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (None, "\n" * 9)], "doc_id INT, text STRING")
    scores = {r.doc_id: r.score for r in quality.score(docs.select("doc_id", "text").unionByName(odd), field).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 303
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in range(200, 300)]) > 0.95


def test_mix_reaches_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), "w " * rng.randint(0, 40), 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id INT, source STRING, text STRING, copies INT")
    weights = mixing.cycled_weights(docs)
    mixed = mixing.mix(docs, weights).collect()
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, mixing.mix(docs.repartition(7), weights).collect()))
    taken, target = Counter(), {}
    for r in mixed:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - t) <= 40 for s, t in target.items())
    assert mixing.repeat_documents(docs, weights).count() == sum(r.copies for r in mixed)
    assert mixing.mix(docs.limit(0), weights).count() == 0


def test_archives_ignore_records_inside_payloads(spark, tmp_path):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    texts = ["x" * 200, "x" * 200, None, inner * 5, "é WARC/1.1\r\n" * 30, "\r\n\r\n", "short"]
    pages = spark.createDataFrame([(i, "http://host.example/ a", t) for i, t in enumerate(texts)], "page_id BIGINT, url STRING, html STRING")
    warc.write_warc(warc.with_first_pages(pages), str(tmp_path / "warc"))
    found = {warc_id(r.header): r for r in warc.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(found) == len(texts) and "revisit" in found[1].header
    assert [found[i].payload for i in range(len(texts))] == [(t or "") if i != 1 else "" for i, t in enumerate(texts)]


def test_archives_of_other_versions(spark, tmp_path):
    # The records are made up for the test.
    record = "WARC/{}\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    payloads = ["abc", "WARC/1.0\r\nWARC/", "d"]
    text = "".join(record.format(v, len(p), p) for v, p in zip(("1.0", "1.1", "0.18"), payloads, strict=True))
    (tmp_path / "old.warc").write_bytes(text.encode())
    found = sorted(warc.read_warc(spark, str(tmp_path)).collect(), key=lambda r: r.record)
    assert [r.payload for r in found] == payloads and all(r.header.startswith("WARC-Type: ") for r in found)


def test_impossible_lengths_end_no_record_and_no_walk(spark, tmp_path):
    # The headers are made up for the test.
    lengths = ("abc", "-30", "99999999999999999999999", "9000000000000000000", "")
    false = [f"x WARC/1.1\r\nContent-Length: {n}\r\n\r\n" + "y" * 120 for n in lengths]
    pages = spark.createDataFrame([(i, None, t, 1) for i, t in enumerate(false)], "page_id BIGINT, url STRING, html STRING, size INT")
    warc.write_warc(warc.with_first_pages(pages), str(tmp_path / "own"))
    found = {warc_id(r.header): r.payload for r in warc.read_warc(spark, str(tmp_path / "own")).collect()}
    assert found == dict(enumerate(false))
    for i, n in enumerate(lengths):
        (tmp_path / f"other{i}.warc").write_bytes(f"WARC/1.0\r\nContent-Length: {n}\r\n\r\n\r\n\r\n".encode())
        assert len(warc.read_warc(spark, str(tmp_path / f"other{i}.warc")).collect()) == 1
    none = warc.with_first_pages(pages.limit(0))
    warc.write_warc(none, str(tmp_path / "none"))
    assert warc.read_warc(spark, str(tmp_path / "none")).count() == 0


def test_a_mix_of_documents_with_any_column_names(spark):
    rows = [(i, "ab"[i % 2], "w " * (i % 9), *"vwxyz") for i in range(40)]
    docs = spark.createDataFrame(
        rows, "doc_id INT, source STRING, text STRING, document STRING, last STRING, cut STRING, whole STRING, tie STRING")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source STRING, weight DOUBLE")
    taken = {r.doc_id: r for r in mixing.mix(docs, weights).collect()}
    repeated = mixing.repeat_documents(docs, weights)
    assert repeated.columns == docs.columns
    assert sorted(map(tuple, repeated.collect())) == sorted(r for r in rows for _ in range(taken[r[0]].copies))


def warc_id(header):
    return int(header.split("Record-ID: <urn:page:")[1].split(">")[0])


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 400)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 16)).astype("f4")
    x[100:160] = x[100]  # copies tie, and the smaller id goes first
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = nearest.nearest(vectors.where("vec_id % 20 = 0"), nearest.build_index(vectors, copies=11), k=10).collect()
    by = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by.setdefault(r.query_id, []).append(r.vec_id)
    x, hits = x.astype("f8"), []
    for i in range(0, 1500, 20):
        order = [j for j in np.lexsort([np.arange(1500), -(x @ x[i])]) if j != i][:10]
        hits.append(len(set(order) & set(by[i])) / 10)
    assert set(by) == set(range(0, 1500, 20)) and np.mean(hits) >= 0.9 and by[100] == list(range(101, 111))


def test_ties_of_different_vectors_go_to_the_smallest_ids(spark):
    order = np.random.default_rng(5).permutation(50)
    rows = [(0, [1.0, 0.0])] + [(i + 1, [1.0, float(x + 1)]) for i, x in enumerate(order)]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = nearest.nearest(vectors.where("vec_id = 0"), nearest.build_index(vectors, copies=4), k=3).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 1), (2, 2), (3, 3)]


def test_an_empty_graph_finds_nothing():
    assert neighbour_graph.search(neighbour_graph.build(np.empty((0, 4))), np.ones((2, 4))).shape[1] == 0
