"""The whole way from documents to tokens. Texts and labels are made up for the test."""

import base64
import random
from importlib import import_module

import tiktoken

from backtrack.llm.byte_bpe import PATTERN, load_ranks


def test_poor_texts_and_copies_go_and_good_ones_become_tokens(spark, tmp_path, monkeypatch):
    pipeline = import_module("corpus_pipeline")
    # Tokens of single bytes do, as the test needs no vocabulary file.
    ranks = [base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256)]
    (tmp_path / "byte_bpe_multi_50k.tiktoken").write_bytes(b"".join(ranks))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    good = lambda: "\n".join(" ".join(rng.choices(words, k=30)).capitalize() + "." for _ in range(4))
    poor = lambda: "\n".join("$$$ 000 ### " * rng.randrange(3, 9) for _ in range(4))
    texts = [good() if i % 2 else poor() for i in range(80)]
    labels = [(i, i % 2, 0) for i in range(80)]
    texts += [texts[1].upper(), texts[3] + " more", None, "", ""]
    docs = [(i, t, rng.choice(("a", "b", None)), f"extra {i}") for i, t in enumerate(texts)] + [(1, texts[1], "a", "extra 1")]
    spark.createDataFrame(docs, "doc_id LONG, text STRING, source STRING, row_number STRING").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id LONG, quality INT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")

    stage = spark.read.parquet(f"{tmp_path}/documents.parquet")
    want = {i for i in range(80) if i % 2}
    for n, (name, function) in enumerate(pipeline.STAGES[:3]):
        kept = function(spark, stage, str(tmp_path))
        assert kept.columns == stage.columns, name
        kept.write.parquet(f"{tmp_path}/stage{n}")
        stage = spark.read.parquet(f"{tmp_path}/stage{n}")
    ids = [r.doc_id for r in stage.where("length(text) > 0").collect()]
    # Of a text and its copies one stays, whichever.
    assert sorted({80: 1, 81: 3}.get(i, i) for i in ids) == sorted(want)

    bpe = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=load_ranks(f"{tmp_path}/byte_bpe_multi_50k.tiktoken"), special_tokens={})
    by_id = {d[0]: d[1] or "" for d in docs}
    found = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} <= set(by_id) and len(found) > 20
    assert all(r.ids == bpe.encode_ordinary(by_id[r.doc_id]) for r in found)
