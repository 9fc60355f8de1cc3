"""Token ids against the tokenizer libraries, and round trips through files."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from backtrack.llm import byte_bpe, token_files

TEXTS = ["Hello world, it's 2024!", None, "", "  two\n\nlines \t", "héllo wörld 你好 " * 50, "\x00 \x1c", "a" * 5000, "Hello world"]


def documents(spark):
    return spark.createDataFrame([(i, t, [1]) for i, t in enumerate(TEXTS)] + [(None, "x", [])], "doc_id INT, text STRING, ids ARRAY<INT>")


def test_byte_bpe_equals_the_library_and_decodes(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.load_ranks(ranks), special_tokens={})
    rows = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(documents(spark), ranks), ranks).collect()}
    for i, text in [*enumerate(TEXTS), (None, "x")]:
        assert rows[i].ids == library.encode_ordinary(text or "") and bytes(rows[i].decoded) == (text or "").encode()


def test_digests_are_made_in_the_tasks_that_have_the_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(byte_bpe, "AT_ONCE", 2)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.load_ranks(ranks), special_tokens={})
    documents(spark).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    found = byte_bpe.document_tokens(spark, str(tmp_path))
    # A second Python process in each task would hold the ids once more.
    assert "EvalPython" not in found._jdf.queryExecution().executedPlan().toString()
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    for i, text in [*enumerate(TEXTS), (None, "x")]:
        ids = library.encode_ordinary(text or "")
        assert rows[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4")).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_token_files_hold_the_ids_in_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(documents(spark), str(tmp_path / "tokens"), path, end_id=2)
    rows = token_files.token_offsets(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    library, start = Tokenizer.from_file(path), 0
    for r, (i, text) in zip(rows, [(None, "x"), *enumerate(TEXTS)], strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_words_that_differ_by_case_or_a_stop_behind_them_have_the_ids_of_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Word, WORD. word.,word ,word.. w.o,r.d", "it's.IT'S,'s. 'S,x", "É. é, Straße, e\u0301. \u212a, i\u0307. 1.5,a", None, "",
             "a\u0338.\u0338b,\u0301 ½.x² ªº ×÷ ÿ.Ÿ", "\r\x85\u3000x.\n.y"]
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encode = token_files.word_encoder(f.read())
    for found in (encode(pa.array(texts)), encode(pa.array(["x", *texts]).slice(1))):
        assert [x.tolist() for x in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_long_texts_are_encoded_alone(monkeypatch):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 10)
    assert list(token_files.slices(pa.array(["a" * 4, None, "b" * 6, "c" * 30, "", "d"]))) == [(0, 3), (3, 1), (4, 2)]


def test_word_lists_travel_in_less_room_than_plain_compression_needs():
    words = [f"{a}{b}{c}" for a in ("under", "over", "inter") for b in ("stand", "take", "look", "act") for c in range(3000)]
    lengths, text = byte_bpe._pack_words(words)
    assert byte_bpe._unpack_words(lengths, text) == words
    assert len(text) - 8 < len(pa.compress("".join(words).encode(), codec="zstd"))
