"""Byte-pair encoding equals the tokenizer library's, and decoding gives the bytes back."""

import hashlib
import random
import time

import numpy as np
import pytest
import tiktoken

from riverbed.llm import byte_pairs, queries
from riverbed.llm.bpe import PRE_TOKENS

SPECIAL = "<|endoftext|>"


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("plain", pat_str=PRE_TOKENS, mergeable_ranks=byte_pairs.read_ranks(), special_tokens={})


def _odd_texts():
    rng = random.Random(7)
    every = "".join(chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(2000))
    letters = "".join(rng.choice("abcdefghij") for _ in range(5000))
    return [None, "", " ", "a" * 5001, "-" * 300 + "=" * 77, letters, every, "It's  we'LL go\t\n x \x1c\x85", f"a {SPECIAL} b", "\x00", "naïve café 中文字 🙂🙂", "same", "same"]


def test_ids_equal_the_library_and_decode_to_the_text(spark, frame, library):
    texts = _odd_texts()
    docs = frame([(5 if i % 3 else None, t) for i, t in enumerate(texts)])  # repeated and missing ids
    rows = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs)).collect()
    got = sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in rows)
    want = sorted((5 if i % 3 else 0, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts))
    assert got == want


def test_long_inputs_are_cut_into_several_queries(frame, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "LETTERS_AT_ONCE", 10)
    monkeypatch.setattr(byte_pairs, "REMEMBERED_WORDS", 3)
    encoder = byte_pairs._WordEncoder(byte_pairs.read_ranks(), byte_pairs.merge_table(byte_pairs.read_ranks()), "")
    texts = ["unbelievable words in thisplace", "another longunknownword", ""]
    assert [np.frombuffer(i, "<u4").tolist() for t in texts for i in encoder.encode([t])] == [library.encode_ordinary(t) for t in texts]


def test_an_empty_table_gives_no_rows(frame):
    assert byte_pairs.decode_tokens(byte_pairs.encode_texts(frame([]))).count() == 0


def test_ranks_that_do_not_follow_their_merges_are_refused():
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"ab": 257}
    with pytest.raises(ValueError, match="ranks before"):
        byte_pairs.merge_table(ranks)


def test_query_digests(spark, odd_root, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_root}/documents.parquet").collect()}
    rows = queries.document_byte_pairs(spark, odd_root).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_many_new_words_merge_in_seconds(library):
    ranks = byte_pairs.read_ranks()
    encoder = byte_pairs._WordEncoder(ranks, byte_pairs.merge_table(ranks), "")
    rng = random.Random(1)
    words = [" " + "".join(rng.choices("etaoinshrdlu", k=rng.randrange(3, 12))) for _ in range(100_000)]
    started = time.process_time()
    found = encoder.encode(words)
    assert time.process_time() - started < 5
    assert found[:1000] == [np.array(library.encode_ordinary(w), "<u4").tobytes() for w in words[:1000]]
