"""Repeated passages and byte strings against a plain count of every window (invented texts)."""

import random

import numpy as np
import pytest

from riverbed.llm import repeats
from riverbed.llm.repeated_bytes import match_by_index, remove_repeated_bytes
from riverbed.llm.repeated_words import match_by_automaton, remove_repeated_words


def plain(token_lists, window):
    seen, out = set(), []
    for tokens in token_lists:
        gone = [False] * len(tokens)
        for i in range(len(tokens) - window + 1):
            key = tuple(tokens[i : i + window])
            if key in seen:
                gone[i : i + window] = [True] * window
            seen.add(key)
        out.append(gone)
    return out


def odd_texts():
    draw = random.Random(3)
    words = [f"w{i}é" for i in range(40)]
    passage = " ".join(draw.choices(words, k=60))
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 200))) for _ in range(30)]
    texts += [f"{a} {passage} {b}" for a, b in zip(texts[:12], texts[12:24], strict=True)]
    texts += [texts[0], texts[0], "", " \n", None, "same " * 300, "a b " * 90, "one", passage, "x" * 5000]
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("crowd", [5000, 2])
def test_repeated_words_equal_the_plain_count(frame, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = odd_texts()
    lists = [(t or "").split() for _, t in rows]
    want = {i: (len(w), sum(g), " ".join(x for x, gone in zip(w, g, strict=True) if not gone)) for (i, _), w, g in zip(rows, lists, plain(lists, 20), strict=True)}
    docs = frame(rows)
    got = remove_repeated_words(docs)
    assert got.columns == [*docs.columns, "_n_words", "_n_removed", "_kept"]
    assert {r["doc_id"]: (r["_n_words"], r["_n_removed"], r["_kept"]) for r in got.collect()} == want


@pytest.mark.parametrize("crowd", [5000, 2])
def test_repeated_bytes_equal_the_plain_count(frame, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = odd_texts()
    raw = [(t or "").encode() for _, t in rows]
    want = {i: bytes(x for x, gone in zip(b, g, strict=True) if not gone) for (i, _), b, g in zip(rows, raw, plain(raw, 100), strict=True)}
    got = remove_repeated_bytes(frame(rows)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == want
    assert all(r["n_bytes"] == len(r["kept"]) + sum(s["end"] - s["start"] for s in r["removed"]) for r in got)


def test_repeated_rows_and_missing_ids(frame):
    text = " ".join(f"t{i}" for i in range(50))
    got = remove_repeated_words(frame([(1, text), (1, text), (2, text), (None, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["_n_removed"]) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 50)]
    assert remove_repeated_words(frame([])).count() == remove_repeated_bytes(frame([])).count() == 0


@pytest.mark.parametrize("match", [match_by_automaton, match_by_index])
def test_matchers_agree_with_the_plain_count(match):
    draw = np.random.default_rng(5)
    runs = [draw.integers(0, 2, draw.integers(6, 40)).astype(np.uint8) for _ in range(40)]
    seen = set()
    for run, starts in zip(runs, match(runs, 6), strict=True):
        want = []
        for i in range(len(run) - 5):
            key = run[i : i + 6].tobytes()
            want += [i] if key in seen else []
            seen.add(key)
        assert starts.tolist() == want


def test_words_of_different_anchors_do_not_share_an_automaton(frame, monkeypatch):
    from riverbed.llm import repeated_words

    draw = random.Random(5)
    passages = [" ".join(f"p{i}w{draw.randrange(10**6)}" for _ in range(25)) for i in range(60)]
    docs = frame([(2 * i + side, f"{'left' if side else 'right'}{i} {p} end{side}") for i, p in enumerate(passages) for side in (0, 1)])

    def match(runs, window):
        if len(runs) > 6:
            raise ValueError(f"{len(runs)} runs at once")
        return match_by_automaton(runs, window)

    monkeypatch.setattr(repeated_words, "match_by_automaton", match)
    assert {r.doc_id: r._n_removed for r in remove_repeated_words(docs).collect()} == {i: 25 * (i % 2) for i in range(120)}
