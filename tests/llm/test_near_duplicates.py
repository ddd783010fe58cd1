"""Near-duplicate groups against all pairs of sets (invented texts)."""

import random
from fractions import Fraction

import pytest

from riverbed.llm import near_duplicates
from riverbed.llm.components import components


def plain(rows, words_each, threshold):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + words_each]) for j in range(max(1, len(words) - words_each + 1))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and shared >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize(("words_each", "threshold", "cell"), [(3, "0.9", 4000), (5, "0.8", 4000), (3, "0.8", 4)])
def test_groups_equal_all_pairs(frame, monkeypatch, words_each, threshold, cell):
    monkeypatch.setattr(near_duplicates, "CELL", cell)
    draw = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for size in (4, 12, 40, 90, 250):
        base = draw.choices(words, k=size)
        for edits in range(12):
            copy = list(base)
            for _ in range(edits // 2):
                copy[draw.randrange(size)] = draw.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " ", "w1", "W1", "w1 w2", "w2 w1", rows[0], rows[0].upper()]
    draw.shuffle(rows)
    rows = list(enumerate(rows))
    got = near_duplicates.near_duplicate_groups(frame(rows), words_each, threshold).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain(rows, words_each, Fraction(threshold))


def test_one_document_of_each_group_stays(frame):
    text = " ".join(f"t{i}" for i in range(30))
    docs = frame([(5, text), (3, text), (4, None), (6, "other words"), (None, text)])
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 4, 6]
    assert near_duplicates.near_duplicate_groups(frame([])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r["node"]: r["root"] for r in components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}
