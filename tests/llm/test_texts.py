"""Row-wise operators: benchmark passages, languages, pages, tokens, quality, packing, search (invented texts)."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riverbed.llm import decontamination, language, packing, quality, queries, search, token_counts
from riverbed.llm.html_text import extract_main_text

ODD = [None, "", " ", "a  b ", "it's 12½ <|endoftext|> x", "日本語 テスト", "é\n\né 🙂", " the the", "word " * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_equal_the_library(frame, tokenizer):
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(frame(enumerate(ODD))).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD)}


def test_packing_is_a_round_trip(frame, tokenizer):
    rows = list(enumerate(ODD * 3))
    pieces = packing.pack_documents(frame(rows), window=256).collect()
    for i, text in rows:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + len(p["ids"]) // 4
    assert all(n <= 256 and n & (n - 1) == 0 for n in ends.values())
    assert packing.pack_documents(frame([])).count() == 0


def test_windows_are_filled_with_like_documents():
    draw = np.random.default_rng(2)
    documents = [draw.integers(100 * (i % 2), 100 * (i % 2) + 100, 64).astype(np.uint32) for i in range(40)]
    pieces = packing.pack_shard(documents, 256)
    alike = sum(len({p.document % 2 for p in pieces if p.sequence == s}) == 1 for s in range(10))
    assert alike >= 8


def test_neighbours_are_ranked_by_every_shared_term():
    seed, rare, common = np.arange(100), np.arange(32), np.arange(40, 100)
    others = [np.arange(1000 + 60 * i, 1060 + 60 * i) for i in range(40)]
    documents = [seed, np.append(rare[:8], np.arange(200, 252)), common, *(np.append(common[:30], o[:30]) for o in others[:3]), *others[3:]]
    index = packing.LexicalIndex([d.astype(np.uint32) for d in documents])
    found = index.neighbours(0, np.arange(len(documents)) > 0).tolist()
    assert found[0] == 2
    assert sorted(found) == [1, 2, 3, 4, 5]


def test_a_window_ranks_only_the_neighbours_it_needs(monkeypatch):
    draw = np.random.default_rng(5)
    documents = [draw.integers(0, 60, size).astype(np.uint32) for size in draw.integers(1, 90, 300)]
    index, unused = packing.LexicalIndex(documents), np.arange(300) % 7 > 0
    every = index.neighbours(0, unused).tolist()
    nearest = index.neighbours(0, unused, 5).tolist()
    assert 5 <= len(nearest) < 50 and nearest == every[: len(nearest)]
    packed = packing.pack_shard(documents, 256)
    for count in (1, 300):
        monkeypatch.setattr(packing, "NEAREST", count)
        assert packing.pack_shard(documents, 256) == packed


def test_like_documents_meet_from_anywhere_in_the_corpus(frame, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 40)
    draw, topics = np.random.default_rng(3), 50
    vocabulary = [[f"{a}{b}" for b in draw.choice(900, 12, replace=False) + 100] for a in draw.choice(9000, topics, replace=False) + 1000]
    rows = [(i, " ".join(draw.choice(vocabulary[i % topics], 20))) for i in range(800)]
    sequences = {}
    for p in packing.pack_documents(frame(rows), window=512).collect():
        sequences.setdefault(p["sequence_id"], []).append(p["doc_id"] % topics)
    alike = sum(Counter(s).most_common(1)[0][1] for s in sequences.values())
    assert alike >= 0.6 * sum(map(len, sequences.values()))


def test_benchmark_passages(spark, frame, monkeypatch):
    item = " ".join(f"q{i}" for i in range(14))
    tests = spark.createDataFrame([(7, item), (8, "tiny Phrase"), (9, None), (10, ""), (11, item)], "item_id long, text string")
    rows = [(1, f"x {item.upper()}, y"), (2, " ".join(item.split()[:9])), (3, "a TINY-phrase. tiny phrase"), (4, None), (5, ""), (6, "tiny"), (6, "phrase"), (None, "x tiny phrase"), (None, "no hit here")]

    def found():
        got = decontamination.find_passages(frame(rows), tests).collect()
        return sorted((r["doc_id"] or 0, r["n_words"], [tuple(h) for h in r["hits"]], r["item_ids"]) for r in got)

    want = [(0, 3, [], []), (0, 3, [(1, 3)], ["8"]), (1, 16, [(1, 15)], ["11", "7"]), (2, 9, [], []), (3, 5, [(1, 5)], ["8"]), (4, 0, [], []), (5, 0, [], []), (6, 1, [], []), (6, 1, [], [])]
    assert found() == want
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 20)
    assert found() == want
    near = decontamination.find_passages(frame([(1, "tiny little phrase")]), tests, slop=1).first()
    assert [tuple(h) for h in near["hits"]] == [(0, 3)]
    assert [r["doc_id"] for r in decontamination.without_passages(frame(rows), tests).orderBy("doc_id").collect()] == [None, 2, 4, 5, 6, 6]
    shared_id = frame([(5, "clean text"), (5, "a tiny phrase"), (5, "a tiny phrase")])
    assert [r["text"] for r in decontamination.without_passages(shared_id, tests).collect()] == ["clean text"]


def test_language_of_held_out_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, small_root).join(docs, "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)


def test_texts_without_letters_have_no_language(frame):
    learnt = language.learn_dictionaries(frame([(1, "der die das und nicht")], "de").unionAll(frame([(2, "the and of that is")], "en")))
    got = language.identify(frame([(1, None), (2, ""), (3, "12 !"), (4, "the and of")]), learnt).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["und", "und", "und", "en"]
    assert language.learn_dictionaries(frame([(1, None)])) == {}


def test_copies_of_a_text_count_once_in_a_dictionary(frame):
    others = [f"{chr(97 + i) * 5} {chr(98 + i) * 7}" for i in range(20)]
    rows = frame(enumerate(["much copied words"] * 2000 + others), "en").unionAll(frame(enumerate(["einzig"] * 30000), "de"))
    learnt = language.learn_dictionaries(rows)
    assert learnt == {"en": " ".join(sorted([*others, "much copied words"])).encode(), "de": b"einzig"}


def test_quality_of_held_out_documents(spark, small_root):
    labels = spark.read.parquet(f"{small_root}/labels.parquet")
    rows = queries.document_quality(spark, small_root).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["quality"] == r["predicted"] for r in rows) >= 0.9 * len(rows)


def test_quality_gradients(frame):
    draw = np.random.default_rng(1)
    rows, bags, labels = draw.normal(size=(9, quality.FEATURES)), np.array([0, 2, 3, 9]), np.array([1.0, 0, 1])
    model, share = quality.AttentionModel(), np.full(3, 1 / 3)
    model.parts = {k: v.astype(float) for k, v in model.parts.items()}

    def loss():
        score = model.forward(rows, bags)["score"]
        return -(share * np.log(np.where(labels > 0, score, 1 - score))).sum()

    for name, gradient in model.gradients(rows, bags, labels, share).items():
        spot = tuple(0 for _ in gradient.shape)
        model.parts[name][spot] += 1e-5
        above = loss()
        model.parts[name][spot] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(gradient[spot], abs=1e-6)
        model.parts[name][spot] += 1e-5
    docs = frame([(1, None), (2, ""), (2, "one two")])
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(docs, quality.AttentionModel()).collect())
    assert quality.keep_good(docs, quality.AttentionModel(), 0.0).collect() == docs.collect()


def test_main_text_of_pages(spark):
    page = '<html><body><div class="menu">M <a href=x>n</a></div><div class="content-{0}"><h1>Head {0}</h1><p>One &lt;b&gt; <a href=x>two</a>,<i>th</i>ree\n<p>four</div><div class="comments"><p>no</div><script>var t="</p>";</script><footer>f</footer></body></html>'
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(3)] + [(3, None, None), (4, "x", ""), (5, "https://b.example", "plain &amp; bare")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in got] == [*(f"Head {i} One <b> two,three four" for i in range(3)), "", "", "plain & bare"]


def test_search_equals_scoring_every_document(frame, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(search, "PASS_BYTES", 400)
    draw = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{int(w)}" for w in draw.zipf(1.4, draw.integers(1, 40)) if w < 500)) for i in range(120)] + [(120, None), (121, "")]
    docs = frame(rows)
    got = search.top_documents(docs, docs.where("doc_id % 20 = 0").withColumnRenamed("doc_id", "query_id"), k=5).collect()
    counts = {i: Counter(t.split()) for i, t in rows if t is not None}
    sizes, frequency = {i: sum(c.values()) for i, c in counts.items()}, Counter(w for c in counts.values() for w in c)
    mean = sum(sizes.values()) / len(sizes)
    for query in range(0, 120, 20):
        scores = {}
        for i, c in counts.items():
            parts = [math.log1p((len(counts) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sizes[i] / mean)) for w in counts[query] if w in c]
            scores[i] = sum(parts)
        want = sorted((s for s in scores.values() if s > 0), reverse=True)[:5]
        assert [r["score"] for r in sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])] == pytest.approx(want)


def test_search_splits_texts_once_for_all_passes(frame, monkeypatch):
    monkeypatch.setattr(search, "PASS_BYTES", 150)
    docs = frame((i, f"w{i % 7} w{i % 3} end") for i in range(40))
    found = search.top_documents(docs, docs.withColumnRenamed("doc_id", "query_id"), k=2)
    assert "text" not in found._jdf.queryExecution().toString()
    assert found.count() == 80


def test_search_among_copies_nulls_and_nothing(frame):
    docs = frame([(i, "same words here") for i in range(90, 0, -1)] + [(None, "same words here"), (7, "same words here"), (200, "other")])
    asked = frame([(5, "words same"), (6, ""), (None, "same"), (8, "unknown")]).withColumnRenamed("doc_id", "query_id")
    got = search.top_documents(docs, asked, k=10).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["doc_id"]) for r in got] == [(5, i + 1, d) for i, d in enumerate([None, 1, 2, 3, 4, 5, 6, 7, 7, 8])]
    assert search.top_documents(frame([]), asked).count() == search.top_documents(docs, asked.limit(0)).count() == 0


def test_search_scores_do_not_depend_on_how_queries_are_grouped(monkeypatch):
    """Invented term numbers: a shard's best documents equal a plain sum over shared terms."""
    monkeypatch.setattr(search, "BLOCK_QUERIES", 5)
    monkeypatch.setattr(search, "RUN_QUERIES", 2)
    rng = np.random.default_rng(3)
    docs = [np.unique(rng.integers(0, 60, 12)).astype(np.uint64) for _ in range(90)]
    asked = [np.unique(rng.integers(20, 80, 15)) for _ in range(12)]
    terms, rarity = np.arange(20, 80, dtype=np.uint64), rng.random(60) + 1
    first = np.cumsum([0, *map(len, asked)])
    queries = search.Queries.of(np.arange(12), terms, rarity, np.array([3, 30, 7]), np.concatenate(asked) - 20, first, 10.0)
    columns = [range(90), [len(d) for d in docs], [d.tobytes() for d in docs], [np.ones(len(d), np.uint32).tobytes() for d in docs]]
    shard = search.Shard(pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "words", "terms", "counts"]), queries)
    for begin, end in queries.blocks():
        best = shard.top(begin, end, search.Found.nothing(), 4)
        for i, query in enumerate(asked[begin:end]):
            scale = [search.K1 * (1 - search.B + search.B * len(d) / 10) for d in docs]
            plain = [sum(rarity[t - 20] for t in query if t in d) * (search.K1 + 1) / (1 + s) for d, s in zip(docs, scale, strict=True)]
            assert best.score[best.query == i] == pytest.approx(sorted(plain, reverse=True)[:4])
