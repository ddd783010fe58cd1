"""The best-first search finds the phrases that a plain count of everything finds."""

import random
import re
from collections import Counter, defaultdict

import pytest

from riverbed.llm import collocations
from riverbed.llm.collocations import top_phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, a long"


def plain_phrases(rows, best, least, swallowed):
    """Every phrase counted, scored and compared with all longer ones, in plain Python."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        frequent = {p for p, a in f.items() if a >= least and len(p) > 1}
        longest_holding = Counter()
        for q in frequent:
            for size in range(2, len(q)):
                for i in range(len(q) - size + 1):
                    longest_holding[q[i : i + size]] = max(longest_holding[q[i : i + size]], f[q])
        for p in frequent:
            if 100 * longest_holding[p] >= swallowed * f[p]:
                continue
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _made_up_rows(seed, docs=150):
    """Sentences with favourite phrases, repeated rows, odd characters and missing values."""
    rng = random.Random(seed)
    words = [*"abcdefgh", "Übung", "naïve", "x\x0by", " "]
    favourites = [["new", "york"], ["as", "a", "matter", "of", "fact"], ["ha", "ha", "ha"], ["San", "jose", "a"]]
    rows = [(None, None), ("en", ""), (None, "a b, a b! A\tB"), ("en", "...  ")]
    for _ in range(docs):
        text = []
        for _ in range(rng.randrange(40)):
            text += rng.choice(favourites) if rng.random() < 0.3 else [rng.choice(words)]
            text.append(rng.choice(["", "", "", ",", "\n"]))
        rows.append((rng.choice(["en", "en", "de", None]), " ".join(text)))
    return rows + rows[:20]


def _frame(spark, rows):
    return spark.createDataFrame([(None, lang, text, "x", 1) for lang, text in rows], SCHEMA)


@pytest.mark.parametrize("best,least,swallowed,first_round", [(20, 3, 80, 1), (12, 2, 50, 4), (2000, 5, 80, 4)])
def test_equals_a_plain_count(spark, monkeypatch, best, least, swallowed, first_round):
    monkeypatch.setattr(collocations, "FIRST_ROUND", first_round)
    rows = _made_up_rows(best)
    got = top_phrases(_frame(spark, rows), best, least, swallowed).collect()
    assert sorted(tuple(r) for r in got) == plain_phrases(rows, best, least, swallowed)


def test_a_crowded_sieve_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLOTS", 1)
    rows = _made_up_rows(3, docs=60)
    got = top_phrases(_frame(spark, rows), 10, 3, 80).collect()
    assert sorted(tuple(r) for r in got) == plain_phrases(rows, 10, 3, 80)


def test_empty_tables_and_rare_phrases_give_no_rows(spark):
    assert top_phrases(_frame(spark, [])).count() == 0
    assert top_phrases(_frame(spark, [("en", "a b c")])).count() == 0


def test_no_plan_grows_with_the_length_of_phrases(spark, monkeypatch):
    """The driver plans every step of every round, so each must stay small."""
    joins, settled = [], collocations.settled

    def counting(df):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return settled(df)

    monkeypatch.setattr(collocations, "settled", counting)
    rows = _made_up_rows(5, docs=60)
    got = top_phrases(_frame(spark, rows), 10, 3, 80)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") <= 6
    assert max(joins) <= 6
    assert sorted(tuple(r) for r in got.collect()) == plain_phrases(rows, 10, 3, 80)
