"""The phrases of each language whose parts keep company most, found best first.

A phrase of two to four words scores by its weakest cut: twice its count over
the counts of both parts. No phrase is more frequent than its first words, so
the counts of a prefix bound the score of everything that grows from it. Each
round of the search grows the prefixes with the best bounds by one pass over the
corpus, until no prefix can reach the language's last kept score.

Words and phrases are named by 64-bit hashes that include the language. What a
pass has to look for travels as sieves: bit tables of a fixed size, whatever the
corpus. A crowded sieve lets more phrases through to be counted; it loses none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.batches import map_arrow, settled, text_chunks
from riverbed.llm.hashing import STEP, U64, byte_set, mix, split_words

#: Full stops, commas, colons, semicolons, exclamation and question marks, and line ends part pieces.
PIECE_ENDS = byte_set(*[(ord(c), ord(c)) for c in ".,;:!?"], (0x0A, 0x0D))
BETWEEN_WORDS = PIECE_ENDS | byte_set((0x20, 0x20), (0x09, 0x09))
NO_LANGUAGE = "und"
LONGEST = 4
#: Bytes of text that are split into words in one step, unless a single text is longer.
TEXT_AT_ONCE = 1 << 19
#: Words whose phrases are counted together in a task, at least.
WORDS_AT_ONCE = 1 << 17
#: Each sieve has 64 bits for each of these slots: 8 MB.
SLOTS = 1 << 20
#: Prefixes of a language that the first round grows, as a multiple of the phrases wanted; later rounds take four times more each.
FIRST_ROUND = 4

COUNTED = "size int, key long, head long, tail long, a long"


class _Block(NamedTuple):
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    pieces: np.ndarray
    docs: np.ndarray
    langs: list[str]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """Words of some megabytes of text: their places, keys, and the piece that each lies in."""
    seeds: dict[str, int] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for lang in set(langs) - set(seeds):
            seeds[lang] = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
        for first, end, data, offsets in text_chunks(batch.column("text"), TEXT_AT_ONCE):
            words = split_words(data, offsets, BETWEEN_WORDS, fold_case=True)
            docs = np.repeat(np.arange(end - first), np.diff(words.offsets))
            seed = np.array([seeds[x] for x in langs[first:end]], U64)
            # A piece ends with its text, too.
            pieces = np.cumsum(PIECE_ENDS[data])[words.starts] + docs
            yield _Block(data, words.starts, words.ends, mix(words.hashes + seed[docs]), pieces, docs, langs[first:end])


def _word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys of many words in a row, and the piece that each lies in."""
    keys, pieces, words, last = [], [], 0, 0
    for block in _blocks(batches):
        if len(block.keys):
            keys.append(block.keys)
            pieces.append(block.pieces + (last + 1))
            words, last = words + len(block.keys), int(pieces[-1][-1])
        if words >= WORDS_AT_ONCE:
            yield np.concatenate(keys), np.concatenate(pieces)
            keys, pieces, words = [], [], 0
    if words:
        yield np.concatenate(keys), np.concatenate(pieces)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        keys, first, counts = np.unique(block.keys, return_index=True, return_counts=True)
        text = block.data.tobytes()
        words = [text[s:e].lower().decode() for s, e in zip(block.starts[first].tolist(), block.ends[first].tolist(), strict=True)]
        langs = [block.langs[d] for d in block.docs[first].tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(counts)], ["key", "lang", "phrase", "a"])


def _sieve(keys: DataFrame) -> np.ndarray:
    """A bit table of ``key``; the driver gets one row for each slot at most."""
    bits = keys.groupBy(F.shiftrightunsigned("key", 6).bitwiseAND(SLOTS - 1).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 AS INT)))").alias("bits"))
    found = bits.toArrow()
    table = np.zeros(SLOTS, U64)
    table[found["slot"].to_numpy()] = found["bits"].to_numpy().view(U64)
    return table


def _passes(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (sieve[(keys >> U64(6)) & U64(len(sieve) - 1)] >> (keys & U64(63)) & U64(1)).astype(bool)


def _count_pairs(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Counts of all pairs of neighbours that are both among ``words``."""
    shared = texts.sparkSession.sparkContext.broadcast(_sieve(words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, pieces in _word_runs(batches):
            known = _passes(shared.value, words)
            yield from _tally(words, [words], 2, (pieces[1:] == pieces[:-1]) & known[1:] & known[:-1])

    return _summed(texts, count)


def _count_longer(texts: DataFrame, pairs: Broadcast, growing: DataFrame, judged: DataFrame, asked: DataFrame) -> DataFrame:
    """Counts of phrases one word longer than those of ``growing`` and ``judged``, and of those of ``asked``.

    A growing phrase is followed by any word; a judged one has any word before it.
    ``pairs`` is the sieve of all frequent pairs.
    """
    shared = texts.sparkSession.sparkContext.broadcast([_sieve(x) for x in (growing, judged, asked)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, (grow, judge, ask) = pairs.value, shared.value
        for words, pieces in _word_runs(batches):
            grams = [words]
            linked = (pieces[1:] == pieces[:-1]) & _passes(frequent, _longer(grams))
            inside = linked
            for size in range(3, LONGEST + 1):
                inside = inside[:-1] & linked[size - 2 :]
                shorter = grams[-1]
                key = _longer(grams)
                wanted = np.flatnonzero(inside)
                wanted = wanted[_passes(grow, shorter[wanted]) | _passes(judge, shorter[wanted + 1]) | _passes(ask, key[wanted])]
                yield from _tally(words, grams[:-1], size, wanted)

    return _summed(texts, count)


def _longer(grams: list[np.ndarray]) -> np.ndarray:
    """Adds and returns the keys of phrases one word longer than the last of ``grams``."""
    words, last = grams[0], grams[-1]
    grams.append(mix(last[:-1] * STEP + words[len(grams) :]) if len(last) else last)
    return grams[-1]


def _tally(words: np.ndarray, grams: list[np.ndarray], size: int, where: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each phrase of ``size`` words starts at the positions ``where`` (indices or a mask)."""
    at = np.flatnonzero(where) if where.dtype == bool else where
    if not len(at):
        return
    shorter = grams[-1]
    keys, first, counts = np.unique(mix(shorter[at] * STEP + words[at + size - 1]), return_index=True, return_counts=True)
    at = at[first]
    columns = [np.full(len(at), size, np.int32), keys.view(np.int64), shorter[at].view(np.int64), shorter[at + 1].view(np.int64), counts]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["size", "key", "head", "tail", "a"])


def _summed(texts: DataFrame, count) -> DataFrame:
    return map_arrow(texts, count, COUNTED).groupBy("size", "key", "head", "tail").agg(F.sum("a").alias("a"))


def _described(counted: DataFrame, size: int, shorter: DataFrame) -> DataFrame:
    """Phrases of ``size`` words with the counts of both parts of every cut, from those one word shorter.

    ``before`` and ``after`` bound the count of any phrase with one more word
    on that side. Without a known tail the right parts count as the phrase
    itself, which flatters the score.
    """
    heads = shorter.select(F.col("key").alias("head"), "lang", F.col("phrase").alias("_start"), "before", "lefts", F.col("a").alias("_head"))
    tails = shorter.select(F.col("key").alias("tail"), F.substring_index("phrase", " ", -1).alias("_last"), "after", "rights", F.col("a").alias("_tail"))
    both = counted.where(F.col("size") == size).join(heads, "head").join(tails, "tail", "left")
    return both.select(
        "size", "key", "head", "tail", "a", "found", "lang", F.concat("_start", F.lit(" "), "_last").alias("phrase"), "before", "after",
        F.concat("lefts", F.array("_head")).alias("lefts"),
        F.coalesce(F.concat(F.array("_tail"), "rights"), F.array_repeat("a", size - 1)).alias("rights"),
        F.col("_tail").isNotNull().alias("exact"),
    )


# The products may pass 64 bits, so they are taken as decimals; DIV gives whole numbers.
WEAKEST_CUT = "array_min(transform(arrays_zip(lefts, rights), (x, i) -> struct(2000000BD * a DIV (x.lefts + x.rights) AS score, i, x.lefts AS l, x.rights AS r)))"
BOUND = "array_min(transform(array_append(lefts, a), l -> 2000000BD * least(a, after) DIV (l + least(a, after))))"


def _judged_phrases(pairs: DataFrame, counted: DataFrame | None, cuts: DataFrame | None, turn: int, swallowed: int) -> DataFrame:
    """The described ``pairs`` and all longer phrases counted so far with their scores, and what is known of them.

    ``grown``: the phrases that start with it are counted. ``settled``: those that
    end with it are, too. ``stays``: no longer phrase swallows it, for certain.
    """
    known = shorter = pairs
    for size in range(3, LONGEST + 1) if counted is not None else ():
        shorter = _described(counted, size, shorter)
        if size < LONGEST:
            # Each size reads the last one twice; unsettled, the plan would double with every size.
            shorter = settled(shorter)
        known = known.unionByName(shorter)
    known = known.withColumn("weakest", F.expr(WEAKEST_CUT)).withColumn("score", F.col("weakest.score"))
    # A phrase is grown for what may follow from it, and to see whether a longer one swallows it.
    known = known.withColumn("bound", F.when(F.col("size") < LONGEST, F.greatest(F.expr(BOUND), "score")).otherwise(-1))
    if counted is not None:
        widest = counted.select(F.explode(F.array("head", "tail")).alias("key"), "a").groupBy("key").agg(F.max("a").alias("longer"))
        older = F.col("found") < turn
        known = known.join(widest, "key", "left").fillna(0, ["longer"]).join(cuts, "lang", "left").withColumns(
            {"grown": older & (F.col("bound") >= F.col("cut")), "settled": older & (F.col("score") >= F.col("cut"))}
        )
    else:
        known = known.withColumns({"grown": F.lit(False), "settled": F.lit(False), "longer": F.lit(0).cast("long"), "cut": F.lit(None).cast("long")})
    longer = F.when(F.col("settled"), F.col("longer")).otherwise(F.greatest("before", "after"))
    return known.withColumn("stays", F.col("exact") & ((F.col("size") == LONGEST) | (100 * longer < swallowed * F.col("a"))))


def _nth_best(rows: DataFrame, value: str, n: int, name: str) -> DataFrame:
    """Per language, the largest value that at least ``n`` rows reach; languages with fewer rows are left out.

    Scores are whole numbers up to a million, so a language has no more steps than that.
    """
    steps = rows.groupBy("lang", value).agg(F.count(F.lit(1)).alias("rows"))
    reached = F.sum("rows").over(Window.partitionBy("lang").orderBy(F.desc(value)))
    return steps.withColumn("reached", reached).where(F.col("reached") >= n).groupBy("lang").agg(F.max(value).alias(name))


def top_phrases(docs: DataFrame, best: int = 2000, least: int = 30, swallowed: int = 80) -> DataFrame:
    """The ``best`` phrases of two to four words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut, ``n``
    the language's words. Phrases rarer than ``least`` do not count, nor do those
    of which a longer phrase holds ``swallowed`` percent. Equal scores go to the
    more frequent phrase, then by text. A null text is empty, a null language is
    ``und``; repeated rows count as often as they occur, and no ``doc_id`` is needed.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    every = settled(map_arrow(texts, _count_words, "key long, lang string, phrase string, a long").groupBy("key", "lang", "phrase").agg(F.sum("a").alias("a")))
    words = every.where(F.col("a") >= least)
    pairs = settled(_count_pairs(texts, words).where(F.col("a") >= least).withColumn("found", F.lit(0)))

    empty = F.array().cast("array<long>")
    for side, name in (("head", "after"), ("tail", "before")):
        widest = pairs.groupBy(F.col(side).alias("key")).agg(F.max("a").alias(name))
        words = words.join(widest, "key", "left").fillna(0, [name])
    words = settled(words.withColumns({"lefts": empty, "rights": empty}))

    frequent = texts.sparkSession.sparkContext.broadcast(_sieve(pairs))
    pairs = settled(_described(pairs, 2, words))
    counted, cuts, turn, width = None, None, 0, FIRST_ROUND * best
    while True:
        known = settled(_judged_phrases(pairs, counted, cuts, turn, swallowed))
        last = _nth_best(known.where("stays"), "score", best, "last")
        limits = settled(known.groupBy("lang").agg(F.max("cut").alias("cut")).join(last, "lang", "left").fillna(0, ["last"]))
        contending = known.drop("cut").join(limits, "lang")
        undecided = "(bound >= last AND NOT grown) OR (size < {0} AND score >= last AND NOT settled AND NOT stays) OR (NOT exact AND score >= last)"
        waiting = settled(contending.where(undecided.format(LONGEST)))
        if waiting.isEmpty():
            break
        # The next best bounds of each language, but never below what its last kept phrase asks for.
        next_best = _nth_best(waiting.where(f"size < {LONGEST}"), "bound", width, "next")
        cut = F.greatest("last", F.least(F.coalesce("next", F.lit(0)), F.coalesce("cut", F.lit(1_000_000))))
        cuts = settled(limits.join(next_best, "lang", "left").select("lang", cut.alias("cut")))
        open_now = known.drop("cut").join(cuts, "lang").where(f"size < {LONGEST} AND bound >= cut")
        asked = waiting.where("NOT exact").select(F.col("tail").alias("key"))
        turn += 1
        longer = _count_longer(texts, frequent, open_now.where("NOT grown"), open_now.where("score >= cut AND NOT settled"), asked)
        found = settled(longer.where(F.col("a") >= least).withColumn("found", F.lit(turn)))
        if counted is not None:
            found = settled(counted.unionByName(found).groupBy("size", "key", "head", "tail", "a").agg(F.min("found").alias("found")))
        counted = found
        width *= 4
    return _ranked(contending.where("stays AND score >= last"), best).join(every.groupBy("lang").agg(F.sum("a").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _ranked(kept: DataFrame, best: int) -> DataFrame:
    """The first ``best`` of each language; many equal scores are thinned in parts before they meet."""
    rows = kept.select("lang", "phrase", "a", F.col("weakest.l").alias("l"), F.col("weakest.r").alias("r"), "score", F.pmod("key", F.lit(64)).alias("part"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for groups in (["lang", "part"], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return rows.drop("part")
