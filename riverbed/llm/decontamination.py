"""Benchmark passages in training documents, found through positional inverted indexes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.batches import map_arrow, settled, text_chunks
from riverbed.llm.hashing import NOT_ALPHANUMERIC, Words, split_words

#: Test text that one pass over the documents searches for; more takes further passes.
BLOCK_BYTES = 32 << 20
SCHEMA = "row long, doc_id long, n_words long, hits array<struct<start:int,end:int>>, item_ids array<string>"


class Phrases(NamedTuple):
    """Distinct phrases of one length: their term numbers, and the items each comes from."""

    terms: np.ndarray
    items: list[list[str]]


class TestSet(NamedTuple):
    vocabulary: np.ndarray
    phrases: list[Phrases]


def phrase_set(items: list[tuple[object, str | None]], length: int) -> TestSet:
    """All runs of ``length`` words of each item; an item of fewer words is one phrase."""
    found: dict[int, dict[bytes, set[str]]] = {}
    for item_id, text in items:
        raw = np.frombuffer((text or "").encode(), np.uint8)
        words = split_words(raw, np.array([0, len(raw)]), NOT_ALPHANUMERIC, fold_case=True).hashes
        size = min(length, len(words))
        for first in range(len(words) - size + 1 if size else 0):
            found.setdefault(size, {}).setdefault(words[first : first + size].tobytes(), set()).add(str(item_id))
    rows = {size: np.frombuffer(b"".join(by), np.uint64).reshape(-1, size) for size, by in found.items()}
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(r.ravel() for r in rows.values())]))
    return TestSet(vocabulary, [Phrases(np.searchsorted(vocabulary, rows[size]), [sorted(i) for i in by.values()]) for size, by in found.items()])


class PositionalIndex:
    """Sorted positions of every test term in a shard of documents."""

    def __init__(self, words: Words, vocabulary: np.ndarray) -> None:
        self.offsets, self.span = words.offsets, len(words.hashes) + 1
        term = np.searchsorted(vocabulary, words.hashes)
        term[term == len(vocabulary)] = 0
        where = np.flatnonzero(vocabulary[term] == words.hashes) if len(vocabulary) else np.zeros(0, np.int64)
        self.postings = np.sort(term[where] * self.span + where)
        self.frequency = np.bincount(term[where], minlength=len(vocabulary))
        self.first = np.concatenate(([0], np.cumsum(self.frequency)))

    def search(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(phrase, first word, end word)`` of each match of the phrases in ``terms``.

        Starts from the postings of each phrase's rarest term and intersects
        them with the offset-adjusted postings of the others, rarest first.
        With ``slop`` a term may stand that many words off its place.
        """
        frequency = self.frequency[terms]
        alive = np.flatnonzero(frequency.min(axis=1) > 0)
        order = np.argsort(frequency[alive], axis=1, kind="stable")
        rarest = terms[alive, order[:, 0]]
        counts = self.frequency[rarest]
        row = np.repeat(np.arange(len(alive)), counts)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(self.first[rarest], counts)
        position = self.postings[place] % self.span
        start = position - order[row, 0]
        low = high = position
        for step in range(1, terms.shape[1]):
            offset = order[row, step]
            term = terms[alive[row], offset]
            least = np.maximum(start + offset - slop, 0)
            place = np.searchsorted(self.postings, term * self.span + least)
            met = self.postings[np.minimum(place, len(self.postings) - 1)] - term * self.span
            good = (place < len(self.postings)) & (met >= least) & (met <= start + offset + slop)
            row, start, met = row[good], start[good], met[good]
            low, high = np.minimum(low[good], met), np.maximum(high[good], met)
        inside = np.searchsorted(self.offsets, low, "right") == np.searchsorted(self.offsets, high, "right")
        return alive[row[inside]], low[inside], high[inside] + 1


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _search(docs: DataFrame, tests: TestSet, slop: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tests)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, phrases = shared.value
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text"), 1 << 20):
                words = split_words(data, offsets, NOT_ALPHANUMERIC, fold_case=True)
                index = PositionalIndex(words, vocabulary)
                hits: list[list[tuple[int, int]]] = [[] for _ in range(end - first)]
                items: list[set[str]] = [set() for _ in range(end - first)]
                for group in phrases:
                    phrase, low, high = index.search(group.terms, slop)
                    document = np.searchsorted(words.offsets, low, "right") - 1
                    base = words.offsets[document]
                    for d, p, a, b in zip(document.tolist(), phrase.tolist(), (low - base).tolist(), (high - base).tolist(), strict=True):
                        hits[d].append((a, b))
                        items[d].update(group.items[p])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").slice(first, end - first),
                        batch.column("doc_id").slice(first, end - first),
                        pa.array(np.diff(words.offsets), pa.int64()),
                        pa.array([[{"start": a, "end": b} for a, b in merged(h)] for h in hits], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                        pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                    ],
                    ["row", "doc_id", "n_words", "hits", "item_ids"],
                )

    return map_arrow(docs, search, SCHEMA)


def find_passages(docs: DataFrame, benchmark: DataFrame, phrase_words: int = 10, slop: int = 0) -> DataFrame:
    """Where documents repeat benchmark text: ``doc_id, n_words, hits, item_ids``.

    ``hits`` are merged ranges of word positions that lie in an occurrence of
    ``phrase_words`` consecutive words of a benchmark item (all its words, if
    it has fewer); ``item_ids`` are those items, sorted as strings. Words are
    runs of letters, digits and non-ASCII characters, A-Z in lower case.

    Each task builds a positional index over a shard of its documents, so
    documents are never shuffled. The benchmark is sent to the tasks in blocks
    of at most ``BLOCK_BYTES`` of text; a larger one takes several passes, for
    which the documents are numbered and written to the shared folder once.
    Null and empty texts have no words and no hits; benchmark rows without a
    text match nothing. Rows are answered one by one, repeated ids included.
    """
    tests = benchmark.select("item_id", "text").where("text is not null")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    row = F.monotonically_increasing_id() if blocks > 1 else F.lit(0).cast("long")
    texts = docs.select(row.alias("row"), F.col("doc_id").cast("long"), "text")
    texts = settled(texts) if blocks > 1 else texts
    parts = [_search(texts, phrase_set([tuple(r) for r in tests.where(block == b).toLocalIterator()], phrase_words), slop) for b in range(blocks)]
    if blocks == 1:
        return parts[0].drop("row")
    every = reduce(DataFrame.unionAll, parts).groupBy("row", "doc_id", "n_words").agg(F.flatten(F.collect_list("hits")).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    return every.drop("row").withColumn("hits", F.expr(
        "aggregate(array_sort(hits), cast(array() as array<struct<start:int,end:int>>), (done, h) -> "
        "if(size(done) > 0 and h.start <= element_at(done, -1).end, "
        "concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(h.end, element_at(done, -1).end)))), "
        "concat(done, array(h))))"
    ))


def without_passages(docs: DataFrame, benchmark: DataFrame, phrase_words: int = 10) -> DataFrame:
    """The documents that repeat no benchmark passage, with all their columns.

    Each row is judged by its own text, so rows that share an id, or have none, each get their own answer.
    """
    by_text = F.xxhash64("text")
    found = find_passages(docs.select(by_text.alias("doc_id"), "text"), benchmark, phrase_words).where(F.size("hits") > 0)
    return docs.join(found.select(F.col("doc_id").alias("_hit")).distinct(), by_text == F.col("_hit"), "left_anti")
