"""Exact BM25 top-k over all documents: matrix products give bounds, and only what can win is scored exactly."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.batches import map_arrow, settled, small_batches, text_chunks
from riverbed.llm.hashing import NOT_ALPHANUMERIC, split_words

#: Usual BM25 constants: saturation of a term's count, and weight of a document's length.
K1, B = 1.2, 0.75
#: Documents of one index shard, and of one block with a common upper bound.
SHARD_DOCUMENTS, BLOCK_DOCUMENTS = 4000, 64
#: Queries of one matrix product, and of one sum over postings: products gain from many rows, sums from staying in cache.
BLOCK_QUERIES, RUN_QUERIES = 512, 4
#: Most terms that are scored by matrix product, and the share of documents that have them; others go by postings.
COMMON_TERMS, COMMON_SHARE = 1000, 0.05
#: More than single-precision sums over the common terms can be off, as a share of the score.
ROUNDING = 1e-3
#: Query text that one pass over the index answers; more takes further passes.
PASS_BYTES = 32 << 20


def _numbers(column: pa.Array | pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all rows of a binary column, and where each row's begin."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind), np.cumsum([0, *map(len, rows)]) // np.dtype(kind).itemsize


class _Counting:
    """0, 1, 2 and so on, kept because making it anew takes as long as using it."""

    def __init__(self) -> None:
        self.numbers = np.arange(1 << 16)

    def __call__(self, count: int) -> np.ndarray:
        return self.numbers[:count] if count <= len(self.numbers) else np.arange(count)


_count = _Counting()


def _ranges(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``start``, one range after the other."""
    end = np.cumsum(sizes)
    where = np.repeat(start - end + sizes, sizes)
    where += _count(len(where))
    return where


def index_terms(texts: DataFrame) -> DataFrame:
    """``id, words, terms, counts`` for ``id, text``: a text's length, its sorted word hashes, and how often each occurs."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, terms, counts = [], [], []
            for first, end, data, offsets in text_chunks(batch.column("text")):
                words = split_words(data, offsets, NOT_ALPHANUMERIC, fold_case=True)
                for row in range(end - first):
                    found, times = np.unique(words.hashes[words.offsets[row] : words.offsets[row + 1]], return_counts=True)
                    sizes.append(int(times.sum()))
                    terms.append(found.tobytes())
                    counts.append(times.astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())], ["id", "words", "terms", "counts"])

    return map_arrow(texts, split, "id long, words long, terms binary, counts binary")


def term_statistics(index: DataFrame) -> DataFrame:
    """``term, documents``: in how many of the indexed documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SHARD_DOCUMENTS):
            terms, documents = np.unique(_numbers(batch.column("terms"), np.uint64)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(documents.astype(np.int64))], ["term", "documents"])

    return map_arrow(index.select("terms"), count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))


class Queries(NamedTuple):
    """Queries of one pass: ids, the sorted terms they use with their weights, and each query's term numbers.

    ``common`` has the numbers of the terms that go by matrix product. A query's
    ``columns`` are places there; its ``numbers`` are its other terms.
    """

    ids: np.ndarray
    terms: np.ndarray
    rarity: np.ndarray
    common: np.ndarray
    columns: np.ndarray
    first_column: np.ndarray
    numbers: np.ndarray
    first_number: np.ndarray
    mean_words: float

    @classmethod
    def of(cls, ids: np.ndarray, terms: np.ndarray, rarity: np.ndarray, common: np.ndarray, numbers: np.ndarray, first: np.ndarray, mean_words: float) -> Queries:
        """From the numbers of all terms, query by query, and where each query's begin."""
        place = np.full(len(terms), -1, np.int32)
        place[common] = np.arange(len(common))
        columns = place[numbers]
        before = np.concatenate(([0], np.cumsum(columns >= 0)))[first]
        return cls(ids, terms, rarity, common, columns[columns >= 0], before, numbers[columns < 0].astype(np.int32), first - before, mean_words)

    def blocks(self) -> Iterator[tuple[int, int]]:
        """``(first query, end query)`` of runs that are scored at once."""
        for begin in range(0, len(self.ids), BLOCK_QUERIES):
            yield begin, min(begin + BLOCK_QUERIES, len(self.ids))

    def common_weights(self, begin: int, end: int) -> np.ndarray:
        """A row for each query with the weights of its common terms."""
        asked = np.zeros((end - begin, len(self.common)))
        columns = self.columns[self.first_column[begin] : self.first_column[end]]
        asked[np.repeat(np.arange(end - begin), np.diff(self.first_column[begin : end + 1])), columns] = self.rarity[self.common[columns]]
        return asked


class Found(NamedTuple):
    """The best documents so far of a block's queries, ordered by query and rank; ``known`` is false for null ids."""

    query: np.ndarray
    score: np.ndarray
    known: np.ndarray
    document: np.ndarray

    @classmethod
    def nothing(cls) -> Found:
        return cls(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, bool), np.zeros(0, np.int64))

    def best(self, other: Found, k: int) -> Found:
        """The first ``k`` of both for each query; ties go to the smaller id, null first."""
        query, score, known, document = (np.concatenate(c) for c in zip(self, other, strict=True))
        order = np.lexsort((document, known, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        return Found(*(c[order[rank < k]] for c in (query, score, known, document)))

    def least(self, queries: int, k: int) -> np.ndarray:
        """Each query's k-th best score, 0 if it has fewer."""
        out, first = np.zeros(queries), np.searchsorted(self.query, np.arange(queries + 1))
        full = np.diff(first) >= k
        out[full] = self.score[first[:-1][full] + k - 1]
        return out


class Shard:
    """Indexed documents: postings of the queries' rarer terms, and a matrix of the weights of their common ones."""

    def __init__(self, batch: pa.RecordBatch, queries: Queries) -> None:
        terms, first = _numbers(batch.column("terms"), np.uint64)
        counts, _ = _numbers(batch.column("counts"), np.uint32)
        self.queries, self.known = queries, batch.column("id").is_valid().to_numpy(zero_copy_only=False)
        self.ids = batch.column("id").fill_null(0).to_numpy()
        owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
        scale = K1 * (1 - B + B * batch.column("words").to_numpy() / queries.mean_words)
        weight = counts * (K1 + 1) / (counts + scale[owner])
        order = np.argsort(terms)
        terms = terms[order]
        self.owner, self.weight = owner[order], weight[order]
        first = np.flatnonzero(np.concatenate((terms[:1] == terms[:1], terms[1:] != terms[:-1])))
        number = np.searchsorted(queries.terms, terms[first])
        asked = np.append(queries.terms, np.uint64(0))[number] == terms[first]
        asked &= number < len(queries.terms)
        self.start, self.sizes = np.zeros((2, len(queries.terms)), np.int64)
        self.start[number[asked]], self.sizes[number[asked]] = first[asked], np.diff(first, append=len(terms))[asked]
        where, sizes = _ranges(self.start[queries.common], self.sizes[queries.common]), self.sizes[queries.common]
        self.exact = np.zeros((-(-batch.num_rows // BLOCK_DOCUMENTS) * BLOCK_DOCUMENTS, len(queries.common)))
        self.exact[self.owner[where], np.repeat(np.arange(len(sizes)), sizes)] = self.weight[where]
        self.rough = self.exact.astype(np.float32)

    def _by_postings(self, begin: int, end: int) -> np.ndarray:
        """Each document's score for each query by the terms that are not common."""
        queries, width = self.queries, len(self.exact)
        numbers = queries.numbers[queries.first_number[begin] : queries.first_number[end]]
        sizes = self.sizes[numbers]
        found = np.flatnonzero(sizes)
        row = np.repeat(np.arange(end - begin) * width, np.diff(queries.first_number[begin : end + 1]))[found]
        numbers, sizes = numbers[found], sizes[found]
        where = _ranges(self.start[numbers], sizes)
        cell, score = self.owner[where], self.weight[where]
        cell += np.repeat(row, sizes)
        score *= np.repeat(queries.rarity[numbers], sizes)
        return np.bincount(cell, score, (end - begin) * width).reshape(end - begin, width)

    def top(self, begin: int, end: int, found: Found, k: int) -> Found:
        """``found`` with this shard's documents; only those that can be among the ``k`` best are scored exactly."""
        count, asked = end - begin, self.queries.common_weights(begin, end)
        scores = asked.astype(np.float32) @ self.rough.T
        rare = np.empty(scores.shape)
        for first in range(0, count, RUN_QUERIES):
            run = slice(first, min(first + RUN_QUERIES, count))
            rare[run] = self._by_postings(begin + run.start, begin + run.stop)
            scores[run] += rare[run]
        blocks = scores.reshape(count, -1, BLOCK_DOCUMENTS)
        bound, least = blocks.max(2), found.least(count, k)
        reached = bound if bound.shape[1] >= k else scores
        if reached.shape[1] >= k:
            least = np.maximum(least, np.partition(reached, -k, axis=1)[:, -k])
        least = np.maximum(least * (1 - 2 * ROUNDING), 1e-12)
        owner, block = np.nonzero(bound >= least[:, None])
        row, inside = np.nonzero(blocks[owner, block] >= least[owner, None])
        owner, document = owner[row], block[row] * BLOCK_DOCUMENTS + inside
        best = [np.zeros(0)]
        for first in range(0, len(owner), SHARD_DOCUMENTS):
            q, d = owner[first : first + SHARD_DOCUMENTS], document[first : first + SHARD_DOCUMENTS]
            best.append(rare[q, d] + (asked[q] * self.exact[d]).sum(1))
        return found.best(Found(owner, np.concatenate(best), self.known[document], self.ids[document]), k)


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` documents most like each query text, exactly.

    ``queries`` has ``query_id`` and ``text``; all its words count once each.
    Document frequencies and the mean length are the corpus's, so scores from
    different shards compare; ties go to the smaller ``doc_id``. All texts are
    split into words once. Each task scores blocks of queries against shards
    of documents in single precision, scores those exactly that can be among
    the ``k`` best, and hands on at most ``k`` for each query. Queries go to
    the tasks in passes of bounded size. Null or empty texts find and match
    nothing; documents that share no word with a query are not returned, and
    repeated rows are found each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("text is not null")
    asked = queries.select(F.col("query_id").cast("long").alias("id"), "text").where("query_id is not null and length(text) > 0")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    index, wanted = settled(index_terms(texts)), settled(index_terms(asked))
    statistics = settled(term_statistics(index))
    everything, words = index.agg(F.count("*"), F.sum("words")).first()
    mean = max((words or 0) / max(everything, 1), 1)
    parts = [_answer(index, wanted.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == p), statistics, everything, mean, k) for p in range(passes)]
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.unionAll, parts).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _answer(index: DataFrame, asked: DataFrame, statistics: DataFrame, everything: int, mean: float, k: int) -> DataFrame:
    rows = asked.select("id", "terms").toArrow()
    used, first = _numbers(rows.column("terms"), np.uint64)
    terms, numbers = np.unique(used, return_inverse=True)
    wanted = asked.sparkSession.createDataFrame(pa.table({"term": pa.array(terms.view(np.int64))}))
    frequency = np.zeros(len(terms))
    known = statistics.join(wanted, "term").select("term", "documents").toArrow()
    frequency[np.searchsorted(terms, known.column("term").to_numpy().view(np.uint64))] = known.column("documents").to_numpy()
    rarity = np.log1p((everything - frequency + 0.5) / (frequency + 0.5))
    common = np.argsort(-frequency, kind="stable")[:COMMON_TERMS]
    common = common[frequency[common] > COMMON_SHARE * everything]
    asking = Queries.of(rows.column("id").to_numpy(), terms, rarity, common, numbers, first, mean)
    shared = index.sparkSession.sparkContext.broadcast(asking)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        blocks = list(queries.blocks())
        found = [Found.nothing()] * len(blocks)
        for batch in small_batches(batches, SHARD_DOCUMENTS):
            shard = Shard(batch, queries)
            found = [shard.top(begin, end, best, k) for (begin, end), best in zip(blocks, found, strict=True)]
        for (begin, _), best in zip(blocks, found, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array(queries.ids[begin + best.query]), pa.array(best.document, mask=~best.known), pa.array(best.score)], ["query_id", "doc_id", "score"])

    return map_arrow(index, search, "query_id long, doc_id long, score double")
