"""Packs tokenized documents into fixed windows, each filled with documents like its first."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.batches import map_arrow, settled, small_batches
from riverbed.llm.bpe import byte_bpe, read_definition

#: Documents that share one inverted index; a window is filled from one shard.
SHARD_DOCUMENTS = 2000
#: Weightiest terms of a document that decide where it stands among all documents.
KEY_TERMS = 8
#: Common terms that are scored at once, for all pairs of a shard's documents.
BLOCK_TERMS = 512
#: Neighbours that are ranked at first for a window; the others follow if these do not fill it.
NEAREST = 16
#: Usual BM25 constants: saturation of a term's count, and weight of a document's length.
K1, B = 1.2, 0.75


class Frequencies(NamedTuple):
    """In how many of ``size`` documents each of the sorted ``terms`` occurs."""

    terms: np.ndarray
    documents: np.ndarray
    size: int

    def of(self, terms: np.ndarray) -> np.ndarray:
        return self.documents[np.searchsorted(self.terms, terms)]

    def rarity(self, documents: np.ndarray) -> np.ndarray:
        """The weight of terms that occur in so many documents."""
        return np.log1p((self.size - documents + 0.5) / (documents + 0.5))


class LexicalKeys:
    """Keys by which like documents stand together; what depends on a term alone is looked up by its id."""

    def __init__(self, corpus: Frequencies) -> None:
        self.frequency = np.zeros(int(corpus.terms.max(initial=0)) + 1, np.int64)
        self.frequency[corpus.terms] = corpus.documents
        self.rarity = np.where(self.frequency > 1, corpus.rarity(self.frequency), 0)

    def of(self, document: np.ndarray) -> bytes:
        """The document's weightiest shared terms, rarest first, as bytes that sort like the terms.

        All documents order their terms alike, so those that share weighty terms
        tend to share the beginning of their keys.
        """
        terms, counts = np.unique(document, return_counts=True)
        shared = self.frequency[terms] > 1
        terms, counts = terms[shared], counts[shared]
        best = first_sorted(-self.rarity[terms] * counts / (counts + K1), KEY_TERMS)[:KEY_TERMS]
        return terms[best[np.argsort(self.frequency[terms[best]], kind="stable")]].astype(">u4").tobytes()


def first_sorted(values: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` smallest values are, and others equal to the last, in a stable order."""
    if len(values) <= count:
        return np.argsort(values, kind="stable")
    small = np.flatnonzero(values <= np.partition(values, count - 1)[count - 1])
    return small[np.argsort(values[small], kind="stable")]


class LexicalIndex:
    """BM25 over the token ids of a shard's documents, with the rarity of terms in the whole corpus."""

    def __init__(self, documents: list[np.ndarray], corpus: Frequencies | None = None) -> None:
        counted = [np.unique(d, return_counts=True) for d in documents]
        sizes = np.array([len(d) for d in documents])
        owner = np.repeat(np.arange(len(documents)), [len(t) for t, _ in counted])
        terms, counts = (np.concatenate([c[i] for c in counted]) for i in (0, 1))
        order = np.argsort(terms, kind="stable")
        self.documents, self.size = owner[order], len(documents)
        self.terms, self.first, frequency = np.unique(terms[order], return_index=True, return_counts=True)
        self.end = self.first + frequency
        corpus = corpus or Frequencies(self.terms, frequency, self.size)
        rarity = corpus.rarity(corpus.of(self.terms))
        saturated = counts * (K1 + 1) / (counts + K1 * (1 - B + B * (sizes / max(sizes.mean(), 1))[owner]))
        self.weights = saturated[order] * np.repeat(rarity, frequency)
        common = frequency > self.size // 20
        self.scores = self._common_scores(np.flatnonzero(common))
        place = np.searchsorted(self.terms, terms)
        rare, bounds = ~common[place], np.cumsum([len(t) for t, _ in counted])[:-1]
        self.queries = [q[r] for q, r in zip(np.split(place, bounds), np.split(rare, bounds), strict=True)]

    def _postings(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the postings of ``terms`` are, one term after the other, and how many each has."""
        sizes = self.end[terms] - self.first[terms]
        return np.arange(sizes.sum()) + np.repeat(self.first[terms] - np.cumsum(sizes) + sizes, sizes), sizes

    def _common_scores(self, terms: np.ndarray) -> np.ndarray:
        """What ``terms`` add to the score of every document (column) for every seed (row)."""
        scores = np.zeros((self.size, self.size), np.float32)
        for start in range(0, len(terms), BLOCK_TERMS):
            block = terms[start : start + BLOCK_TERMS]
            where, sizes = self._postings(block)
            at = np.repeat(np.arange(len(block)), sizes), self.documents[where]
            weights, present = np.zeros((2, len(block), self.size), np.float32)
            weights[at], present[at] = self.weights[where], 1
            scores += present.T @ weights
        return scores

    def neighbours(self, seed: int, unused: np.ndarray, count: int | None = None) -> np.ndarray:
        """Unused documents that share terms with the seed, best first by all terms they share.

        With ``count``, only so many, and others that equal the last.
        """
        where, _ = self._postings(self.queries[seed])
        scores = self.scores[seed] + np.bincount(self.documents[where], self.weights[where], self.size)
        found = np.flatnonzero(unused & (scores > 0))
        return found[first_sorted(-scores[found], count or self.size)]


class Piece(NamedTuple):
    """A stretch of a document's tokens and where it stands in its sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_shard(documents: list[np.ndarray], window: int, corpus: Frequencies | None = None) -> list[Piece]:
    """Every token of every document in exactly one piece; all sequences but the last few are full.

    A window starts with what the last one left over, or with the first unused
    document, and takes the seed's nearest unused neighbours until it is full;
    the last of them is cut there and seeds the next window. What remains at
    the end goes into sequences whose lengths are powers of two. Without
    ``corpus`` the documents are the whole corpus.
    """
    index, unused = LexicalIndex(documents, corpus), np.ones(len(documents), bool)
    pieces: list[Piece] = []
    sequence = offset = following = 0
    queue: list[int] = []
    document, start = -1, 0
    seed, ranked = -1, True
    left = sum(len(d) for d in documents)
    room = window
    while left:
        if document < 0 or start == len(documents[document]):
            while queue and not unused[queue[-1]]:
                queue.pop()
            if not queue and not ranked:
                queue, ranked = index.neighbours(seed, unused)[::-1].tolist(), True
            if queue:
                document = queue.pop()
            else:
                while not unused[following]:
                    following += 1
                document = following
            unused[document], start = False, 0
        if offset == 0:
            room = min(window, 1 << (left.bit_length() - 1))
            seed, ranked = document, False
            queue = index.neighbours(seed, unused, NEAREST)[::-1].tolist()
        length = min(room - offset, len(documents[document]) - start)
        pieces.append(Piece(document, start, length, sequence, offset))
        start, offset, left = start + length, offset + length, left - length
        if offset == room:
            sequence, offset = sequence + 1, 0
    return pieces


def _encoded(docs: DataFrame, end_id: int, tokenizer_path: str | None) -> DataFrame:
    """A row with compressed ``ids`` for each document, and rows with the ``documents`` of each ``term`` of a task."""
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    fields = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("term", pa.int64()), ("documents", pa.int64())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, packer = byte_bpe(shared.value), zstandard.ZstdCompressor(level=1)
        terms, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for batch in small_batches(batches, SHARD_DOCUMENTS):
            documents = [np.append(bpe.encode(t or ""), np.uint32(end_id)).astype("<u4") for t in batch.column("text").to_pylist()]
            # Asked for counts, numpy sorts, which is faster on these than hashing.
            found, times = np.unique(np.concatenate([np.unique(d, return_counts=True)[0] for d in documents]), return_counts=True)
            both, place = np.unique(np.concatenate((terms, found)), return_inverse=True)
            terms, counts = both, np.bincount(place, np.concatenate((counts, times)), len(both)).astype(np.int64)
            empty = pa.nulls(len(documents), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([packer.compress(d.tobytes()) for d in documents], pa.binary()), empty, empty], schema=fields)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(terms), pa.int64()), pa.nulls(len(terms), pa.binary()), pa.array(terms.astype(np.int64)), pa.array(counts)], schema=fields)

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, ids binary, term long, documents long")


def _decoded(column: pa.Array) -> list[np.ndarray]:
    packer = zstandard.ZstdDecompressor()
    return [np.frombuffer(packer.decompress(d), "<u4") for d in column.to_pylist()]


def pack_documents(docs: DataFrame, window: int = 2048, end_id: int = 1, tokenizer_path: str | None = None) -> DataFrame:
    """Pieces of all documents: ``doc_id, start, ids, doc_tokens, sequence_id, offset``.

    A document is its token ids and then ``end_id``. ``ids`` holds a piece's
    ids as little-endian unsigned 32-bit integers; its pieces, in order of
    ``start``, make up the document, and the pieces of a ``sequence_id``, in
    order of ``offset``, a sequence of at most ``window`` ids without gaps.
    ``window`` is a power of two, and so is the length of every sequence.

    The whole corpus is sorted by each document's weightiest terms, so that
    like documents meet wherever they were stored; shards of neighbours in
    that order are then indexed and packed. Ranges of the order are split
    anywhere, between copies too, so no frequent term or copied document
    burdens one task. A null or empty text is only ``end_id``; repeated rows
    are packed each.
    """
    encoded = settled(_encoded(docs, end_id, tokenizer_path).withColumn("row", F.monotonically_increasing_id()))
    texts = encoded.where("ids is not null").select("doc_id", "row", "ids")
    known = encoded.where("term is not null").groupBy("term").agg(F.sum("documents").alias("documents")).orderBy("term").toArrow()
    corpus = Frequencies(known.column("term").to_numpy().astype(np.uint32), known.column("documents").to_numpy(), texts.count())
    shared = docs.sparkSession.sparkContext.broadcast(corpus)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexical = LexicalKeys(shared.value)
        for batch in small_batches(batches):
            keys = [lexical.of(d[:-1]) for d in _decoded(batch.column("ids"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["doc_id", "row", "ids", "key"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = 0
        for batch in small_batches(batches, SHARD_DOCUMENTS):
            documents = _decoded(batch.column("ids"))
            pieces = pack_shard(documents, window, shared.value)
            document, start, _, sequence, offset = (np.array(c, np.int64) for c in zip(*pieces, strict=True))
            lengths = np.array([len(d) for d in documents], np.int64)
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(document)),
                "start": pa.array(start),
                "ids": pa.array([documents[p.document][p.start : p.start + p.length].tobytes() for p in pieces], pa.binary()),
                "doc_tokens": pa.array(lengths[document]),
                "sequence": pa.array(sequence + base),
                "offset": pa.array(offset),
            }
            yield pa.RecordBatch.from_pydict(columns)
            base += int(sequence[-1]) + 1

    placed = map_arrow(texts, place, "doc_id long, row long, ids binary, key binary")
    together = placed.repartitionByRange("key", "row").sortWithinPartitions("key", "row").select("doc_id", "ids")
    packed = map_arrow(together, pack, "doc_id long, start long, ids binary, doc_tokens long, sequence long, offset long")
    sequence_id = F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("sequence")
    return packed.select("doc_id", "start", "ids", "doc_tokens", sequence_id.alias("sequence_id"), "offset")
