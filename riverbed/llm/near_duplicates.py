"""Documents whose word n-gram sets are nearly equal, joined through parity sketches.

Every n-gram flips one bit of a sketch, so two sketches differ in at most as
many bits as the sets have n-grams apart. A similarity threshold bounds that
difference for documents of a size; cut into more blocks than the bound, two
sketches must agree in some block, and an equality join on blocks finds every
pair. Sketch distances then rule out most pairs, and the sets decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.batches import map_arrow, settled, text_chunks
from riverbed.llm.components import components
from riverbed.llm.hashing import STEP, U64, WHITE_SPACE, Grams, mix, split_words

#: Bits of the sketch whose distances rule out pairs.
SKETCH_BITS = 1024
#: Members of a group that one task compares; larger groups are cut into cells.
CELL = 4000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words_each: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes; a text of fewer words is one n-gram, one without words has none."""
    words = split_words(data, offsets, WHITE_SPACE, fold_case=True)
    grams = Grams(words.hashes).at(words_each)
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        if b - a >= words_each:
            yield np.unique(grams[a : b - words_each + 1])
        elif b > a:
            yield mix(Grams(words.hashes[a:b]).at(b - a) + U64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the n-grams that fall on each of ``SKETCH_BITS`` bits."""
    return np.packbits(np.bincount((shingles >> U64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1)


def most_apart(sizes: int | np.ndarray, threshold: Fraction) -> int | np.ndarray:
    """The largest symmetric difference at which sets of together ``sizes`` elements still link."""
    return sizes * (threshold.denominator - threshold.numerator) // (threshold.denominator + threshold.numerator)


def size_bands(size: int, threshold: Fraction) -> list[tuple[int, int]]:
    """``(number, largest size)`` of the band of a size and of the next one.

    Sets that link have sizes in one band or in neighbouring ones.
    """
    low, number, found = 1, 0, []
    while len(found) < 2:
        after = low * threshold.denominator // threshold.numerator + 1
        if size < after:
            found.append((number, after - 1))
        low, number = after, number + 1
    return found


def block_keys(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Hashes of sketch blocks such that every linked pair has one in common.

    Sizes fall into bands so narrow that linked sets lie in the same or the
    next one. In a band where sets differ by at most d, a sketch has about
    three n-grams a block; two linked sketches then agree in all blocks but d,
    and the fullest of those is among the d + 1 fullest of both.
    """
    keys = []
    for band, largest in size_bands(len(shingles), threshold):
        apart = most_apart(2 * largest, threshold)
        blocks = max(apart + 1, largest // 3)
        block = (shingles % U64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        first = np.flatnonzero(np.concatenate(([True], np.diff(block[order]) > 0)))
        parity = np.bitwise_xor.reduceat(mix(shingles)[order], first)
        filled = block[order][first]
        fullest = np.lexsort((filled, -np.diff(np.append(first, len(shingles)))))[: apart + 1]
        salt = mix(np.array([band + 1], np.uint64) * STEP)
        keys.append(mix(parity[fullest] + mix(filled[fullest].astype(np.uint64) + salt)))
        if len(first) <= apart:
            keys.append(salt)
    return np.concatenate(keys)


def _describe(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id, n_shingles, node, sketch``; texts with equal sets share a node."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                sets = list(shingle_sets(data, offsets, words_each))
                nodes = [int(np.bitwise_xor.reduce(mix(s + STEP)).view(np.int64)) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()), pa.array([sketch(s).tobytes() for s in sets], pa.binary())],
                    ["doc_id", "n_shingles", "node", "sketch"],
                )

    return map_arrow(docs, describe, "doc_id long, n_shingles long, node long, sketch binary")


def _block_rows(docs: DataFrame, words_each: int, threshold: Fraction) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                sets = {int(np.bitwise_xor.reduce(mix(s + STEP)).view(np.int64)): s for s in shingle_sets(data, offsets, words_each) if len(s)}
                keys = [block_keys(s, threshold).view(np.int64) for s in sets.values()]
                nodes = np.repeat(np.array(list(sets), np.int64), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *keys])), pa.array(nodes)], ["key", "node"])

    return map_arrow(docs, rows, "key long, node long")


def _by_cells(members: DataFrame, link: Callable[[list[tuple]], Iterator[tuple[int, int]]], *content: str) -> DataFrame:
    """Edges ``a, b`` that ``link`` finds within each ``family``.

    A family of more than ``CELL`` members is cut into parts, and every two
    parts meet in a cell of their own, so no task holds a whole large family.
    """
    parts = F.ceil(F.count("*").over(Window.partitionBy("family")) * 2 / CELL)
    cut = members.withColumn("parts", F.when(parts > 2, parts).otherwise(F.lit(1))).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    cells = cut.withColumn("other", other).withColumn("cell", F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other")))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        cell = None
        for batch in batches:
            found: list[tuple[int, int]] = []
            for row_cell, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row_cell != cell:
                    found.extend(link(group) if len(group) > 1 else ())
                    group, cell = [], row_cell
                group.append(tuple(row))
            yield _edge_batch(found)
        yield _edge_batch(list(link(group)) if len(group) > 1 else [])

    return map_arrow(cells.select("cell", "node", *content).repartition("cell").sortWithinPartitions("cell", "node"), edges, "a long, b long")


def _edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"])


def _spread(nodes: list[int], linked_to: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges that connect what is linked; each member is compared with those not reached yet."""
    waiting = np.arange(len(nodes))
    while len(waiting):
        root, waiting = int(waiting[0]), waiting[1:]
        reached = [root]
        while reached and len(waiting):
            linked = linked_to(reached.pop(), waiting)
            for i in waiting[linked].tolist():
                reached.append(i)
                yield nodes[i], nodes[root]
            waiting = waiting[~linked]


def _link_sketches(threshold: Fraction) -> Callable[[list[tuple]], Iterator[tuple[int, int]]]:
    def link(group: list[tuple]) -> Iterator[tuple[int, int]]:
        nodes, sizes, sketches = zip(*{row[0]: row for row in group}.values(), strict=True)
        size, bits = np.array(sizes), np.frombuffer(b"".join(sketches), np.uint64).reshape(len(nodes), -1)

        def close(one: int, others: np.ndarray) -> np.ndarray:
            apart = np.bitwise_count(bits[others] ^ bits[one]).sum(axis=1, dtype=np.int64)
            return np.maximum(apart, np.abs(size[others] - size[one])) <= most_apart(size[others] + size[one], threshold)

        return _spread(list(nodes), close)

    return link


def _link_sets(threshold: Fraction) -> Callable[[list[tuple]], Iterator[tuple[int, int]]]:
    def link(group: list[tuple]) -> Iterator[tuple[int, int]]:
        held = {node: np.frombuffer(shingles, np.uint64) for node, shingles in group}
        sets = list(held.values())
        size = np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        owner = np.repeat(np.arange(len(sets)), size)[order]
        every = every[order]

        def close(one: int, others: np.ndarray) -> np.ndarray:
            low, high = np.searchsorted(every, sets[one], "left"), np.searchsorted(every, sets[one], "right")
            counts = high - low
            where = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
            shared = np.bincount(owner[where], minlength=len(sets))[others]
            return shared * threshold.denominator >= (size[others] + size[one] - shared) * threshold.numerator

        return _spread(list(held), close)

    return link


def near_duplicate_groups(docs: DataFrame, words_each: int = 5, threshold: str = "0.8") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents link when the Jaccard similarity of their sets of
    ``words_each``-word n-grams is at least ``threshold``, exactly;
    ``component_id`` is the least ``doc_id`` reachable over links. A-Z count
    as lower case. Null and empty texts have no n-grams and link with nothing.
    Rows without ``doc_id`` come back with a null component; rows that repeat
    an id are answered each.
    """
    limit = Fraction(threshold)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = settled(_describe(texts, words_each))
    same_key = Window.partitionBy("key")
    shared = _block_rows(texts, words_each, limit).select("node", F.min("node").over(same_key).alias("low"), F.max("node").over(same_key).alias("high"), F.bit_xor("node").over(same_key).alias("all"), F.col("key"))
    # many keys gather the same members; one family of them is enough
    families = shared.where("low != high").select(F.xxhash64("low", "high", "all").alias("family"), "node").distinct()
    nodes = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    likely = components(_by_cells(families.join(nodes, "node"), _link_sketches(limit), "size", "sketch"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part.column("family"), part.column("node"), pa.array([s.tobytes() for s in shingle_sets(data, offsets, words_each)], pa.binary())], ["family", "node", "shingles"])

    chosen = likely.join(nodes, "node").select("node", F.col("root").alias("family"), F.col("first_id").alias("doc_id"))
    members = map_arrow(texts.join(chosen, "doc_id").select("family", "node", "text"), sets, "family long, node long, shingles binary")
    linked = components(_by_cells(members, _link_sets(limit), "shingles"))
    placed = described.join(linked, "node", "left").select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least_id"))
    return placed.join(least, "root", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least_id", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, words_each: int = 5, threshold: str = "0.8") -> DataFrame:
    """The documents that are first in their group of near-duplicates, with all their columns."""
    groups = near_duplicate_groups(docs, words_each, threshold)
    later = groups.where("component_id != doc_id").select(F.col("doc_id").alias("_later_id")).distinct()
    return docs.join(later, F.col("doc_id") == F.col("_later_id"), "left_anti")
