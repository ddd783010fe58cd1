"""Removes byte strings that occurred earlier, found with a run-length compressed text index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.batches import map_arrow, text_chunks
from riverbed.llm.hashing import STEP, U64, Grams, mix
from riverbed.llm.repeats import covered, repeated_windows


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in order of the suffixes there, by doubling the symbols compared.

    Every run ends in a symbol of its own, so no two suffixes are equal.
    """
    bits = int(symbols.max() + 1).bit_length()
    size = 62 // bits
    padded = np.concatenate((symbols + 1, np.zeros(size, np.int64)))
    keys = np.zeros(len(symbols), np.int64)
    for i in range(size):
        keys = (keys << bits) | padded[i : i + len(symbols)]
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == len(keys) - 1:
            return order
        after = np.zeros(len(keys), np.int64)
        after[:-size] = rank[size:] + 1
        keys = rank * (len(keys) + 1) + after
        size *= 2


class RunLengthIndex:
    """The Burrows-Wheeler transform of a shard as runs of equal symbols.

    Suffixes that share their first ``window`` symbols stand together in its
    order; for each such stretch only the earliest text position is sampled.
    Repetitive texts have few runs and few stretches for their length.
    """

    def __init__(self, runs: list[np.ndarray], window: int) -> None:
        self.lengths = np.array([len(r) for r in runs])
        self.ends = np.cumsum(self.lengths + 1) - 1
        symbols = np.zeros(self.ends[-1] + 1, np.int64)
        symbols[self.ends] = np.arange(len(runs))
        inside = np.ones(len(symbols), bool)
        inside[self.ends] = False
        symbols[inside] = np.concatenate(runs).astype(np.int64) + len(runs)
        order = _suffix_order(symbols)
        before = symbols[order - 1]
        heads = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        sizes = np.diff(np.append(heads, len(before)))
        by_symbol = np.argsort(before[heads], kind="stable")
        targets = np.empty(len(heads), np.int64)
        targets[by_symbol] = np.cumsum(sizes[by_symbol]) - sizes[by_symbol]
        self.heads, self.targets = heads, targets
        strings = np.zeros(len(symbols), np.uint64)
        whole = Grams(mix((symbols.astype(U64) + U64(1)) * STEP)).at(window)
        strings[: len(whole)] = whole
        strings = strings[order]
        self.stretches = np.flatnonzero(np.concatenate(([True], strings[1:] != strings[:-1])))
        self.earliest = np.minimum.reduceat(order, self.stretches)

    def repeated(self, window: int) -> list[np.ndarray]:
        """For each run, the starts of its windows that occur earlier in the shard.

        All runs stream backwards through the transform at once, one symbol a
        step; where a run stands in the order tells its longest earlier match.
        """
        longest_first = np.argsort(-self.lengths, kind="stable")
        place = longest_first.copy()
        lengths, ends = self.lengths[longest_first], self.ends[longest_first]
        hits: list[np.ndarray] = []
        for step in range(1, int(lengths[0]) + 1):
            active = int(np.searchsorted(-lengths, -step, "right"))
            run = np.searchsorted(self.heads, place[:active], "right") - 1
            place = self.targets[run] + place[:active] - self.heads[run]
            if step >= window:
                position = ends[:active] - step
                stretch = np.searchsorted(self.stretches, place, "right") - 1
                hits.append(position[self.earliest[stretch] < position])
        found = np.sort(np.concatenate(hits)) if hits else np.zeros(0, np.int64)
        begins = self.ends - self.lengths
        bounds = np.searchsorted(found, np.append(begins, self.ends[-1] + 1))
        return [found[a:b] - begin for a, b, begin in zip(bounds[:-1], bounds[1:], begins, strict=True)]


def match_by_index(runs: list[np.ndarray], window: int) -> list[np.ndarray]:
    return RunLengthIndex(runs, window).repeated(window)


def _byte_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, offsets


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` of every row's text as UTF-8 bytes.

    A byte goes if it lies in a string of ``window`` bytes that also starts
    earlier: in a document of a smaller ``doc_id``, or before in the same one.
    ``removed`` lists the maximal removed spans, ``kept`` holds the bytes left
    (which may cut a character). A null text is empty; rows without ``doc_id``
    keep everything; rows that repeat an id and its text are one document.
    """
    found = repeated_windows(docs, _byte_tokens, match_by_index, np.uint8, window, gram=32)
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                part = batch.slice(first, end - first)
                kept, removed = [], []
                for row, windows in enumerate(part.column("windows").to_pylist()):
                    own = data[offsets[row] : offsets[row + 1]]
                    gone = covered(windows, window, len(own))
                    kept.append(own[~gone].tobytes())
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.view(np.int8), [0])))).tolist()
                    removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), spans, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return map_arrow(texts.join(found, "doc_id", "left"), remove, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
