"""Removes passages of words that an earlier document, or the same one, already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.batches import map_arrow, text_chunks
from riverbed.llm.hashing import WHITE_SPACE, split_words
from riverbed.llm.repeats import covered, repeated_windows


class SuffixAutomaton:
    """All substrings of the texts fed to it, one state per set of end positions."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.last = [-1], [0], 0

    def extend(self, symbol: int) -> int:
        """Add a symbol; returns how long a suffix of the text so far occurred before."""
        following, link, length = self.next, self.link, self.length
        new, at = len(following), self.last
        following.append({})
        length.append(length[at] + 1)
        link.append(0)
        self.last = new
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at < 0:
            return 0
        target = following[at][symbol]
        if length[target] != length[at] + 1:
            copy, split = len(following), target
            following.append(following[split].copy())
            length.append(length[at] + 1)
            link.append(link[split])
            link[split] = copy
            while at >= 0 and following[at].get(symbol) == split:
                following[at][symbol] = copy
                at = link[at]
            target = copy
        link[new] = target
        return length[target]


def match_by_automaton(runs: list[np.ndarray], window: int) -> list[np.ndarray]:
    """Starts of the windows of each run that an earlier run, or the same one before, has.

    The runs stream through an automaton of all that came before them; its
    matching statistic at a word is the longest passage ending there that
    occurred earlier.
    """
    automaton, out = SuffixAutomaton(), []
    for nth, run in enumerate(runs):
        statistics = np.fromiter(map(automaton.extend, run.tolist()), np.int64, len(run))
        automaton.extend(-1 - nth)
        out.append(np.flatnonzero(statistics >= window) - window + 1)
    return out


def _word_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(data, offsets, WHITE_SPACE)
    return words.hashes, words.offsets


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """All rows and columns of ``docs`` and, as ``_kept``, the text without repeated passages.

    A word goes if it lies in ``window`` consecutive words that also start
    earlier: in a document of a smaller ``doc_id``, or before in the same one.
    Passages are judged on the input. The words left are joined by one space.
    ``_n_words`` and ``_n_removed`` count words. A null text keeps nothing;
    rows without ``doc_id`` keep all their words; rows that repeat an id and
    its text are one document.
    """
    # An automaton takes hundreds of bytes a word, and only runs of one anchor can match: each anchor gets its own.
    found = repeated_windows(docs, _word_tokens, match_by_automaton, np.uint64, window, gram=8, shard_tokens=0)
    joined = docs.join(found.select(F.col("doc_id").alias("_found_id"), F.col("windows").alias("_windows")), F.col("doc_id") == F.col("_found_id"), "left").drop("_found_id")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                words, raw = split_words(data, offsets, WHITE_SPACE), data.tobytes()
                part = batch.slice(first, end - first)
                kept, removed = [], []
                for row, windows in enumerate(part.column("_windows").to_pylist()):
                    a, b = words.offsets[row], words.offsets[row + 1]
                    gone = covered(windows, window, int(b - a))
                    kept.append(b" ".join([raw[s:e] for s, e in zip(words.starts[a:b][~gone].tolist(), words.ends[a:b][~gone].tolist(), strict=True)]).decode())
                    removed.append(int(gone.sum()))
                columns = {name: part.column(name) for name in part.schema.names if name != "_windows"}
                columns |= {"_n_words": pa.array(np.diff(words.offsets), pa.int64()), "_n_removed": pa.array(removed, pa.int64()), "_kept": pa.array(kept, pa.string())}
                yield pa.RecordBatch.from_pydict(columns)

    schema = docs.withColumns({"_n_words": F.lit(0).cast("long"), "_n_removed": F.lit(0).cast("long"), "_kept": F.lit("")}).schema
    return map_arrow(joined, remove, schema)
