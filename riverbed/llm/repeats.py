"""Finds token windows that occurred earlier in the corpus, wherever that was.

Comparing everything with everything is avoided by content-chosen anchors:
each window of ``window`` tokens is filed under the least hash among its
shorter grams, so equal windows meet under equal anchors. Neighbouring windows
with one anchor form a run. A run whose whole text occurred before is settled
by its hash alone; only runs that share an anchor but differ in text are
compared symbol by symbol, by an index built over each shard of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.batches import map_arrow, settled, text_chunks
from riverbed.llm.hashing import BYTE_CODES, STEP, Grams, mix

#: Tokens of the runs that one index covers.
SHARD_TOKENS = 1 << 20
#: Runs under one anchor beyond which each of their windows is filed under its own hash.
CROWD = 5000

#: ``(bytes, text offsets) -> (tokens, token offsets)``
Tokenizer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: ``(runs in order of occurrence, window) -> for each run, starts of windows that occurred before``
Matcher = Callable[[list[np.ndarray], int], list[np.ndarray]]


class Runs(NamedTuple):
    """Runs of windows with one anchor: text number, first window, windows, anchor, text hash,
    and whether the anchor's gram comes twice, without which no window can repeat inside the run."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    periodic: np.ndarray


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:])


def _codes(tokens: np.ndarray) -> np.ndarray:
    """Bytes as well-mixed codes; words come as hashes already."""
    return BYTE_CODES[tokens] if tokens.dtype == np.uint8 else tokens


def anchored_runs(tokens: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> Runs:
    """The runs of all windows of concatenated texts; no window crosses a text's end."""
    none = np.zeros(0, np.int64)
    if len(tokens) < window:
        return Runs(none, none, none, none.astype(np.uint64), none.astype(np.uint64), none > 0)
    grams = Grams(_codes(tokens))
    parts, width = grams.at(gram), window - gram + 1
    least = _sliding_least(parts, width)
    changes = np.flatnonzero(least[1:] != least[:-1]) + 1
    start = np.unique(np.concatenate((changes, offsets[:-1][offsets[:-1] < len(least)])))
    text = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(np.append(start[1:], len(least)), offsets[text + 1] - window + 1)
    text, start, end = text[end > start], start[end > start], end[end > start]
    # a run no longer than a window is told by its first and last window
    pieces = -(-(end - start) // window)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    text, end = np.repeat(text, pieces), np.repeat(end, pieces)
    start = np.repeat(start, pieces) + nth * window
    count = np.minimum(end - start, window)
    content = mix(mix(grams.at(window, start) * STEP + grams.at(window, start + count - 1)) + count.astype(np.uint64))
    leads = np.concatenate((parts[: len(least)] == least, np.zeros(width - 1, bool)))
    leads[width - 1 :] |= parts[width - 1 :] == least
    leads = np.flatnonzero(leads)
    again = np.zeros(len(parts) + 1, np.int64)
    again[leads[:-1][parts[leads[1:]] == parts[leads[:-1]]] + 1] = 1
    again = np.cumsum(again)
    periodic = again[start + count + width - 2] > again[start]
    return Runs(text, start - offsets[text], count, least[start], content, periodic)


def _file_runs(docs: DataFrame, tokenize: Tokenizer, window: int, gram: int) -> DataFrame:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, _, data, offsets in text_chunks(batch.column("text")):
                r = anchored_runs(*tokenize(data, offsets), window, gram)
                columns = (r.anchor.view(np.int64), r.content.view(np.int64), ids[first + r.text], r.start.astype(np.int32), r.count.astype(np.int32), r.periodic)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "doc_id", "start", "count", "periodic"])

    return map_arrow(docs, runs, "anchor long, content long, doc_id long, start int, count int, periodic boolean")


def _decide(runs: DataFrame) -> DataFrame:
    """Per document: ``repeated`` runs, and ``open`` runs that must be compared with others."""
    same_anchor = Window.partitionBy("anchor")
    same_text = Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    first = (F.col("doc_id") == F.first("doc_id").over(same_text)) & (F.col("start") == F.first("start").over(same_text))
    judged = runs.select(
        "*",
        first.alias("first"),
        (F.min("content").over(same_anchor) == F.max("content").over(same_anchor)).alias("alone"),
        F.count("*").over(same_anchor).alias("crowd"),
    ).where("not first or not alone or periodic")
    return judged.groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("first"), F.struct("start", "count"))).alias("repeated"),
        F.collect_set(F.when(F.col("first"), F.struct("anchor", "start", "count", (F.col("crowd") > CROWD).alias("crowded")))).alias("open"),
    )


def _open_runs(docs: DataFrame, decided: DataFrame, tokenize: Tokenizer, window: int) -> DataFrame:
    """The tokens of each open run, or one row per window where the anchor is crowded."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column("doc_id").to_pylist(), batch.column("open")
            for first, end, data, offsets in text_chunks(batch.column("text")):
                tokens, bounds = tokenize(data, offsets)
                rows: list[tuple[int, int, int, bytes | None]] = []
                for row in range(first, end):
                    own = tokens[bounds[row - first] : bounds[row - first + 1]]
                    for run in wanted[row].as_py():
                        start, part = run["start"], own[run["start"] : run["start"] + run["count"] + window - 1]
                        if len(part) < window:
                            continue
                        if run["crowded"]:
                            keys = mix(Grams(_codes(part)).at(window) + np.int64(run["anchor"]).view(np.uint64)).view(np.int64)
                            rows.extend((key, ids[row], start + i, None) for i, key in enumerate(keys.tolist()))
                        else:
                            rows.append((run["anchor"], ids[row], start, part.tobytes()))
                columns = zip(*rows, strict=True) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)], ["key", "doc_id", "start", "tokens"])

    held = docs.join(decided.where(F.size("open") > 0).select("doc_id", "open"), "doc_id")
    return map_arrow(held, cut, "key long, doc_id long, start int, tokens binary")


def _compare(open_runs: DataFrame, match: Matcher, window: int, token_type: type, shard_tokens: int) -> DataFrame:
    """Spans of open runs whose windows occurred earlier, found shard by shard."""
    size = np.dtype(token_type).itemsize

    def spans(shard: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
        shard = sorted(set(shard))
        for (doc_id, start, _), starts in zip(shard, match([np.frombuffer(t, token_type) for _, _, t in shard], window), strict=True):
            if len(starts):
                breaks = np.flatnonzero(np.diff(starts) > 1)
                for a, b in zip(starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, len(starts) - 1)].tolist(), strict=True):
                    yield doc_id, start + a, b - a + 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[tuple[int, int, bytes]] = []
        held, last, origin = 0, None, None
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for key, doc_id, start, tokens in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if key != last:
                    if shard and held >= shard_tokens:
                        found.extend(spans(shard))
                        shard, held = [], 0
                    last, origin = key, (doc_id, start)
                if tokens is not None:
                    shard.append((doc_id, start, tokens))
                    held += len(tokens) // size
                elif (doc_id, start) != origin:
                    found.append((doc_id, start, 1))
            yield _span_batch(found)
        yield _span_batch(list(spans(shard)) if shard else [])

    return map_arrow(open_runs.repartition("key").sortWithinPartitions("key", "doc_id", "start"), compare, "doc_id long, start int, count int")


def _span_batch(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["doc_id", "start", "count"])


def repeated_windows(docs: DataFrame, tokenize: Tokenizer, match: Matcher, token_type: type, window: int, gram: int, shard_tokens: int | None = None) -> DataFrame:
    """``doc_id, windows``: runs ``(start, count)`` of windows that also start earlier.

    Earlier means in a document of a smaller ``doc_id`` or before in the same
    one. Rows without a ``doc_id`` or text take no part. Rows that repeat an id
    and its text count once. ``match`` gets the runs of whole anchors, of more
    than one as long as they have fewer than ``shard_tokens`` tokens (by default ``SHARD_TOKENS``).
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    decided = settled(_decide(_file_runs(texts, tokenize, window, gram)))
    compared = _compare(_open_runs(texts, decided, tokenize, window), match, window, token_type, SHARD_TOKENS if shard_tokens is None else shard_tokens)
    both = decided.select("doc_id", F.col("repeated").alias("windows")).unionAll(compared.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("windows")))
    return both.groupBy("doc_id").agg(F.flatten(F.collect_list("windows")).alias("windows"))


def covered(windows: list[dict] | None, window: int, size: int) -> np.ndarray:
    """Which of ``size`` tokens lie in the given windows."""
    change = np.zeros(size + 1, np.int64)
    if windows:
        start = np.minimum([w["start"] for w in windows], size)
        end = np.minimum(start + np.array([w["count"] for w in windows]) + window - 1, size)
        np.add.at(change, start, 1)
        np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0
