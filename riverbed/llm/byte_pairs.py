"""Byte-level BPE on arrays: all words of a batch merge their lowest pair at once, until nothing merges.

The distinct words of a task's texts are laid end to end, one token for each
byte. Each turn looks all neighbouring pairs up in the merge table and contracts
each word's lowest-ranked pair, leftmost first; finished words leave. Decoding
gathers the bytes of each token from one buffer.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.batches import map_arrow, small_batches
from riverbed.llm.bpe import PRE_TOKENS

#: Bytes of words that merge together, unless a single word is longer, and tokens that are decoded together.
LETTERS_AT_ONCE = 100_000
TOKENS_AT_ONCE = 200_000
#: Words whose ids a worker remembers between texts; beyond that it starts anew.
REMEMBERED_WORDS = 200_000
#: Stands for characters that are neither letters, numbers nor white space.
SYMBOL = "!"
#: Ranks behind every token's.
NEVER = 1 << 40


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ranks; ``path`` defaults to the 50k byte-level file in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """The one pair that each longer token is merged from: ``pair`` (first id << 32 | second id), ``merged, twins``."""
    rows = []
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, i = min((ranks.get(a + b, len(ranks) + rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            first, second = ranks[parts[0]], ranks[parts[1]]
            if any(len(p) > 1 and ranks[p] > rank for p in parts):
                raise ValueError(f"token {rank} ranks before a token that it is merged from")
            rows.append((first << 32 | second, rank, first == second))
    pair, merged, twins = zip(*rows, strict=True)
    return pa.table({"pair": pa.array(pair, pa.int64()), "merged": pa.array(merged, pa.int64()), "twins": pa.array(twins)})


def letters_unknown_to_the_library() -> str:
    """Letters and numbers of newer Unicode versions, which tiktoken takes for symbols."""
    every = "".join(regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))))
    single = tiktoken.Encoding("bytes", pat_str=r"[\p{L}\p{N}]", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    known = set(single.decode(single.encode_ordinary(every)))
    return "".join(c for c in every if c not in known)


class _WordEncoder:
    def __init__(self, ranks: dict[bytes, int], merges: pa.Table, unknown: str) -> None:
        self.pattern = regex.compile(PRE_TOKENS)
        self.unknown, self.first_unknown = dict.fromkeys(map(ord, unknown), SYMBOL), min(unknown, default=SYMBOL)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.whole = {token: np.uint32(rank).tobytes() for token, rank in ranks.items()}
        self.known: dict[str, bytes] = {}
        merges = merges.sort_by("pair")
        self.pairs, self.merged = merges["pair"].to_numpy(), merges["merged"].to_numpy()

    def split(self, text: str) -> list[str]:
        """The words that are merged separately."""
        if text.isascii() or max(text) < self.first_unknown:
            return self.pattern.findall(text)
        return [text[m.start() : m.end()] for m in self.pattern.finditer(text.translate(self.unknown))]

    def learn(self, words: set[str]) -> None:
        """Remember the ids of words not met before, as little-endian 32-bit integers."""
        fresh = {}
        for word in words:
            data = word.encode()
            if data in self.whole:
                self.known[word] = self.whole[data]
            else:
                fresh[word] = data
        waiting = iter(fresh.items())
        while block := list(islice(waiting, 1)):
            size = len(block[0][1])
            while size < LETTERS_AT_ONCE and (following := next(waiting, None)):
                block.append(following)
                size += len(following[1])
            for (word, _), ids in zip(block, self._merge([data for _, data in block]), strict=True):
                self.known[word] = ids

    def _ranks(self, token: np.ndarray, word: np.ndarray) -> np.ndarray:
        """What each token and the next one merge to; ``NEVER`` if they do not, or the word ends."""
        pair = token[:-1] << 32 | token[1:]
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        merging = (self.pairs[place] == pair) & (word[:-1] == word[1:])
        return np.append(np.where(merging, self.merged[place], NEVER), NEVER)

    def _merge(self, words: list[bytes]) -> Iterator[bytes]:
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        token = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        finished = []
        while len(token):
            # A merged token ranks after its parts, so all places of a word's lowest pair can merge in one turn.
            ranks, first = self._ranks(token, word), np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(word))))
            unfinished = least < NEVER
            finished.append((word[~unfinished], token[~unfinished]))
            # Only a pair of equal tokens overlaps itself, as in "aaa"; every second one merges, from the left.
            at = np.flatnonzero((ranks == least) & unfinished)
            nth = np.arange(len(at))
            opens = np.diff(at, prepend=-2) != 1
            at = at[(nth - np.maximum.accumulate(np.where(opens, nth, 0))) % 2 == 0]
            token[at] = least[at]
            unfinished[at + 1] = False
            token, word = token[unfinished], word[unfinished]
        word, token = (np.concatenate(c) for c in zip(*finished, strict=True))
        data, ends = token[np.argsort(word, kind="stable")].astype("<u4").tobytes(), np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return (data[4 * a : 4 * b] for a, b in zip([0, *ends[:-1]], ends, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.split(t) for t in texts]
        words = set().union(*split)
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known.clear()
        self.learn({w for w in words if w not in self.known})
        return [b"".join(map(self.known.__getitem__, s)) for s in split]


_kept: dict[int, _WordEncoder] = {}


def _encoder(vocabulary: int, shared: Broadcast) -> _WordEncoder:
    """The encoder that this worker process keeps between tasks, with the words it has met."""
    if vocabulary not in _kept:
        _kept.clear()
        _kept[vocabulary] = _WordEncoder(*shared.value)
    return _kept[vocabulary]


def encode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id, ids`` of every row's whole text, ids being little-endian unsigned 32-bit integers.

    Equal to tiktoken's ``encode_ordinary`` with the same ranks. A null text
    counts as empty and has no ids; rows are answered one by one, so null or
    repeated ids and further columns do not matter.
    """
    ranks = read_ranks(ranks_path)
    vocabulary = hash(frozenset(ranks.items()))
    shared = docs.sparkSession.sparkContext.broadcast((ranks, merge_table(ranks), letters_unknown_to_the_library()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary, shared)
        for batch in small_batches(batches):
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, ids binary")


def decode_tokens(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ``ids`` stand for, to ``doc_id, ids``.

    Null or empty ids decode to no bytes; an id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        lengths = np.full(max(pieces.values()) + 1, -1)
        lengths[list(pieces.values())] = [len(p) for p in pieces]
        starts = np.zeros(len(lengths), np.int64)
        starts[list(pieces.values())] = np.cumsum([0, *map(len, pieces)])[:-1]
        letters = np.frombuffer(b"".join(pieces), np.uint8)
        for batch in small_batches(batches):
            ids = [np.frombuffer(i or b"", "<u4") for i in batch.column("ids").to_pylist()]
            flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int64)
            if len(flat) and (flat.max() >= len(lengths) or lengths[flat].min() < 0):
                raise ValueError("an id is not in the vocabulary")
            data = bytearray()
            for begin in range(0, len(flat), TOKENS_AT_ONCE):
                part = flat[begin : begin + TOKENS_AT_ONCE]
                sizes = lengths[part]
                data += letters[np.arange(sizes.sum()) + np.repeat(starts[part] - np.cumsum(sizes) + sizes, sizes)].tobytes()
            ends = np.append(0, np.cumsum(lengths[flat]))[np.cumsum([0, *map(len, ids)])].tolist()
            texts = [bytes(data[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return map_arrow(encoded.select("doc_id", "ids"), decode, "doc_id long, ids binary, decoded binary")
