"""Links between the tokens that two tokenizers make of the same texts.

Both token sequences of a text cover the same bytes. Wherever tokens of both end
together the sequences are cut, and all tokens between two cuts belong together.
The cuts are found in lockstep: one vector holds a pointer into both sequences for
every text of a block, and each step moves all pointers that are behind.

Both tokenizers cut a text before a single space between words. So each word is
encoded and aligned once in a task, and texts are put together from their words.

The corpus-wide counts of linked token pairs never meet single texts in a shuffle.
A block of some megabytes of text lists each of its pairs once, so a pair that
almost every text holds costs one row per block.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riverbed.llm.batches import map_arrow, settled, text_chunks
from riverbed.llm.bpe import _BEYOND_LATIN, _byte_of_char, byte_bpe, read_definition

#: Bytes of text in a block, unless a single text is longer.
BLOCK_BYTES = 1 << 20
#: Tokens after which a long text goes on as one more pointer, from the next such place where both sequences are cut.
STRETCH = 512
#: Groups with more links than this are linked by their distinct tokens.
WIDE_GROUP = 4096
#: Words that a task remembers before it starts anew.
KNOWN_WORDS = 1 << 18
#: New words that are encoded as one text.
RUN_WORDS = 500

#: A single space between words; beginning with the space makes the search fast.
_BETWEEN = re.compile(r" (?<=\S )(?=\S)")
#: What a token that reaches across such a space contains.
_ACROSS = re.compile(r"\S ")

#: Rows of texts with their packed tokens and, behind them, rows of the block's pairs.
STORED = pa.schema(
    [("block", pa.int64()), ("doc_id", pa.int64()), *[(n, pa.binary()) for n in ("a", "a_ends", "twins", "b", "b_ends")], ("pair", pa.int64()), ("held", pa.int64())]
)
STORED_DDL = "block long, doc_id long, a binary, a_ends binary, twins binary, b binary, b_ends binary, pair long, held long"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
ALIGNED_NAMES = [column.split(" ")[0] for column in ALIGNED.split(", ")]
#: Ids are kept in two bytes each.
ID_KIND = np.dtype("<u2")


class _Vocabulary(NamedTuple):
    """Encodes texts to lists of ids; ``pieces`` holds each id's bytes."""

    encode: Callable[[list[str]], list]
    pieces: list[bytes]


@lru_cache(maxsize=1)
def _byte_level(definition: str) -> _Vocabulary:
    """Special strings inside texts are plain text, and nothing is added."""
    bpe, library = byte_bpe(definition), Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    chars, vocabulary = _byte_of_char(), library.get_vocab()
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        pieces[i] = token.encode() if token in bpe.special else bytes(chars[c] for c in token)

    def ids(text: str) -> list[int]:
        if bpe.fast is None or _BEYOND_LATIN.search(text):
            return library.encode(text, add_special_tokens=False).ids
        return bpe.fast.encode_ordinary(text)

    return _Vocabulary(lambda texts: [ids(" " + t) for t in texts], pieces)


@lru_cache(maxsize=1)
def _sentence_pieces(model: bytes) -> _Vocabulary:
    """The library puts the space before a text itself."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [
        bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode()
        for i in range(library.get_piece_size())
    ]
    return _Vocabulary(lambda texts: library.encode(texts, num_threads=1), pieces)


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray, a_stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many A and B tokens lie before each place where tokens of both end, in order.

    ``a_ends`` and ``b_ends`` are the tokens' last bytes over all texts. Each
    pointer pair starts at ``a_first, b_first`` and is done at ``a_stop``; all
    advance together, and finished ones leave the vector.
    """
    a, b, stop = a_first.copy(), b_first.copy(), a_stop
    cuts_a, cuts_b = [a[:0]], [b[:0]]
    while len(a):
        at_a, at_b = a_ends[a], b_ends[b]
        a += at_a <= at_b
        b += at_b <= at_a
        cut = at_a == at_b
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def _with_stretches(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray, a_stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """More pointer pairs for long texts, each starting behind a place where both sequences are cut."""
    inner = [np.arange(s + STRETCH, e, STRETCH) for s, e in zip(a_first.tolist(), a_stop.tolist(), strict=True) if e - s > STRETCH]
    if not inner:
        return a_first, b_first, a_stop
    last = np.concatenate(inner) - 1
    same = np.searchsorted(b_ends, a_ends[last])
    both = b_ends[same] == a_ends[last]
    starts_a = np.sort(np.concatenate((a_first, last[both] + 1)))
    starts_b = np.sort(np.concatenate((b_first, same[both] + 1)))
    return starts_a, starts_b, np.sort(np.concatenate((a_stop, last[both] + 1)))


class _Groups(NamedTuple):
    """Tokens of a block's texts in groups; ``doc`` is the text that each group belongs to."""

    a: np.ndarray
    b: np.ndarray
    a_in: np.ndarray
    b_in: np.ndarray
    doc: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``group, pair, times`` of all links; a pair is the A id << 32 | the B id."""
        a0, b0 = np.cumsum(self.a_in) - self.a_in, np.cumsum(self.b_in) - self.b_in
        count = self.a_in * self.b_in
        narrow = np.flatnonzero(count <= WIDE_GROUP)
        group = np.repeat(narrow, count[narrow])
        nth = np.arange(len(group)) - np.repeat(np.cumsum(count[narrow]) - count[narrow], count[narrow])
        width = self.b_in[group]
        parts = [(group, self.a[a0[group] + nth // width] << 32 | self.b[b0[group] + nth % width], np.ones(len(group), np.int64))]
        for g in np.flatnonzero(count > WIDE_GROUP).tolist():
            ids_a, times_a = np.unique(self.a[a0[g] : a0[g] + self.a_in[g]], return_counts=True)
            ids_b, times_b = np.unique(self.b[b0[g] : b0[g] + self.b_in[g]], return_counts=True)
            pairs = (ids_a[:, None] << 32 | ids_b).ravel()
            parts.append((np.full(len(pairs), g), pairs, np.outer(times_a, times_b).ravel()))
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))

    def texts(self, docs: int) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``, in order."""
        a_end, b_end = np.cumsum(self.a_in), np.cumsum(self.b_in)
        where_a = np.arange(len(self.a)) + np.repeat(b_end - self.b_in, self.a_in)
        where_b = np.arange(len(self.b)) + np.repeat(a_end, self.b_in)
        ids, marks = np.empty(len(self.a) + len(self.b), np.int64), np.full(len(self.a) + len(self.b), ord(","), np.uint8)
        ids[where_a], ids[where_b] = self.a, self.b
        marks[where_a[a_end - 1]] = ord("|")
        marks[where_b[b_end - 1]] = np.where(np.append(self.doc[1:], -1) == self.doc, ord(";"), 0)
        digits = np.arange(int(ids.max(initial=0)) + 1).astype(bytes)
        rows = np.concatenate((digits[ids].view(np.uint8).reshape(len(ids), digits.itemsize), marks[:, None]), axis=1)
        written = rows > 0  # shorter numbers are padded with zero bytes
        doc = np.empty(len(ids), np.int64)
        doc[where_a], doc[where_b] = np.repeat(self.doc, self.a_in), np.repeat(self.doc, self.b_in)
        sizes = np.bincount(doc, written.sum(axis=1), docs).astype(np.int64)
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        return pa.StringArray.from_buffers(docs, pa.py_buffer(offsets), pa.py_buffer(rows[written].tobytes()))


def _tokenized(text: str, sides: tuple[_Vocabulary, _Vocabulary], ids: tuple[list, list]) -> bool:
    """Whether both sequences spell the space and the text."""
    data = b" " + text.encode()
    return bool(text) and all(b"".join(map(s.pieces.__getitem__, i)) == data for s, i in zip(sides, ids, strict=True))


def _align(texts: list[str], a: _Vocabulary, b: _Vocabulary, widths: tuple[np.ndarray, np.ndarray]) -> tuple[_Groups, np.ndarray]:
    """The groups of all texts, and how many A and B tokens each text has."""
    every = [(x, y) if _tokenized(t, (a, b), (x, y)) else ([], []) for t, x, y in zip(texts, a.encode(texts), b.encode(texts), strict=True)]
    sizes = np.array([[len(x), len(y)] for x, y in every], np.int64).reshape(-1, 2)
    ids = [np.fromiter(chain.from_iterable(pair[side] for pair in every), np.int64, sizes[:, side].sum()) for side in (0, 1)]
    ends = [np.cumsum(w[i]) for w, i in zip(widths, ids, strict=True)]
    filled = sizes[:, 0] > 0
    stop_a, stop_b = np.cumsum(sizes, axis=0)[filled].T
    first_a, first_b = stop_a - sizes[filled, 0], stop_b - sizes[filled, 1]
    cut_a, cut_b = shared_ends(*ends, *_with_stretches(*ends, first_a, first_b, stop_a))
    doc = np.flatnonzero(filled)[np.searchsorted(stop_a, cut_a)]
    return _Groups(*ids, np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0), doc), sizes


def _ranges(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``start``, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)


class _Words:
    """Aligns texts word by word and remembers the groups of each word.

    A word goes from one single space between words to the next, so other white
    space is part of it. Texts stay whole if a token of either vocabulary could
    reach across such a space.
    """

    def __init__(self, a: _Vocabulary, b: _Vocabulary) -> None:
        self.sides, self.widths = (a, b), tuple(np.array([len(p) for p in side.pieces]) for side in (a, b))
        self.separate = not any(_ACROSS.search(p.decode(errors="replace")) for side in self.sides for p in side.pieces)
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.groups = _Groups(*np.zeros((5, 0), np.int64))
        #: For each word its A tokens, B tokens and groups: how many, and where they begin.
        self.sizes, self.starts = np.zeros((2, 0, 3), np.int64)

    def _learn(self) -> None:
        """Align the words that were numbered since the last time, many at once where only spaces part them."""
        words = list(islice(self.numbers, len(self.sizes), None))
        first = len(self.sizes)
        self.sizes, self.starts = (np.concatenate((x, np.zeros((len(words), 3), np.int64))) for x in (self.sizes, self.starts))
        plain = [i for i, w in enumerate(words) if w and w.strip() == w] if self.separate else []
        runs = [plain[i : i + RUN_WORDS] for i in range(0, len(plain), RUN_WORDS)]
        groups, sizes = _align([" ".join([words[i] for i in run]) for run in runs], *self.sides, self.widths)
        spelt = [i for run, size in zip(runs, sizes[:, 0].tolist(), strict=True) if size for i in run]
        ends = np.cumsum([len(words[i].encode()) + 1 for i in spelt])
        group_ends = np.cumsum(self.widths[0][groups.a])[np.cumsum(groups.a_in) - 1]
        self._keep(groups, first + np.array(spelt, np.int64), np.searchsorted(ends, group_ends))
        alone = sorted(set(range(len(words))).difference(spelt))
        groups, _ = _align([words[i] for i in alone], *self.sides, self.widths)
        self._keep(groups, first + np.array(alone, np.int64), groups.doc)

    def _keep(self, groups: _Groups, words: np.ndarray, which: np.ndarray) -> None:
        """Add the groups of ``words``; ``which`` of them each group belongs to."""
        counts = (groups.a_in, groups.b_in, np.ones(len(which)))
        sizes = np.column_stack([np.bincount(which, n, len(words)).astype(np.int64) for n in counts])
        self.sizes[words] = sizes
        self.starts[words] = np.cumsum(sizes, axis=0) - sizes + [len(self.groups.a), len(self.groups.b), len(self.groups.doc)]
        self.groups = _Groups(*(np.concatenate(c) for c in zip(self.groups, groups, strict=True)))

    def align(self, texts: list[str]) -> tuple[_Groups, np.ndarray]:
        """The groups of all texts, and how many A and B tokens each text has."""
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        words = [_BETWEEN.split(t) if self.separate else [t] for t in texts]
        word = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64)
        self._learn()
        doc = np.repeat(np.arange(len(texts)), [len(w) for w in words])
        spelt = np.ones(len(texts), bool)
        spelt[doc[self.sizes[word, 0] == 0]] = False
        word, doc = word[spelt[doc]], doc[spelt[doc]]
        sizes, starts = self.sizes[word], self.starts[word]
        a, b, group = (_ranges(starts[:, i], sizes[:, i]) for i in range(3))
        groups = _Groups(self.groups.a[a], self.groups.b[b], self.groups.a_in[group], self.groups.b_in[group], np.repeat(doc, sizes[:, 2]))
        return groups, np.column_stack([np.bincount(doc, sizes[:, i], len(texts)).astype(np.int64) for i in (0, 1)])


def _twins(a: _Vocabulary, b: _Vocabulary) -> np.ndarray:
    """For each A token the last B token of the same bytes, or -1; proper pieces come after single bytes."""
    by_bytes = {piece: i for i, piece in enumerate(b.pieces)}
    return np.array([by_bytes.get(piece, -1) for piece in a.pieces], np.int64)


def _split_by(stops: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, stops[:-1]) if len(stops) else []


def _packed(groups: _Groups, sizes: np.ndarray, twins: np.ndarray) -> dict[str, list[bytes]]:
    """Each text's A ids and a bit for each that ends a group; B tokens only where they are not the A token's twin."""
    docs = len(sizes)
    a_stop, b_start = np.cumsum(groups.a_in), np.cumsum(groups.b_in) - groups.b_in
    ends_a = np.zeros(len(groups.a), bool)
    ends_a[a_stop - 1] = True
    twin = (groups.a_in == 1) & (groups.b_in == 1)
    twin[twin] = twins[groups.a[a_stop[twin] - 1]] == groups.b[b_start[twin]]
    rest = np.repeat(~twin, groups.b_in)
    ends_b = np.zeros(len(groups.b), bool)
    ends_b[b_start + groups.b_in - 1] = True
    of_text = np.cumsum(np.bincount(np.repeat(groups.doc, groups.b_in)[rest], minlength=docs))
    of_group = np.cumsum(np.bincount(groups.doc, minlength=docs))
    by_a = np.cumsum(sizes[:, 0])
    return {
        "a": [x.tobytes() for x in _split_by(by_a, groups.a.astype(ID_KIND))],
        "a_ends": [np.packbits(x).tobytes() for x in _split_by(by_a, ends_a)],
        "twins": [np.packbits(x).tobytes() for x in _split_by(of_group, twin)],
        "b": [x.tobytes() for x in _split_by(of_text, groups.b[rest].astype(ID_KIND))],
        "b_ends": [np.packbits(x).tobytes() for x in _split_by(of_text, ends_b[rest])],
    }


def _bits(packed: list[bytes], counts: list[int]) -> np.ndarray:
    flags = [np.unpackbits(np.frombuffer(p, np.uint8), count=n) for p, n in zip(packed, counts, strict=True)]
    return np.concatenate([np.zeros(0, np.uint8), *flags]).astype(bool)


def _unpacked(texts: pa.Table, twins: np.ndarray) -> _Groups:
    """The groups that :func:`_packed` stored."""
    a_ids, b_ids = texts["a"].to_pylist(), texts["b"].to_pylist()
    a, rest = (np.frombuffer(b"".join(ids), ID_KIND).astype(np.int64) for ids in (a_ids, b_ids))
    counts = [len(i) // ID_KIND.itemsize for i in a_ids]
    a_stop = np.flatnonzero(_bits(texts["a_ends"].to_pylist(), counts)) + 1
    doc = np.repeat(np.arange(len(counts)), counts)[a_stop - 1]
    twin = _bits(texts["twins"].to_pylist(), np.bincount(doc, minlength=len(counts)).tolist())
    b_stop = np.flatnonzero(_bits(texts["b_ends"].to_pylist(), [len(i) // ID_KIND.itemsize for i in b_ids])) + 1
    b_in = np.ones(len(a_stop), np.int64)
    b_in[~twin] = np.diff(b_stop, prepend=0)
    b, of_twin = np.empty(b_in.sum(), np.int64), np.repeat(twin, b_in)
    b[of_twin], b[~of_twin] = twins[a[a_stop[twin] - 1]], rest
    return _Groups(a, b, np.diff(a_stop, prepend=0), b_in, doc)


def _held_pairs(groups: _Groups) -> tuple[np.ndarray, np.ndarray]:
    """Each linked pair once, in order, and how many texts of the block hold it."""
    group, pair, _ = groups.links()
    # Both ids take 16 bits, so a pair and its text fit one number.
    held = np.sort((pair >> 16 | pair & 0xFFFF) << 31 | groups.doc[group])
    held = held[np.diff(held, prepend=-1) > 0] >> 31
    first = np.flatnonzero(np.diff(held, prepend=-1))
    return held[first] >> 16 << 32 | held[first] & 0xFFFF, np.diff(first, append=len(held))


def align_tokens(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Per row of ``docs``, the token groups of both tokenizers and how common their links are.

    ``a_path`` is a byte-level tokenizer's JSON, ``b_path`` a SentencePiece model;
    they default to the 50k and 32k ones in ``TOKENIZER_DIR``. Every A token is linked
    with every B token of its group. A pair counts as often as texts hold it linked:
    ``count_sum`` adds these counts over a row's links, and ``n_best`` counts the links
    whose pair is the most common of its A token, ties included. A text that is null
    or empty, or that one of the tokenizers does not give back byte for byte, has no
    tokens. Rows are answered one by one, so null or repeated ids do not matter.
    """
    if b_path is None:
        b_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(b_path, "rb") as file:
        definitions = read_definition(a_path), file.read()
    if max(len(_byte_level(definitions[0]).pieces), len(_sentence_pieces(definitions[1]).pieces)) > 1 << 16:
        raise ValueError("vocabularies of more than 65,536 tokens are not supported")
    twins = _twins(_byte_level(definitions[0]), _sentence_pieces(definitions[1]))
    shared = docs.sparkSession.sparkContext.broadcast((*definitions, twins))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(_byte_level(shared.value[0]), _sentence_pieces(shared.value[1]))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, end, _, _ in text_chunks(batch.column("text"), BLOCK_BYTES):
                part = batch.slice(first, end - first)
                groups, sizes = words.align([t or "" for t in part.column("text").to_pylist()])
                yield _stored(end - first, block=np.full(end - first, block), doc_id=part.column("doc_id"), **_packed(groups, sizes, shared.value[2]))
                pairs, held = _held_pairs(groups)
                yield _stored(len(pairs), block=np.full(len(pairs), block), pair=pairs, held=held)
                block += 1

    stored = settled(map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), blocks, STORED_DDL))
    texts = stored.where("held IS NULL").drop("pair", "held")
    return texts.groupBy("block").cogroup(_pair_counts(stored).groupBy("in_block")).applyInArrow(lambda texts, counts: _rows(texts, counts, shared.value[2]), ALIGNED)


def _stored(rows: int, **columns) -> pa.RecordBatch:
    """A batch with nulls in the columns that are not given."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in STORED], schema=STORED)


def _pair_counts(stored: DataFrame) -> DataFrame:
    """The pairs of each block with their corpus-wide counts, and whether they are their A token's most common."""
    listed = stored.where("held IS NOT NULL").select("block", "pair", "held")
    texts = listed.groupBy("pair").agg(F.sum("held").alias("texts"))
    # An A token has no more partners than B has tokens.
    most = F.max("texts").over(Window.partitionBy(F.shiftright("pair", 32)))
    return listed.select("block", "pair").join(texts.withColumn("best", F.col("texts") == most), "pair").select(F.col("block").alias("in_block"), "pair", "texts", "best")


def _rows(texts: pa.Table, counts: pa.Table, twins: np.ndarray) -> pa.Table:
    """One row per text of a block, from its stored tokens and the counts of the block's pairs."""
    groups, docs = _unpacked(texts, twins), texts.num_rows
    group, pair, times = groups.links()
    counts = counts.sort_by("pair")
    where = np.searchsorted(counts["pair"].to_numpy(), pair)
    best, common = counts["best"].to_numpy()[where], counts["texts"].to_numpy()[where]
    link_doc = groups.doc[group]
    sums = np.zeros((6, docs), np.int64)
    for total, doc, values in zip(
        sums, (groups.doc, groups.doc, groups.doc, link_doc, link_doc, link_doc), (groups.a_in, groups.b_in, 1, times, times * best, times * common), strict=True
    ):
        np.add.at(total, doc, values)
    return pa.table([texts["doc_id"], *map(pa.array, sums), groups.texts(docs)], names=ALIGNED_NAMES)
