"""Token counts of texts without building their token sequences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riverbed.llm.batches import map_arrow, small_batches
from riverbed.llm.bpe import byte_bpe, read_definition

#: White space other than single characters between words.
_ODD_SPACE = re.compile(r"\s\s|\s$")


def whole_tokens(definition: str) -> frozenset[str]:
    """Words whose text with a leading space is one token, proven by encoding the vocabulary.

    Every vocabulary string is decoded and encoded alone; it counts only if
    the result is that single token again. The set is as large as the
    vocabulary at most, whatever the corpus.
    """
    library = Tokenizer.from_str(definition)
    ids = list(library.get_vocab(with_added_tokens=False).values())
    texts = library.decode_batch([[i] for i in ids], skip_special_tokens=False)
    words = [(t, i) for t, i in zip(texts, ids, strict=True) if t[:1] == " " and len(t) > 1 and not any(c.isspace() for c in t[1:])]
    encoded = library.encode_batch([t for t, _ in words], add_special_tokens=False)
    return frozenset(t[1:] for (t, i), e in zip(words, encoded, strict=True) if e.ids == [i])


class _Counter:
    """Token counts of texts. A byte-level token never reaches across a single
    space between two words, so the words that are whole tokens can be counted
    apart and the others merged together, each still behind its space."""

    def __init__(self, definition: str, whole: frozenset[str]) -> None:
        self.bpe, self.whole = byte_bpe(definition), whole

    def count(self, text: str) -> int:
        if not text:
            return 0
        if _ODD_SPACE.search(text) or any(s in text for s in self.bpe.special):
            return len(self.bpe.ids(text))
        first, *words = text.split(" ")
        rest = [w for w in words if w not in self.whole]
        return len(words) - len(rest) + len(self.bpe.ids(" ".join([first, *rest])))


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row's whole text.

    Words that are one token are looked up in a table proven beforehand; only
    the others are merged. Counts equal
    the tokenizer library's for byte-level BPE, without special tokens added.
    A null text counts as empty; rows are answered one by one, so null or
    repeated ids and further columns do not matter.
    """
    definition = read_definition(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(*shared.value)
        for batch in small_batches(batches):
            sizes = [counter.count(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(sizes, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return map_arrow(texts, count, "doc_id long, n_bytes long, n_tokens long")
