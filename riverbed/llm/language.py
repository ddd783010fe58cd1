"""Language identification by compression: the right language's dictionary packs a text smallest."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.batches import map_arrow, small_batches

#: Training passages per language, and characters of each: they fill one dictionary.
PASSAGES, PASSAGE_CHARS = 300, 800
#: Texts are compressed in pieces, so that a long text does not become its own dictionary.
PIECE_BYTES = 4096
#: Texts up to this size take the compressor's strongest level, which uses the shortest matches.
SHORT_BYTES = 1000
#: Ends every dictionary and precedes short texts, so that even a few words are packed, not stored.
_ANCHOR = "".join(str(i * i % 10007) for i in range(5000, 5060)).encode()
_SPACES = bytes(0x20 if c < 0x21 else c for c in range(256))
_NOT_LETTERS = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalpha())
UNDETERMINED = "und"


def learn_dictionaries(labelled: DataFrame, language: str = "lang") -> dict[str, bytes]:
    """One raw-content dictionary per language from a bounded sample of labelled texts.

    Takes up to ``PASSAGES`` passages of ``PASSAGE_CHARS`` characters for each
    value of ``language``, chosen by hash, most frequent language first. Copies
    of a text count once. Rows without text or language are not used.
    """
    rows = labelled.select(F.col(language).alias("language"), "text", F.sha2("text", 256).alias("digest")).where("language is not null and length(text) > 0")
    counts = {r["language"]: r["count"] for r in rows.select("language", "digest").distinct().groupBy("language").count().toLocalIterator()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, 4 * PASSAGES / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    at = F.pmod(F.xxhash64("text", F.lit("at")), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))) + 1
    passages = rows.where(draw < share[F.col("language")] * (1 << 20)).select("language", "digest", draw.alias("draw"), F.substring("text", at.cast("int"), F.lit(PASSAGE_CHARS)).alias("passage")).distinct()
    first = F.row_number().over(Window.partitionBy("language").orderBy("draw", "passage"))
    texts: dict[str, list[str]] = {}
    for row in passages.withColumn("n", first).where(F.col("n") <= PASSAGES).toLocalIterator():
        texts.setdefault(row["language"], []).append(row["passage"])
    return {name: letters(" ".join(sorted(texts[name]))) for name in sorted(texts, key=lambda name: (-counts[name], name))}


def letters(text: str) -> bytes:
    """The text in lower case without ASCII digits and punctuation."""
    return text.lower().encode().translate(_SPACES, _NOT_LETTERS)


class CompressionClassifier:
    """Compares how small each language's dictionary makes a text."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 9, short_level: int = 19) -> None:
        self.packers = {name: (self._packer(content, level), self._packer(content, short_level)) for name, content in dictionaries.items()}

    @staticmethod
    def _packer(content: bytes, level: int) -> zstandard.ZstdCompressor:
        prepared = zstandard.ZstdCompressionDict(content + _ANCHOR, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        prepared.precompute_compress(level=level)
        return zstandard.ZstdCompressor(level=level, dict_data=prepared, write_content_size=False, write_checksum=False, write_dict_id=False)

    def classify(self, text: str | None) -> tuple[str, float]:
        """``(language, score)``; the score is near 1 for a wide margin and 1/languages for none."""
        if not text or not self.packers or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        raw = letters(text)
        short = len(raw) <= SHORT_BYTES
        pieces = [_ANCHOR + raw] if short else [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
        sizes = {name: sum(len(packers[short].compress(p)) for p in pieces) for name, packers in self.packers.items()}
        best = min(sizes, key=sizes.__getitem__)
        unit = 1 + 0.01 * len(raw)
        return best, 1 / sum(math.exp((sizes[best] - size) / unit) for size in sizes.values())


def identify(docs: DataFrame, dictionaries: dict[str, bytes], sure_from: float = 0.6) -> DataFrame:
    """``doc_id, lang_pred, score, sure`` of every row's whole text.

    ``lang_pred`` is the language whose dictionary compresses the text best,
    or ``und`` if the text is null or has no letter. ``sure`` is false where
    the margin is narrow (a score below ``sure_from``). Only the text decides;
    ties go to the first dictionary. Rows are answered one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(shared.value)
        for batch in small_batches(batches):
            found = [classifier.classify(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_arrow(texts, predict, "doc_id long, lang_pred string, score double").withColumn("sure", F.col("score") >= sure_from)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold by the checksum of its id, to hold documents out of training."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))
