"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every
passage is encoded, gated attention learns which passages tell the label, and
the weighted passage representation is classified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.batches import map_arrow, text_chunks
from riverbed.llm.hashing import STEP, U64, WHITE_SPACE, mix, split_words

PASSAGE_WORDS = 40
#: Most labelled documents that training takes.
TRAINING_DOCUMENTS = 6000
HIDDEN, ATTENTION = 16, 8

#: Each ASCII punctuation mark is a class of its own, then letters, digits and spaces.
_PUNCTUATION = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
_CLASS = np.full(256, len(_PUNCTUATION), np.int64)
_CLASS[_PUNCTUATION] = np.arange(len(_PUNCTUATION))
_CLASS[ord("A") : ord("Z") + 1] = len(_PUNCTUATION) + 1
_CLASS[ord("0") : ord("9") + 1] = len(_PUNCTUATION) + 2
_CLASS[ord(" ")] = len(_PUNCTUATION) + 3
_CLASS[ord("\n")] = len(_PUNCTUATION) + 4
_CLASS[0x80:] = len(_PUNCTUATION) + 5
_CLASSES = len(_PUNCTUATION) + 6
FEATURES = _CLASSES + 4


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages of concatenated texts, and each text's first row.

    A passage is ``PASSAGE_WORDS`` words; a text without words is one passage.
    Features are shares of character classes and of repeated words.
    """
    words = split_words(data, offsets, WHITE_SPACE, fold_case=True)
    counts = np.diff(words.offsets)
    bags = np.concatenate(([0], np.cumsum(np.maximum(1, -(-counts // PASSAGE_WORDS)))))
    document = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(document)) - words.offsets[document]
    passage = bags[document] + nth // PASSAGE_WORDS
    starts = np.zeros(bags[-1], np.int64)
    starts[passage[nth % PASSAGE_WORDS == 0]] = words.starts[nth % PASSAGE_WORDS == 0]
    starts[bags[:-1]] = offsets[:-1]
    lengths = np.diff(np.append(starts, len(data)))
    classes = np.bincount(np.repeat(np.arange(bags[-1]) * _CLASSES, lengths) + _CLASS[data], minlength=bags[-1] * _CLASSES)
    rows = np.zeros((bags[-1], FEATURES), np.float32)
    rows[:, :_CLASSES] = np.sqrt(classes.reshape(-1, _CLASSES) / np.maximum(lengths, 1)[:, None])
    size = np.maximum(np.bincount(passage, minlength=bags[-1]), 1)
    again = (words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1])
    rows[:, _CLASSES] = np.bincount(passage[1:][again], minlength=bags[-1]) / size
    keys = mix(words.hashes + passage.astype(U64) * STEP)
    order = np.argsort(keys)
    twice = keys[order][1:] == keys[order][:-1]
    rows[:, _CLASSES + 1] = np.bincount(passage[order][1:][twice], minlength=bags[-1]) / size
    rows[:, _CLASSES + 2] = np.log1p(lengths / size) / 4
    rows[:, _CLASSES + 3] = size / PASSAGE_WORDS
    return rows, bags


class AttentionModel:
    """Gated attention over encoded passages, with its gradients written out."""

    def __init__(self, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "tanh": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION), "attend": (ATTENTION,), "weigh": (HIDDEN,), "bias": (1,)}
        self.parts = {k: (draw.normal(0, 1 / np.sqrt(s[0]), s) if len(s) > 1 or k in ("attend", "weigh") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def forward(self, rows: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
        p = self.parts
        encoded = np.tanh(rows @ p["encode"] + p["encode_bias"])
        tanh, gate = np.tanh(encoded @ p["tanh"]), 1 / (1 + np.exp(-encoded @ p["gate"]))
        energy = (tanh * gate) @ p["attend"]
        counts = np.diff(bags)
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, bags[:-1]), counts))
        weight /= np.repeat(np.add.reduceat(weight, bags[:-1]), counts)
        bag = np.add.reduceat(weight[:, None] * encoded, bags[:-1])
        score = 1 / (1 + np.exp(-(bag @ p["weigh"] + p["bias"])))
        return {"encoded": encoded, "tanh": tanh, "gate": gate, "weight": weight, "bag": bag, "score": score}

    def gradients(self, rows: np.ndarray, bags: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        p, f, counts = self.parts, self.forward(rows, bags), np.diff(bags)
        error = (f["score"] - labels) * importance
        pull = np.repeat(error, counts)[:, None] * p["weigh"]
        along = (pull * f["encoded"]).sum(axis=1)
        energy = f["weight"] * (along - np.repeat(np.add.reduceat(f["weight"] * along, bags[:-1]), counts))
        tanh = energy[:, None] * p["attend"] * f["gate"] * (1 - f["tanh"] ** 2)
        gate = energy[:, None] * p["attend"] * f["tanh"] * f["gate"] * (1 - f["gate"])
        encoded = (f["weight"][:, None] * pull + tanh @ p["tanh"].T + gate @ p["gate"].T) * (1 - f["encoded"] ** 2)
        return {"encode": rows.T @ encoded, "encode_bias": encoded.sum(axis=0), "tanh": f["encoded"].T @ tanh, "gate": f["encoded"].T @ gate, "attend": (f["tanh"] * f["gate"]).T @ energy, "weigh": f["bag"].T @ error, "bias": np.array([error.sum()])}

    def fit(self, rows: np.ndarray, bags: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02) -> AttentionModel:
        """Adam on the whole sample; both classes count the same in sum."""
        ones = labels.mean()
        importance = np.where(labels > 0, 0.5 / max(ones, 1e-6), 0.5 / max(1 - ones, 1e-6)) / len(labels)
        first, second = ({k: np.zeros_like(v) for k, v in self.parts.items()} for _ in range(2))
        for step in range(1, steps + 1):
            for k, g in self.gradients(rows, bags, labels, importance).items():
                g = g + 1e-4 * self.parts[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.parts[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            yield batch.slice(first, end - first), *passages(data, offsets)


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> AttentionModel:
    """A model from at most ``TRAINING_DOCUMENTS`` labelled documents, chosen by hash.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; rows without either
    are not used, and of several labels for one id the larger counts. Passages
    are encoded in Spark; only their features come to the driver.
    """
    given = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy(F.col("doc_id").cast("long").alias("_labelled")).agg(F.max(label).cast("float").alias("_label"))
    chosen = given.orderBy(F.xxhash64("_labelled"), "_labelled").limit(TRAINING_DOCUMENTS)
    sample = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")).select("text", "_label")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, bags in _bags(batches):
            bytes_of = [rows[a:b].tobytes() for a, b in zip(bags[:-1], bags[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("_label"), pa.array(bytes_of, pa.binary())], ["label", "passages"])

    found = sorted(map_arrow(sample, encode, "label float, passages binary").toLocalIterator(), key=lambda r: (bytes(r["passages"]), r["label"]))
    if not found:
        return AttentionModel()
    rows = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in found]
    return AttentionModel().fit(np.concatenate(rows), np.concatenate(([0], np.cumsum([len(r) for r in rows]))), np.array([r["label"] for r in found], np.float32))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Every row of ``doc_id, text`` with ``score`` from 0 to 1 for its whole text.

    A null or empty text is one empty passage. Rows are scored one by one, so
    repeated ids and further columns do not matter; only the text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, bags in _bags(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.forward(rows, bags)["score"].astype(float))], ["doc_id", "score"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AttentionModel, threshold: float) -> DataFrame:
    """The rows that score at least ``threshold``, with all their columns and order of columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, bags in _bags(batches):
            yield batch.filter(pa.array(shared.value.forward(rows, bags)["score"] >= threshold))

    return map_arrow(docs, keep, docs.schema)
