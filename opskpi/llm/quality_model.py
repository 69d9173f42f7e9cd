"""A document quality classifier with learned vectors of words and character n-grams.

Words and their n-grams are hashed to a table of vectors. A document's vector is the mean
over all its words' features; a softmax layer on top gives the probability of each label.
Both are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import text_slices

BUCKETS = 1 << 18
DIMENSIONS = 16
# Words kept with their features by each Python worker; at the limit it starts anew.
MAX_CACHED_WORDS = 1_000_000
# A further feature of each word that repeats the word before it.
_AGAIN = b"\x00again"


def word_features(word: bytes) -> list[int]:
    """Buckets of a word and of its runs of 3 and 4 bytes, with marks for its start and end."""
    marked = b"\x02" + word + b"\x03"
    runs = [marked[i : i + n] for n in (3, 4) for i in range(len(marked) - n + 1)]
    return [crc32(r) % BUCKETS for r in (marked, *runs)]


def text_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a whole text and their share of all its features."""
    words = (text or b"").split()
    again = sum(map(eq, words, words[1:]))
    times: dict[bytes, int] = {}
    for word in words:
        times[word] = times.get(word, 0) + 1
    buckets, weights = [crc32(_AGAIN) % BUCKETS], [again * 10]
    for word, n in times.items():
        found = word_features(word)
        buckets += found
        weights += [n] * len(found)
    distinct, place = np.unique(np.array(buckets, np.int32), return_inverse=True)
    sums = np.bincount(place, np.array(weights, np.float64))
    return distinct, (sums / max(1.0, sums.sum())).astype(np.float32)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 5, rate: float = 2.0, seed: int = 1) -> np.ndarray:
    """The trained model as one number for each bucket, and a last one for the layer's offset.

    The output layer is linear in the mean vector, so each feature's vector can be replaced
    by what it adds to the difference between the labels' outputs.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, offset = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            buckets, weights, label = examples[i]
            speed = rate * (1 - step / steps)
            mean = weights @ vectors[buckets]
            outputs = layer @ mean + offset
            error = np.exp(outputs - outputs.max())
            error /= error.sum()
            error[label] -= 1
            # Rare features get a full step too; else only the most frequent would learn.
            vectors[buckets] -= (speed * np.sqrt(weights))[:, None] * (error @ layer)
            layer -= speed * np.outer(error, mean)
            offset -= 0.1 * speed * error
            step += 1
    return np.append(vectors @ (layer[1] - layer[0]), offset[1] - offset[0])


def learn_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", most: int = 3000, id_col: str = "doc_id", text_col: str = "text"
) -> np.ndarray:
    """A model for the 0/1 labels in ``labels``, from a random sample of about ``most`` labelled documents.

    Rows without a label or of unknown documents are left out. Without any, all scores are 0.5.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).where("label in (0, 1)")
    share = min(1.0, most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("binary").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t) for t in batch.column("text").to_pylist()]
            packed = [pa.array([f[i].tobytes() for f in found], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *packed, batch.column("label")], names=["id", "buckets", "weights", "label"])

    # The sample's size is bounded, and so is what is broadcast and what the driver gets.
    read_texts = texts.join(F.broadcast(drawn), "id").select(F.col("id").cast("long"), "text", "label")
    rows = read_texts.mapInArrow(read, "id long, buckets binary, weights binary, label int").collect()
    rows.sort(key=lambda r: (r.id is None, r.id or 0, r.label, bytes(r.buckets)))
    examples = [(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.weights, np.float32), r.label) for r in rows]
    return train(examples) if examples else np.zeros(BUCKETS + 1)


class WordSums(dict):
    """For each word, the sum of its features' numbers and how many they are, found when first asked for."""

    def __init__(self, model: np.ndarray):
        self.model = model

    def __missing__(self, word: bytes) -> complex:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        buckets = word_features(word)
        # As one complex number, so that one sum adds up both.
        self[word] = found = complex(self.model[buckets].sum(), len(buckets))
        return found

    def score(self, text: bytes | None) -> float:
        words = (text or b"").split()
        again = 10 * sum(map(eq, words, words[1:]))
        total = sum(map(self.__getitem__, words), complex(again * self.model[crc32(_AGAIN) % BUCKETS], again))
        output = total.real / max(1.0, total.imag) + self.model[-1]
        return float(1 / (1 + np.exp(-np.clip(output, -50, 50))))


_latest: dict[int, WordSums] = {}


def word_sums(model: np.ndarray) -> WordSums:
    """The sums for a model, kept by the Python worker from task to task until it gets another model."""
    key = crc32(model.tobytes())
    if key not in _latest:
        _latest.clear()
        _latest[key] = WordSums(model)
    return _latest[key]


def quality_score(text: Column, model: np.ndarray, spark) -> Column:
    """The probability of label 1 for each whole text; null and empty texts get the model's offset alone."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = word_sums(shared.value)
        for texts in batches:
            yield pa.array([words.score(t) for part in text_slices(texts) for t in part.to_pylist()], pa.float64())

    return score(text.cast("binary"))
