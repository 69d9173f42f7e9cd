"""Language identification with bit-sliced Bloom filters of letter n-grams.

All languages share one table: each slot has a bit for every language, so that ANDing a few
slots gives at once all languages whose usual n-grams contain the one looked up. A text's
language is the one that knows most of its n-grams, once chance hits are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import batch_slices, text_slices

UNDETERMINED = "und"
# Letters in a row; each takes 21 bits of the n-gram's number.
LENGTH = 3
HASHES = 4
# Text looked at in one go: its n-grams take some fifty times as much memory.
PIECE_BYTES = 1_000_000


@lru_cache(1)
def _letters() -> np.ndarray:
    """By code point: the lower-case form of letters, 0 for all else."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def text_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams as exact numbers, the text that holds each, and the letters of each text.

    What lies between two words counts as a blank; n-grams with a blank inside are left out.
    """
    strings = [t.decode("utf-8", "replace") if t else "" for t in texts.to_pylist()]
    points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[points].astype(np.uint64)
    owner = np.repeat(np.arange(len(strings)), [len(s) + 1 for s in strings])
    n_letters = np.bincount(owner[letters > 0], minlength=len(strings))
    letters, owner = np.concatenate([[np.uint64(0)], letters]), np.concatenate([[0], owner])
    first, middle, last = letters[:-2], letters[1:-1], letters[2:]
    spelled = middle > 0
    grams = first << np.uint64(42) | middle << np.uint64(21) | last
    return grams[spelled], owner[1:-1][spelled], n_letters


def _slots(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """A slot for each hash; ``size`` is a power of 2."""
    mixed = grams * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    step = mixed >> np.uint64(32) | np.uint64(1)
    for i in range(HASHES):
        yield (mixed + np.uint64(i) * step) & np.uint64(size - 1)


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters: ``table`` has 8 languages in each byte of a slot."""

    languages: list[str]
    table: np.ndarray

    @classmethod
    def build(cls, ngrams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(ngrams)
        most = max([64, *(len(g) for g in ngrams.values())])
        size = 1 << int(np.ceil(np.log2(most * HASHES * 2)))
        table = np.zeros((size, -(-len(languages) // 8) or 1), np.uint8)
        for i, language in enumerate(languages):
            for slots in _slots(ngrams[language].astype(np.uint64), size):
                table[slots, i // 8] |= np.uint8(128 >> i % 8)
        return cls(languages, table)

    def known(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, a byte row with the bits of all languages that contain it."""
        found = np.full((len(grams), self.table.shape[1]), 255, np.uint8)
        for slots in _slots(grams, len(self.table)):
            found &= self.table[slots]
        return found

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language, the share of n-grams it knows beyond chance; and the texts' letters."""
        grams, owner, n_letters = text_ngrams(texts)
        known, n = self.known(grams), np.bincount(owner, minlength=len(texts))
        hits = np.zeros((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            hits[:, i] = np.bincount(owner[known[:, i // 8] & (128 >> i % 8) > 0], minlength=len(texts))
        fill = np.unpackbits(self.table, axis=1)[:, : len(self.languages)].mean(0)
        chance = fill**HASHES
        return np.clip((hits / np.maximum(n, 1)[:, None] - chance) / (1 - chance), 0, 1), n_letters


def learn_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_share: float = 1e-4, sample_bytes: int = 20_000_000
) -> LanguageFilters:
    """Filters with the usual n-grams of each language: those that make up ``least_share`` or more of its text.

    This bounds each filter by 1 / ``least_share`` n-grams. Rows without a language or text are
    left out. The n-grams are counted on whole texts of a random sample with about
    ``sample_bytes`` characters for each language.
    """
    labelled = docs.select(docs[lang_col].alias("lang"), docs[text_col].alias("text")).where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.sum(F.length("text")).alias("chars")).collect()
    chance = F.lit(0.0)
    for row in sizes:
        chance = F.when(F.col("lang") == row.lang, sample_bytes / max(1, row.chars)).otherwise(chance)
    # By the text, so that the same rows give the same sample in any order.
    drawn = labelled.where((F.xxhash64("text") % 1_000_000 + 1_000_000) % 1_000_000 < chance * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "text", PIECE_BYTES):
            grams, owner, _ = text_ngrams(batch.column("text"))
            names, codes = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            for i, name in enumerate(names):
                values, times = np.unique(grams[codes[owner] == i], return_counts=True)
                columns = [pa.array([name] * len(values), pa.string()), pa.array(values.astype(np.int64)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    counted = (
        drawn.withColumn("text", F.col("text").cast("binary"))
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .persist()
    )
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    usual = counted.join(F.broadcast(totals), "lang").where(F.col("n") >= least_share * F.col("total")).select("lang", "gram").toPandas()
    counted.unpersist()
    return LanguageFilters.build({lang: g.gram.to_numpy(np.int64) for lang, g in usual.groupby("lang")})


def identify_language(text: Column, filters: LanguageFilters, spark) -> Column:
    """A struct of lang_pred and score for each whole text.

    ``score`` is the share of the text's n-grams that the language knows. Null texts and
    texts without a letter are ``und`` with score 0, and so are all texts if no language was
    learned. Of equal languages, the first by name is taken.
    """
    shared = spark.sparkContext.broadcast(filters)

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        languages = np.array([*shared.value.languages, UNDETERMINED], object)
        for part in text_slices(texts, PIECE_BYTES):
            shares, n_letters = shared.value.shares(part)
            shares = np.column_stack([shares, np.full(len(part), -1.0)])
            best = np.where(n_letters > 0, shares.argmax(1), len(languages) - 1)
            names += languages[best].tolist()
            scores.append(np.maximum(shares[np.arange(len(part)), best], 0))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([[], *scores]))], names=["lang_pred", "score"]
        )

    return identify(text.cast("binary"))
