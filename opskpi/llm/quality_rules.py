"""Quality rules that vote, weighed by how reliable they prove to be.

Each rule votes for or against a document or abstains. No labels are needed: expectation
maximisation over the counts of vote patterns finds how often each rule votes either way on
good and on bad documents, and with that the probability that a document is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..storage import materialize
from .batches import bytes_and_ends, count_by_text, text_slices

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_marks")
_SPACE = b"\t\n\x0b\x0c\r "


def _table(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars)).astype(np.uint8)


_CHARS = 1 - _table(_SPACE + bytes(range(0x80, 0xC0)))  # first bytes of characters other than white space
_SYMBOLS = _table(b"#*$%&|<>")
_CAPITALS = _table(bytes(range(65, 91)))
_MARKS = _table(bytes(c for c in range(33, 127) if not chr(c).isalnum()))


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words inside 3-word windows that occur twice or more, and distinct words."""
    n, last = len(words), dict(zip(words, range(len(words))))
    if n < 4:
        return 0, len(last)
    ids = np.fromiter(map(last.__getitem__, words), np.int64, n)
    pairs = ids[:-1] * n + ids[1:]
    if n >= 1 << 21:  # numbers them anew, so that the product with n stays within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    repeated, hit = times[window] > 1, np.zeros(n, bool)
    for i in range(3):
        hit[i : i + n - 2] |= repeated
    return int(hit.sum()), len(last)


def measure_texts(text: Column) -> Column:
    """Counts of a whole text as a struct of the fields in MEASURES; all 0 for null."""

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def measure(texts: pa.Array) -> pa.Array:
        found: list[list[np.ndarray]] = []
        for part in text_slices(texts):
            rows = []
            for text in part.to_pylist():
                words = (text or b"").split()
                lines = [line for line in (text or b"").split(b"\n") if line and not line.isspace()]
                repeats, distinct = repeated_words(words)
                rows.append((len(words), len(lines) - len(set(lines)), repeats, len(lines), distinct))
            n_words, dup_lines, repeat_words, n_lines, n_distinct = np.array(rows, np.int64).T
            chars, symbols, capitals, marks = (count_by_text(*bytes_and_ends(part), t) for t in (_CHARS, _SYMBOLS, _CAPITALS, _MARKS))
            found.append([n_words, chars, symbols, dup_lines, repeat_words, n_lines, n_distinct, capitals, marks])
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(MEASURES)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))

    return measure(text.cast("binary"))


@dataclass(frozen=True)
class Rule:
    """Votes against a text where ``measure`` lies beyond ``bad`` and for it within ``good``; else abstains.

    It also abstains on texts of fewer than ``min_words`` words, which say too little.
    """

    name: str
    measure: Column
    good: tuple[float, float]
    bad: tuple[float, float]
    min_words: int = 1

    def vote(self) -> Column:
        return (
            F.when((F.col("n_words") < self.min_words) | self.measure.isNull(), 0)
            .when((self.measure < self.bad[0]) | (self.measure > self.bad[1]), -1)
            .when(self.measure.between(*self.good), 1)
            .otherwise(0)
        )


def default_rules() -> list[Rule]:
    """Rules on shares that hardly depend on the language."""
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    most = float("inf")
    return [
        Rule("word_length", share("word_chars", "n_words"), (3.5, 8.0), (2.5, 12.0)),
        Rule("symbols", share("n_symbols", "n_words"), (0, 0.01), (0, 0.1)),
        Rule("repeated_lines", share("n_dup_lines", "n_lines"), (0, 0.1), (0, 0.3), min_words=100),
        Rule("repeated_words", share("n_repeat_words", "n_words"), (0, 0.1), (0, 0.3), min_words=100),
        Rule("variety", share("n_distinct_words", "n_words"), (0.3, 1), (0.1, most), min_words=50),
        Rule("capitals", share("n_capitals", "word_chars"), (0, 0.1), (0, 0.3)),
        Rule("marks", share("n_marks", "word_chars"), (0, 0.08), (0, 0.2)),
    ]


def estimate_votes(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[float, np.ndarray]:
    """Expectation maximisation over vote patterns.

    ``patterns`` has a row of votes (-1, 0, 1) for each pattern. Returns the share of good
    documents and, by class (bad, good), rule and vote + 1, the probability of that vote.
    The first guess, that each vote against a document halves its chance twice, settles which
    class is the good one.
    """
    votes = patterns[:, :, None] == np.array([-1, 0, 1])
    good = 0.95 * 0.25 ** (patterns < 0).sum(1)
    for _ in range(steps):
        weight = np.stack([counts * (1 - good), counts * good])
        prior = np.clip(weight[1].sum() / max(1, counts.sum()), 0.01, 0.99)
        chance = np.einsum("cp,prv->crv", weight, votes) + 1
        chance /= chance.sum(2, keepdims=True)
        odds = np.log(prior / (1 - prior)) + np.einsum("prv,rv->p", votes, np.log(chance[1] / chance[0]))
        before, good = good, 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
    return float(prior), chance


def quality_probability(measured: DataFrame, rules: list[Rule]) -> Column:
    """The probability that a document is good, by its votes; learned from all rows of ``measured``.

    The driver sees one count for each vote pattern: at most 3 to the number of rules.
    """
    names = [r.name for r in rules]
    rows = measured.select(*(r.vote().alias(r.name) for r in rules)).groupBy(*names).count().collect()
    patterns = np.array([r[:-1] for r in rows], np.int64).reshape(-1, len(rules))
    prior, chance = estimate_votes(patterns, np.array([r[-1] for r in rows], np.float64))
    odds = F.lit(float(np.log(prior / (1 - prior))))
    for rule, (against, none, in_favour) in zip(rules, np.log(chance[1] / chance[0]).tolist()):
        vote = rule.vote()
        odds = odds + F.when(vote == -1, against).when(vote == 1, in_favour).otherwise(none)
    return 1 / (1 + F.exp(-odds))


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[Rule] | None = None, keep_from: float = 0.5
) -> DataFrame:
    """One row for each row of ``docs``: its id, the counts in MEASURES, base_failed, quality and kept.

    base_failed marks texts of fewer than 50 words or with over half their words in repeated
    3-word windows; they are never kept. Others are kept if ``quality``, the probability that
    the document is good, is ``keep_from`` or more. Null and empty texts have no words.
    """
    rules = default_rules() if rules is None else rules
    texts = docs.select(docs[id_col].alias(id_col), measure_texts(docs[text_col]).alias("measures"))
    measured = materialize(texts.select(id_col, "measures.*"), docs.sparkSession, "quality_measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("quality", quality_probability(measured, rules))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from))
    )
