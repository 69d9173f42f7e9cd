"""Phrases whose words stand together far more often than their own frequencies suggest.

Frequent phrases are mined from a sample first. One pass over all texts then counts the phrases
that the sample proposes and their border: every phrase that isn't among them though its
beginning and its end are. If one on the border proves frequent, longer phrases may have been
missed, and another pass counts just those that it opens up, until none does. So the counts are
exact whatever the sample holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import materialize
from .batches import batch_slices, bytes_and_ends

LONGEST = 5
# Bits of the set of frequent phrases that tasks hold. More phrases make it less selective, never wrong.
SET_BITS = 1 << 26
_SLICE_BYTES = 1_500_000
_COUNTS = "lang string, phrase binary, n long"
_SIGN, _BLANK = 1, 2
# What each byte is: a sign that ends a piece, a blank, or part of a word.
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _SIGN
_KINDS[list(b" \t")] = _BLANK
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_BYTE_CODES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ codes >> np.uint64(29)


class Words:
    """The words of some texts in a row: where they stand, 64-bit codes, and how many follow in the same piece."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        self.data = _LOWER[data]
        kinds = _KINDS[data]
        inside = np.concatenate([[False], kinds == 0, [False]])
        first = np.zeros(len(data) + 1, bool)
        first[ends] = True  # a new text begins a new word and a new piece
        starts = inside[1:] & (~inside[:-1] | first)
        stops = inside[:-1] & (~inside[1:] | first)
        self.starts, self.stops = np.flatnonzero(starts), np.flatnonzero(stops)
        pieces = np.cumsum(np.concatenate([[0], kinds == _SIGN]) + first)[self.starts]
        self.text = np.searchsorted(ends, self.starts, "right") - 1
        # Codes of all beginnings of the data; the difference of two belongs to the bytes between.
        sums = _powers(_STEP, len(data))
        sums[1:] = sums[:-1] * _BYTE_CODES[self.data]
        sums[0] = 0
        np.cumsum(sums, out=sums)
        self.codes = _mixed((sums[self.stops] - sums[self.starts]) * _powers(_BACK, len(data))[self.starts])
        n = len(self.starts)
        last = np.searchsorted(pieces, pieces, "right")
        self.left = last - np.arange(n)

    def phrase_codes(self, seeds: np.ndarray) -> list[np.ndarray]:
        """For 1 to LONGEST words, the code of the phrase that begins at each word; past the piece's end they mean nothing."""
        codes = [_mixed(self.codes + seeds)]
        for k in range(1, LONGEST):
            following = np.concatenate([self.codes[k:], np.zeros(min(k, len(self.codes)), np.uint64)])
            codes.append(_mixed(codes[-1] * _STEP + following))
        return codes

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The texts of phrases of ``size`` words, joined by single blanks."""
        columns = [_slices(self.data, self.starts[at + k], self.stops[at + k]) for k in range(size)]
        return columns[0] if size == 1 else pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.binary()))


def _slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    sizes = stops - starts
    ends = np.concatenate([[0], np.cumsum(sizes)])
    taken = data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(taken)])


def _seed(lang: str) -> np.uint64:
    from xxhash import xxh64_intdigest

    return np.uint64(xxh64_intdigest(lang.encode("utf-8", "replace")))


def in_bit_set(bits: np.ndarray | None, codes: np.ndarray) -> np.ndarray:
    """Which codes have their highest bits marked in a set of SET_BITS bits."""
    if bits is None:
        return np.zeros(len(codes), bool)
    place = codes >> np.uint64(64 - SET_BITS.bit_length() + 1)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
    """Bytes, ends and languages of some texts; very long ones are cut behind a sign, where no phrase goes on."""
    for batch in batch_slices(batches, "text", _SLICE_BYTES):
        data, ends = bytes_and_ends(batch.column("text"))
        langs = batch.column("lang").to_pylist()
        if len(data) <= 2 * _SLICE_BYTES:
            yield data, ends, langs
            continue
        for i, lang in enumerate(langs):
            at = ends[i]
            while at < ends[i + 1]:
                signs = np.flatnonzero(_KINDS[data[at + _SLICE_BYTES : ends[i + 1]]] == _SIGN)
                to = at + _SLICE_BYTES + signs[0] + 1 if len(signs) else ends[i + 1]
                yield data[at:to], np.array([0, to - at]), [lang]
                at = to


def _count(texts: DataFrame, known: object | None, before: object | None, all_phrases: bool = False) -> DataFrame:
    """Counts per language of phrases whose beginning and end are in the set ``known``, but weren't both in ``before``.

    Single words count unless there was a set before, and so do all words together, as the empty
    phrase. With ``all_phrases`` everything counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, then = known and known.value, before and before.value
        for data, ends, langs in _parts(batches):
            words = Words(data, ends)
            if not len(words.codes):
                continue
            names, place = np.unique(np.array(langs, object), return_inverse=True)
            owner = place[words.text]
            codes = words.phrase_codes(np.array([_seed(n) for n in names], np.uint64)[owner])
            if then is None:
                columns = [pa.array(names, pa.string()), pa.array([b""] * len(names), pa.binary()), pa.array(np.bincount(owner, minlength=len(names)))]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])
            for size in range(1, LONGEST + 1):
                at = np.flatnonzero(words.left >= size)
                if size > 1 and not all_phrases:
                    # The end's code starts from its own first word.
                    start, end = codes[size - 2][at], codes[size - 2][at + 1]
                    wanted = in_bit_set(now, start) & in_bit_set(now, end)
                    if then is not None:
                        wanted &= ~(in_bit_set(then, start) & in_bit_set(then, end))
                    at = at[wanted]
                elif then is not None:
                    continue
                _, first, times = np.unique(codes[size - 1][at], return_index=True, return_counts=True)
                found = at[first]
                columns = [pa.array(names, pa.string()).take(pa.array(owner[found])), words.phrases(found, size), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])

    return texts.mapInArrow(count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _size(phrase: str) -> Column:
    """How many words a phrase has."""
    return F.when(F.length(phrase) > 0, F.regexp_count(F.col(phrase).cast("string"), F.lit(" ")) + 1).otherwise(0)


def _phrase_set(phrases: DataFrame) -> np.ndarray:
    """A bit set of phrases with fewer than LONGEST words; its size is fixed, whatever they are."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = bytes_and_ends(batch.column("phrase"))
            words = Words(data, ends)
            names, place = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            codes = words.phrase_codes(np.array([_seed(n) for n in names], np.uint64)[place[words.text]])
            starts = np.flatnonzero(np.diff(words.text, prepend=-1))
            code = np.stack(codes)[words.left[starts] - 1, starts]
            at = (code >> np.uint64(64 - SET_BITS.bit_length() + 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(np.int64(1) << (at & 63))], names=["slot", "bits"])

    short = phrases.where(_size("phrase").between(1, LONGEST - 1)).select("lang", "phrase")
    rows = short.mapInArrow(places, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(SET_BITS // 64, np.int64)
    table[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy()
    return table.view(np.uint8)


def frequent_phrases(docs: DataFrame, least: int = 100, sample_share: float = 0.1, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All phrases of 1 to LONGEST words that occur ``least`` times or more in a language: lang, phrase, n.

    The empty phrase stands for all words of the language.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and these into words
    at blanks and tabs. Occurrences may overlap, and repeated rows count each time. Null texts
    are empty; those without a language count under ``und``. ``sample_share`` changes only the
    number of passes, never the result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"), docs[text_col].cast("binary").alias("text"))
    # A lower bar in the sample lets few phrases slip through it.
    bar = max(2, int(0.4 * least * sample_share))
    proposed = _count(texts.sample(sample_share, 11), None, None, all_phrases=True).where(F.col("n") >= bar)
    known = _phrase_set(materialize(proposed, spark, "proposed_phrases"))
    shared, before, found = spark.sparkContext.broadcast(known), None, None
    while True:
        counted = materialize(_count(texts, shared, before).where(F.col("n") >= least), spark, "frequent_phrases")
        found = counted if found is None else found.unionByName(counted)
        grown = known | _phrase_set(counted)
        if (grown == known).all():
            break
        known, before, shared = grown, shared, spark.sparkContext.broadcast(grown)
    return found


def _cuts(phrase: Column) -> Column:
    """For each way to cut a phrase in two: k, the first k words, and the rest."""
    words = F.split(phrase.cast("string"), " ")
    joined = lambda start, n: F.array_join(F.slice(words, start, n), " ").cast("binary")
    return F.transform(
        F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(k.alias("k"), joined(F.lit(1), k).alias("first"), joined(k + 1, F.size(words) - k).alias("rest"))
    )


def collocations(
    docs: DataFrame, least: int = 100, most: int = 2000, whole_share: int = 100, sample_share: float = 0.1, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase that occurs a times, cut into parts that occur l and r times among all n words, scores
    1000 * a * n / (l * r), rounded down; its lowest-scoring cut counts, the first of equal ones.
    Phrases are left out if a longer one that holds them occurs in at least ``whole_share`` percent
    of their places. Equal scores are ranked by a, then by the phrase's bytes. Texts are read as in
    :func:`frequent_phrases`; an empty table gives no rows.
    """
    spark = docs.sparkSession
    found = materialize(frequent_phrases(docs, least, sample_share, text_col, lang_col), spark, "phrases")
    totals = found.where(_size("phrase") == 0).select("lang", "n")
    longer = found.where(_size("phrase") > 1)
    parts = found.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cut = longer.select("lang", "phrase", F.col("n").alias("a"), F.inline(_cuts(F.col("phrase"))))
    cut = cut.join(parts.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"])
    cut = cut.join(parts.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"]).join(totals, "lang")
    whole = lambda name: F.col(name).cast("decimal(38,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(38,0)") * whole("a") * whole("n"), whole("l") * whole("r")).cast("long")
    scored = cut.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    # A phrase inside a longer one is also inside one that has just one word more, which is as frequent at least.
    words = F.split(F.col("phrase").cast("string"), " ")
    ends = F.array(*(F.array_join(F.slice(words, i, F.size(words) - 1), " ").cast("binary") for i in (1, 2)))
    inside = longer.where(_size("phrase") > 2).select("lang", F.explode(ends).alias("phrase"), F.col("n").alias("within"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.expr(f"within is null or 100 * within < {int(whole_share)} * a"))
    order = [F.col("best.score").desc(), F.col("a").desc(), F.col("phrase")]
    # First the highest of each part of a language, so that no task gets all its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(512))
    drawn = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= most)
    ranked = drawn.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", F.col("phrase").cast("string").alias("phrase"), "a", "best.l", "best.r", "n", "best.score")

