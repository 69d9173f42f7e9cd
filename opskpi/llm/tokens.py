"""Token files: token ids of whole texts in ORC, in document order.

Files hold a row for each document with its ids as an integer list. ORC run-length encodes
the integers of each stripe, and keeps a row index and a Bloom filter on the document ids:
readers take stripes in parallel and skip those that can't hold a wanted document.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import batch_slices
from .ranks import add_partition_offsets

# Letters whose case and byte form the tokenizer maps one by one, then signs that it takes for one piece.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-/:-@\[-`{-~]*)")
# Bytes of words and ids that a Python worker keeps from task to task; longer words are looked up anew.
TABLE_BYTES = 24_000_000
_LONGEST_KEPT = 40
# Words that show whether a tokenizer takes texts apart in this way.
_SAMPLE_WORDS = ("Überéa.,", "Thing", "a.", "x.%%%", "(")
_TOKEN_COLUMNS = "doc_id long, ids array<int>, n_tokens long, part int, before long"


class WordEncoder:
    """Token ids of whole texts, put together from those of their words.

    Only for tokenizers that drop white space and the case of ASCII letters, where the ids of a
    text are those of its words in a row. Each word of a batch is looked up once in a compact
    table of known words; those that weren't asked for of late leave it when it is full.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        letters = [chr(c) for c in range(0x100) if chr(c).isalpha() and _PLAIN_WORD.fullmatch(chr(c))]
        self.forms = {ord(c): self._pieces_of(c)[0] for c in letters}
        self.signs: dict[str, bytes] = {}
        self.words, self.ids = pa.array([], pa.string()), np.zeros(0, np.int32)
        self.sizes, self.asked, self.turn = np.zeros(0, np.int64), np.zeros(0, np.int64), 0

    def _pieces_of(self, text: str) -> list[str]:
        plain = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]

    def _encoded(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word_ids(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = _PLAIN_WORD.fullmatch(text)
        if not plain or not plain[1]:
            return self._encoded(text)
        ids = array("i", [t.id for t in self.tokenizer.model.tokenize(plain[1].translate(self.forms))]).tobytes()
        if signs := plain[2]:
            if signs not in self.signs:
                if len(self.signs) > 10_000:
                    self.signs.clear()
                self.signs[signs] = self._encoded(signs)
            ids += self.signs[signs]
        return ids

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids in a row, and where those of each of some distinct words start and how many they are."""
        self.turn += 1
        place = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        new = words.filter(pa.array(place < 0))
        packed = list(map(self._word_ids, new.view(pa.binary()).to_pylist()))
        new_sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        self.asked[place[place >= 0]] = self.turn
        ids = np.concatenate([self.ids, np.frombuffer(b"".join(packed), np.int32)])
        sizes = np.concatenate([self.sizes, new_sizes])
        first = np.cumsum(sizes) - sizes
        place = np.where(place < 0, len(self.sizes) + np.cumsum(place < 0) - 1, place)
        self._keep(pa.concat_arrays([self.words, new]), ids, sizes, np.append(self.asked, np.full(len(new), self.turn)))
        return ids, first[place], sizes[place]

    def _keep(self, words: pa.Array, ids: np.ndarray, sizes: np.ndarray, asked: np.ndarray) -> None:
        lengths = pc.binary_length(words).to_numpy()
        kept = lengths <= _LONGEST_KEPT
        if (lengths + 4 * sizes + 20)[kept].sum() > TABLE_BYTES:
            kept &= asked > np.median(asked)
        if not kept.all():
            ids, words = ids[np.repeat(kept, sizes)], words.filter(pa.array(kept))
        self.words, self.ids, self.sizes, self.asked = words, ids, sizes[kept], asked[kept]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, b"").view(pa.string())))
        words = lists.flatten().dictionary_encode()
        ids, first, sizes = self._look_up(words.dictionary)
        place = words.indices.to_numpy()
        n = sizes[place]
        ends = np.concatenate([[0], np.cumsum(n)])
        found = ids[np.repeat(first[place] - ends[:-1], n) + np.arange(ends[-1])]
        return found, np.diff(ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()])


class TextEncoder:
    """Token ids of whole texts, for tokenizers whose tokens hold white space."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        found = [
            np.array(self.tokenizer.encode((text or b"").decode("utf-8", "replace"), add_special_tokens=False).ids, np.int32)
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.zeros(0, np.int32), *found]), np.array([len(f) for f in found], np.int64)


_encoders: dict[int, WordEncoder | TextEncoder] = {}


def text_encoder(tokenizer_json: str) -> WordEncoder | TextEncoder:
    """The encoder for a tokenizer given as JSON text; one for each Python worker."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        by_word = (
            ids(" Ab \n\t cé., ") == ids("ab") + ids("cé.,")
            and tokenizer.normalizer is not None
            and tokenizer.pre_tokenizer is not None
        )
        encoder = WordEncoder(tokenizer) if by_word else TextEncoder(tokenizer)
        if by_word and any(encoder.encode(pa.array([w.encode()]))[0].tolist() != ids(w) for w in _SAMPLE_WORDS):
            encoder = TextEncoder(tokenizer)
        _encoders[key] = encoder
    return _encoders[key]


def _encode_partition(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, part, total = text_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
    for batch in batch_slices(batches, "text"):
        found, sizes = encoder.encode(batch.column("text"))
        ids = pa.array(np.insert(found, np.cumsum(sizes), end_id))
        sizes += 1
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
        before = total + offsets[:-1]
        total += int(offsets[-1])
        columns = [batch.column("doc_id"), ids, pa.array(sizes), pa.array(np.full(len(sizes), part, np.int32)), pa.array(before)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "n_tokens", "part", "before"])


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encodes every whole text and writes the ids to a new folder ``path`` in ascending document order.

    ``end_id`` closes each document; a null or empty text has that id alone. Documents
    without an id come first; rows that share an id stand together, ordered by a hash of the
    text. Other columns of ``docs`` aren't written. An empty table gives a folder with no rows.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("binary").alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    encoded = ranged.mapInArrow(lambda b: _encode_partition(b, tokenizer_json, end_id), _TOKEN_COLUMNS)
    (
        encoded.write.option("compression", "zstd")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", 1000)
        .option("orc.stripe.size", 64 << 20)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (ids of all documents before it), n_tokens and ids."""
    files = spark.read.schema(_TOKEN_COLUMNS).orc(path)
    return add_partition_offsets(files, "n_tokens").select("doc_id", F.col("before").alias("start"), "n_tokens", "ids")


def find_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The ids of some documents; stripes whose index or Bloom filter excludes them aren't read."""
    return spark.read.schema(_TOKEN_COLUMNS).orc(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "ids")


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of a list of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def crc32(lists: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")
        ends = lists.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return crc32(ids)
