"""Writing a corpus as packed token ids, in order of document id, and reading it back.

The files are a Parquet table of segments.  A segment holds the ids of about a
million tokens of consecutive documents in the coding of ``packed_ids``, and the
documents' ids and lengths; segments are numbered in the order of the documents.
Texts are encoded word by word, and each Python worker remembers the words that it
has met, up to a fixed number.  So a task holds one segment and those words,
however large the corpus is.  Spark commits a task's files as a whole, so a lost or
repeated task leaves no partial ones.
"""

from __future__ import annotations

import functools
import os
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotestream.llm.packed_ids import pack_ids, unpack_ids
from quotestream.llm.staging import small_batches

SEGMENT_TOKENS = 1 << 20
#: Words that a worker remembers, at about 150 bytes each.
KNOWN_WORDS = 1 << 20
#: Bytes of text that are encoded at once.
PORTION = 1 << 21
#: Stands between words that are encoded together; one token that no other text gives.
_MARK = "\x01"
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_LOWER = bytes.maketrans(b"\t\n\v\f\r" + string.ascii_uppercase.encode(), b"     " + string.ascii_lowercase.encode())
#: A letter and the punctuation or digit after it.
_WORD_END = r"([A-Za-z])([!-@\[-`{-~])"


class _Words:
    """The ids of words, each encoded when it is first met.

    For tokenizers that drop white space and never join what it separates: a
    text's ids are then those of its words.
    """

    def __init__(self, tokenizer: str, most: int = KNOWN_WORDS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs tasks side by side
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer), most
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        (self.mark,) = self._encode(_MARK)
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        # Fewer words differ without capitals and without the punctuation after them, if those make no difference.
        self.lower = normalizer is not None and normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        after = string.punctuation + string.digits
        self.cut = cutter is not None and all(cutter.pre_tokenize_str(f"a{c}a")[0][1] == (0, 1) for c in after)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.last[[token for text, token in vocabulary.items() if text.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.sizes, self.starts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and all the ids."""
        if len(words) == 1:
            ids = self._encode(words[0])
            return np.array([len(ids)]), ids
        if words[0].isalpha():
            ids = self._encode(" ".join(words))
            ends = np.flatnonzero(self.last[ids])
            if len(ends) == len(words):
                return np.diff(ends, prepend=-1), ids
        ids = self._encode(f" {_MARK} ".join([*words, ""]))
        marks = np.flatnonzero(ids == self.mark)
        return np.diff(marks, prepend=-1) - 1, np.delete(ids, marks)

    def _learn(self, words: list[str]) -> None:
        letters = [word for word in words if word.isalpha()]
        others = [word for word in words if not word.isalpha() and _MARK not in word]
        groups = [some[at : at + 5000] for some in (letters, others) for at in range(0, len(some), 5000)]
        groups += [[word] for word in words if _MARK in word]
        sizes, ids = zip(*map(self._encode_words, groups), strict=True)
        self.codes.update(zip((word for group in groups for word in group), range(len(self.codes), len(self.codes) + len(words)), strict=True))
        self.sizes, self.ids = np.concatenate([self.sizes, *sizes]), np.concatenate([self.ids, *ids])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _plain(self, text: str) -> str:
        data = text.encode()
        if self.lower:
            lower = data.translate(_LOWER).decode()
            # Some letters join the accent after them only as small ones.
            if text.isascii() or unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lower):
                return lower
        return data.translate(_SPACES).decode()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids start and end, and the ids."""
        plain = pa.array(map(self._plain, texts), pa.large_string())
        if self.cut:
            plain = pc.replace_substring_regex(plain, _WORD_END, r"\1 \2")
        words = pc.split_pattern(plain, " ")
        found = words.values.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.codes) + len(distinct) > self.most:
            self._forget()
        if new := [word for word in distinct if word not in self.codes]:
            self._learn(new)
        codes = np.fromiter(map(self.codes.__getitem__, distinct), np.int64, len(distinct))[found.indices.to_numpy()]
        sizes = self.sizes[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[codes] - ends[:-1], sizes)]
        return ends[words.offsets.to_numpy()], ids


@functools.lru_cache(1)
def _known(tokenizer: str) -> _Words:
    """The words that all tasks of a worker share."""
    return _Words(tokenizer)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of consecutive documents, a few at a time."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)) // PORTION
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            some = batch.slice(start, end - start)
            yield some.column("id"), some.column("text").to_pylist()


def _list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _segments(tokenizer: str, end: int, size: int = SEGMENT_TOKENS):
    def row(segment: int, held: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, sizes, tokens = zip(*held, strict=True)
        data = np.concatenate(tokens)
        fields = {
            "segment": pa.array([segment], pa.int64()),
            "n_tokens": pa.array([len(data)], pa.int64()),
            "ids": _list(pa.concat_arrays(ids)),
            "sizes": _list(pa.array(np.concatenate(sizes), pa.int32())),
            "packed": pa.array([pack_ids(data)], pa.binary()),
        }
        return pa.RecordBatch.from_arrays(list(fields.values()), list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Partitions are in order of the documents, and so are their numbers.
        segment, held = TaskContext.get().partitionId() << 32, []
        for ids, texts in _portions(batches):
            offsets, tokens = _known(tokenizer).encode(texts)
            held.append((ids, np.diff(offsets) + 1, np.insert(tokens, offsets[1:], end)))
            if sum(len(x[2]) for x in held) >= size:
                yield row(segment, held)
                segment, held = segment + 1, []
        if held:
            yield row(segment, held)

    return run


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode each whole text, append ``end_id``, and write all ids to ``path`` in ascending order of document id.

    ``tokenizer`` is the JSON text of a tokenizer that drops white space.  Null
    and empty texts give the end id only.  Null ids come first, rows that share
    an id are in order of their text, and an empty table writes no segments.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The hash also spreads rows that share an id.
    order = ("id", F.xxhash64("text"))
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    key = texts.schema["id"].dataType.simpleString()
    schema = f"segment long, n_tokens long, ids array<{key}>, sizes array<int>, packed binary"
    with small_batches(docs.sparkSession):
        ordered.mapInArrow(_segments(tokenizer, end_id), schema).write.parquet(path)


def _unpack(as_bytes: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                tokens = unpack_ids(batch.column("packed")[i].as_py())
                ends = np.concatenate([[0], np.cumsum(batch.column("sizes")[i].values.to_numpy())])
                if as_bytes:
                    bounds = pa.py_buffer((ends * 4).astype(np.int32))
                    lists = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, bounds, pa.py_buffer(tokens.astype("<u4"))])
                else:
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens.view(np.int32)))
                start = pa.array(ends[:-1] + batch.column("start")[i].as_py(), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values, start, lists], ["id", "start", "tokens"])

    return run


def read_token_files(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """The documents in the files at ``path``: ``id``, ``start`` (tokens of all documents before it), ``tokens``.

    ``as_bytes`` gives a document's tokens as little-endian unsigned 32-bit
    integers in one binary value, for checksums and for arrays in memory.
    """
    segments = spark.read.parquet(path)
    # One small row for about a million tokens.
    before = F.sum("n_tokens").over(Window.orderBy("segment")) - F.col("n_tokens")
    starts = segments.select("segment", before.alias("start"))
    key = segments.schema["ids"].dataType.elementType.simpleString()
    kind = "binary" if as_bytes else "array<int>"
    return segments.join(F.broadcast(starts), "segment").mapInArrow(_unpack(as_bytes), f"id {key}, start long, tokens {kind}")
