"""Byte-level BPE encoding and decoding of a corpus, each distinct word encoded once.

1. Documents are cut into words; a block of documents keeps its words' positions
   as word numbers, and each distinct word once.
2. The blocks' distinct words are dealt out by hash, so that all copies of a word
   meet in one task, which encodes it once.
3. The ids go back to the blocks, and each document is put together by position.

Only distinct words per block are shuffled, so the commonest word costs one row's
worth a block however often it occurs.
"""

from __future__ import annotations

import base64
import functools
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.llm.staging import staged_by

#: How the rank files' vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters in a block.
BLOCK_CHARS = 1 << 24
#: Documents put together at once.
DOCUMENTS = 500
_ADJACENT_SPACES = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str) -> bytes:
    """The rank file at ``path``; about 1 MB, so it may travel with the tasks."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(2)
def _tokens(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@functools.lru_cache(2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_tokens(ranks), special_tokens={})


def split_words(text: str) -> list[str]:
    """Cut a text at single spaces between other characters; all parts but the first have lost their space.

    The split pattern always starts a new match at such a space, so the parts
    can be encoded apart.
    """
    return _SINGLE_SPACE.split(text) if _ADJACENT_SPACES.search(text) else text.split(" ")


def _pack(values: np.ndarray) -> bytes:
    """Compress integers, one byte plane after another."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class _Block:
    """Documents whose words are numbered in order of appearance."""

    def __init__(self) -> None:
        self.ids: list = []
        self.sizes: list[int] = []
        self.codes: list[np.ndarray] = []
        self.chars = 0
        number = count().__next__
        # The first word of a text has no space before it, so it is another word.
        self.first: defaultdict[str, int] = defaultdict(number)
        self.later: defaultdict[str, int] = defaultdict(number)

    def add(self, key, text: str) -> None:
        first, *later = split_words(text)
        codes = np.empty(1 + len(later), np.uint32)
        codes[0] = self.first[first]
        codes[1:] = np.fromiter(map(self.later.__getitem__, later), np.uint32, len(later))
        self.ids.append(key)
        self.sizes.append(len(codes))
        self.codes.append(codes)
        self.chars += len(text) + 1

    def row(self, block: int, parts: int) -> dict:
        words: list[bytes] = [b""] * (len(self.first) + len(self.later))
        for word, code in self.first.items():
            words[code] = word.encode()
        for word, code in self.later.items():
            words[code] = b" " + word.encode()
        part = np.fromiter((zlib.crc32(w) % parts for w in words), np.uint32, len(words))
        order = np.argsort(part, kind="stable")
        ends = np.cumsum(np.bincount(part, minlength=parts))
        packed = []
        for own in np.split(order, ends[:-1]):
            mine = [words[i] for i in own]
            lengths = np.fromiter(map(len, mine), np.uint32, len(mine))
            packed.append({"lengths": _pack(lengths), "bytes": zstandard.compress(b"".join(mine), 1)})
        return {
            "block": block,
            "ids": self.ids,
            "sizes": self.sizes,
            "codes": _pack(np.concatenate(self.codes)),
            "part_of": _pack(part),
            "words": packed,
        }


def _blocks(parts: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId() << 32
        block, done = _Block(), 0
        for batch in batches:
            for key, text in zip(batch["id"].astype(object).where(batch["id"].notna(), None), batch["text"], strict=True):
                block.add(key, text)
                if block.chars >= BLOCK_CHARS:
                    yield pd.DataFrame([block.row(task + done, parts)])
                    block, done = _Block(), done + 1
        if block.ids:
            yield pd.DataFrame([block.row(task + done, parts)])

    return run


def _encode_words(encode: Callable[[list[bytes]], list[bytes]]):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        known: dict[bytes, bytes] = {}
        sizes, ids = [], []
        for lengths, data in zip(rows["lengths"], rows["bytes"], strict=True):
            ends = np.cumsum(_unpack(lengths, np.uint32)).tolist()
            text = zstandard.decompress(data)
            words = [text[a:b] for a, b in zip([0, *ends], ends)]
            new = [word for word in words if word not in known]
            known.update(zip(new, encode(new), strict=True))
            found = [known[word] for word in words]
            sizes.append(_pack(np.fromiter(map(len, found), np.uint32, len(found)) // np.uint32(4)))
            ids.append(_pack(np.frombuffer(b"".join(found), np.uint32)))
        return pd.DataFrame({"block": rows["block"], "part": rows["part"], "sizes": sizes, "ids": ids})

    return run


def _encode_bytes(ranks: bytes, words: list[bytes]) -> list[bytes]:
    encode = _encoding(ranks).encode_ordinary
    return [np.array(encode(word.decode()), np.uint32).tobytes() for word in words]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def block_tokens(batch: pa.RecordBatch, i: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Row ``i`` of ``encoded_blocks``, some documents at a time: their ids, where each one's tokens start and end, the tokens."""
    encoded = sorted(batch.column("encoded")[i].as_py(), key=lambda x: x["part"])
    sizes = np.concatenate([_unpack(x["sizes"], np.uint32) for x in encoded]).astype(np.int64)
    ids = np.concatenate([_unpack(x["ids"], np.uint32) for x in encoded])
    # Words came back in order of their part; put them in order of their number.
    order = np.argsort(_unpack(batch.column("part_of")[i].as_py(), np.uint32), kind="stable")
    size, start = np.empty_like(sizes), np.empty_like(sizes)
    size[order], start[order] = sizes, np.cumsum(sizes) - sizes
    codes = _unpack(batch.column("codes")[i].as_py(), np.uint32)
    ends, keys = np.cumsum([0, *batch.column("sizes")[i].as_py()]), batch.column("ids")[i].values
    for at in range(0, len(keys), DOCUMENTS):
        bounds = ends[at : at + DOCUMENTS + 1]
        own = codes[bounds[0] : bounds[-1]]
        tokens = ids[_ranges(start[own], size[own])]
        yield keys.slice(at, DOCUMENTS), np.concatenate([[0], np.cumsum(size[own])])[bounds - bounds[0]], tokens


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            for keys, offsets, tokens in block_tokens(batch, i):
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens.view(np.int32)))
                yield pa.RecordBatch.from_arrays([keys, lists], ["id", "tokens"])


def encoded_blocks(texts: DataFrame, encode: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """Blocks of documents, each with the ids of its words; ``block_tokens`` puts the documents together.

    Takes ``id, text`` without null texts.  Blocks hold the rows of one partition
    in their order, and rise with it in number.  ``encode`` gives the ids of
    words, as 32-bit integers; a word keeps the space before it.
    """
    key = texts.schema["id"].dataType.simpleString()
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = (
        f"block long, ids array<{key}>, sizes array<int>, codes binary, part_of binary, "
        "words array<struct<lengths: binary, bytes: binary>>"
    )
    blocks = staged_by(texts.mapInPandas(_blocks(parts), schema), "word_blocks", "block", parts)
    words = blocks.select("block", F.posexplode("words").alias("part", "word")).select("block", "part", "word.*")
    encoded = words.groupBy("part").applyInPandas(_encode_words(encode), "block long, part int, sizes binary, ids binary")
    encoded = encoded.groupBy("block").agg(F.collect_list(F.struct("part", "sizes", "ids")).alias("encoded"))
    return blocks.drop("words").join(encoded, "block")


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each whole text, without special tokens: ``id, tokens``.

    Null and empty texts have no ids.  Every row is encoded by itself, also
    rows that share an id or have none.  Other columns are not read, and an
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    key = texts.schema["id"].dataType.simpleString()
    return encoded_blocks(texts, partial(_encode_bytes, ranks)).mapInArrow(_reassemble, f"id {key}, tokens array<int>")


def decode_tokens(tokens: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for, looked up in the table of the vocabulary's tokens.

    The table is one constant of the query.  Latin-1 strings stand in for bytes,
    as only strings can be joined.
    """
    known = _tokens(ranks)
    table = [""] * (max(known.values(), default=-1) + 1)
    for token, rank in known.items():
        table[rank] = token.decode("latin-1")
    between = "\u0100"  # no byte's character
    found = F.transform(tokens, lambda t: F.get(F.split(F.lit(between.join(table)), between), t))
    return F.encode(F.array_join(found, ""), "ISO-8859-1")
