"""Ranked search: the texts that best match each of many items, by the words they share.

A text scores ``weight * impact`` for each term of an item, summed.  The weight
falls with the number of texts that hold the term; the impact grows with the
term's count in the text and falls with the text's length.  Both are whole
numbers, so that equal texts have equal scores on every machine.

Items are cut into tiles with a vocabulary of their own, texts into tiles of a
few hundred.  The scores of two tiles are one dense matrix product in float64.
A tile's vocabulary is bounded, so every partial sum stays below 2**53 and is
exact; sums over several vocabularies are 64-bit integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A term is a run of ASCII digits and letters and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same rule for UTF-8 bytes: lower case, and a space for whatever separates terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Terms of the items that one pass over the texts searches for, repeats included.
PASS_TERMS = 1 << 20
#: Items in a tile, and terms in one matrix product.
TILE_ITEMS, TILE_TERMS = 64, 4096
#: The largest weight times the largest impact, TILE_TERMS times, is below 2**53.
MAX_IMPACT = 1_000_000


def _passes(items: DataFrame) -> Iterator[list]:
    """Items with their distinct terms, so many at a time that their terms stay bounded."""
    lower = F.translate("text", UPPER, LOWER)
    terms = F.array_distinct(F.regexp_extract_all(F.coalesce(lower, F.lit("")), F.lit(TERM), F.lit(0)))
    found = items.select("item_id", F.explode(terms).alias("term")).distinct()
    listed, size = [], 0
    for row in found.groupBy("item_id").agg(F.sort_array(F.collect_list("term")).alias("terms")).toLocalIterator():
        if listed and size + len(row.terms) > PASS_TERMS:
            yield listed
            listed, size = [], 0
        listed.append(row)
        size += len(row.terms)
    if listed:
        yield listed


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per text: ``id``, its number of terms ``n``, and where and how often it holds the vocabulary's."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").translate(_TERM_BYTES).split()
                held = [(vocabulary[w], c) for w, c in Counter(words).items() if w in vocabulary]
                lengths.append(len(words))
                terms.append([t for t, _ in held])
                counts.append([c for _, c in held])
            columns = [batch.column("id"), lengths, pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) if c is lengths else c for c in columns], ["id", "n", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    return texts.mapInArrow(count, "id long, n long, terms array<int>, counts array<long>")


def tiles(items: list, vocabulary: dict[str, int], weights: np.ndarray) -> list[tuple[np.ndarray, list]]:
    """Items by tiles: the places of the tile's items, and its vocabularies with their dense weights."""
    cut = []
    for start in range(0, len(items), TILE_ITEMS):
        part = items[start : start + TILE_ITEMS]
        rows = np.repeat(np.arange(len(part)), [len(i.terms) for i in part])
        terms = np.array([vocabulary[t] for i in part for t in i.terms])
        own, column = np.unique(terms, return_inverse=True)
        blocks = []
        for low in range(0, len(own), TILE_TERMS):
            block = own[low : low + TILE_TERMS]
            inside = (column >= low) & (column < low + TILE_TERMS)
            dense = np.zeros((len(part), len(block)))
            dense[rows[inside], column[inside] - low] = weights[terms[inside]]
            blocks.append((block, dense))
        cut.append((np.arange(start, start + len(part)), blocks))
    return cut


def best(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's ``k`` highest scores, equal ones by smaller id."""
    order = np.lexsort((ids, -scores, items))
    items, ids, scores = items[order], ids[order], scores[order]
    place = np.arange(len(items)) - np.searchsorted(items, items)
    return items[place < k], ids[place < k], scores[place < k]


def tile_scores(blocks: list, shape: tuple[int, int], rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int) -> np.ndarray:
    """Scores of a tile's items for a tile of texts, given the texts' rows, terms and impacts."""
    scores, column = np.zeros(shape, np.int64), np.full(size, -1)
    for block, weights in blocks:
        column[block] = np.arange(len(block))
        held = column[terms]
        dense = np.zeros((len(block), shape[1]))
        dense[held[held >= 0], rows[held >= 0]] = impacts[held >= 0]
        scores += (weights @ dense).astype(np.int64)
        column[block] = -1
    return scores


def _search(docs: DataFrame, items: list, k: int) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(sorted({t for item in items for t in item.terms}))}
    counted = staged(count_terms(docs, {t.encode(): i for t, i in vocabulary.items()}), "term_counts")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in held])
    if weights.max(initial=0) * MAX_IMPACT * TILE_TERMS >= 2**53:
        raise ValueError("too many texts for exact partial sums; lower TILE_TERMS")
    cut, size = tiles(items, vocabulary, weights), len(vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = tuple(np.zeros(0, np.int64) for _ in range(3))
        for batch in (b.slice(at, 512) for b in batches for at in range(0, b.num_rows, 512)):
            # In order of id, so that the first of equal scores are those to keep.
            batch = batch.sort_by("id")
            ids = batch.column("id").to_numpy()
            found, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
            rows = np.repeat(np.arange(len(ids)), found.value_lengths().to_numpy())
            length = np.array([10 + 90 * n * n_docs // n_terms for n in batch.column("n").to_pylist()], np.int64)
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * length[rows])
            terms = found.flatten().to_numpy()
            for places, blocks in cut:
                scores = tile_scores(blocks, (len(places), len(ids)), rows, terms, impacts, size)
                least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k] if k < len(ids) else 1
                item, doc = np.nonzero(scores >= np.maximum(least, 1))
                new = places[item], ids[doc], scores[item, doc]
                kept = tuple(np.concatenate(pair) for pair in zip(kept, best(*new, k)))
            kept = best(*kept, k)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept], ["item", "doc_id", "score"])

    names = docs.sparkSession.createDataFrame([(i, item.item_id) for i, item in enumerate(items)], "item int, item_id long")
    scored = counted.where("n > 0 AND id IS NOT NULL").select("id", "n", "terms", "counts")
    scored = scored.mapInArrow(score, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best texts of each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  Only texts that share a term with the item, and
    so score above 0, are listed; equal scores go by smaller id.

    Null and empty texts hold no terms.  Texts without an id count towards the
    weights but are not listed; texts that share an id are ranked each.  Rows of
    ``items`` that share an id are one item with the terms of all; an item
    without terms has no rows.  Empty tables give an empty result.
    """
    found = [_search(docs, part, k) for part in _passes(items)]
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found) if found else empty
