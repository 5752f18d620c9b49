"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in a few bits.

Fingerprints are split into parts.  If part ``i`` tolerates ``t_i`` differing bits
and the ``t_i`` and the number of parts less one add up to the distance searched
for, two fingerprints within that distance agree closely enough in at least one
part.  Bits that tend to be set together share a part, and each part's tolerance is
chosen by dynamic programming so that the fewest candidates are expected.

To meet, each fingerprint is listed under its part's value and under that value
with up to ``t_i`` of its set bits cleared: two values that differ in ``t_i`` bits
share such a key.  Fingerprints with a common key are compared in full.  Keys
shared by very many are split by further parts of the bits not used yet, so that
the work for one fingerprint does not grow with its cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, exp, lgamma

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.llm.components import connected_components
from quotestream.llm.hashing import mix
from quotestream.llm.staging import staged

BITS = 64
WORDS, SEED = 3, 42
#: A key shared by more fingerprints is split by further bits, while more than these many are left.
LARGE, FEW_BITS = 1024, 16
#: What listing a fingerprint once costs, in comparisons.
LISTING = 20


def simhash(text: bytes, words: int = WORDS) -> int:
    """Fingerprint of a text: a bit is set if over half of its shingles' hashes have it set."""
    found = text.lower().split()
    if not found:
        return 0
    joined, n = b" ".join(found), max(1, len(found) - words + 1)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[-n:].tolist())]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], "<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``print``, the text's fingerprint as a signed number; null texts count as empty."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.array([simhash(t.as_py() or b"") for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, print long")


def _together(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both of any two bits set; the diagonal counts single bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            data = batch.column("print").to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(data, axis=1, bitorder="little").astype(np.float64)
            both += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(both.ravel())], ["pair", "n"])

    summed = prints.select("print").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for pair, n in summed.collect():
        both[pair] = n
    return both.reshape(BITS, BITS)


def _split(like: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in parts of equal size, each grown from the bit with the strongest ties by those most like it."""
    left, found = list(range(len(like))), []
    for size in [len(like) // parts] * (parts - 1):
        part = [max(left, key=lambda b: like[b, left].sum())]
        left.remove(part[0])
        while len(part) < size:
            part.append(max(left, key=lambda b: like[b, part].sum()))
            left.remove(part[-1])
        found.append(part)
    return [*found, left]


def _within(differ: np.ndarray, part: list[int], most: int) -> list[float]:
    """The chance that two fingerprints differ in at most 0, 1, ... ``most`` bits of a part.

    The number of differing bits is taken as beta-binomial, with the mean and the
    variance that follow from how often any two bits differ at once.
    """
    n, both = len(part), differ[np.ix_(part, part)]
    mean = min(max(float(np.trace(both)), 1e-9), n - 1e-9)
    p, variance = mean / n, float(both.sum()) - mean**2
    # The variance is n p (1 - p) (1 + (n - 1) rho), where rho ties the bits together.
    rho = min(max((variance / (n * p * (1 - p)) - 1) / (n - 1), 1e-6), 1 - 1e-6)
    a, b = p * (1 / rho - 1), (1 - p) * (1 / rho - 1)
    beta = lambda x, y: lgamma(x) + lgamma(y) - lgamma(x + y)
    chances = [comb(n, k) * exp(beta(k + a, n - k + b) - beta(a, b)) for k in range(most + 1)]
    return np.cumsum(chances).tolist()


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Tolerances of -1 (part not searched) or more that add up to ``total`` at the least cost.

    ``costs[i][t]`` is the cost of tolerance ``t`` in part ``i``.
    """
    best = {0: (0.0, [])}
    for part in costs:
        options = [(-1, 0.0), *enumerate(part)]
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for tolerance, more in options:
                new = (cost + more, [*chosen, tolerance])
                if spent + tolerance not in reached or new < reached[spent + tolerance]:
                    reached[spent + tolerance] = new
        best = reached
    return best[total]


def plan_parts(together: np.ndarray, n: int, distance: int = 3) -> list[tuple[int, int]]:
    """Parts to search, as a mask of their bits and a tolerance, for ``n`` fingerprints."""
    set_, n = np.diag(together) / max(n, 1), max(n, 1)
    both = together / n
    neither, only = 1 - set_[:, None] - set_ + both, set_[:, None] - both
    differ = 2 * (both * neither + only * only.T)
    np.fill_diagonal(differ, 2 * set_ * (1 - set_))
    like = np.abs(both - np.outer(set_, set_))
    np.fill_diagonal(like, 0)
    plans = []
    for count in range(2, distance + 2):
        parts = _split(like, count)
        costs = []
        for part in parts:
            keys = np.cumsum([comb(len(part) // 2, t) for t in range(distance + 1)])
            chances = _within(differ, part, distance)
            costs.append([n * (LISTING * k + n * c / 2) for k, c in zip(keys, chances)])
        cost, tolerances = allocate(costs, distance - count + 1)
        plans.append((cost, [(sum(1 << b for b in p), t) for p, t in zip(parts, tolerances) if t >= 0]))
    return min(plans)[1]


def _keys(prints: np.ndarray, mask: int, tolerance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint's place and its keys: the part's value with up to ``tolerance`` set bits cleared."""
    value = prints & np.uint64(mask)
    places, keys, bits = [np.arange(len(prints))], [value], [np.uint64(1 << b) for b in range(BITS) if mask >> b & 1]
    for cleared in range(1, tolerance + 1):
        for chosen in combinations(bits, cleared):
            clear = np.bitwise_or.reduce(np.array(chosen))
            held = np.flatnonzero(value & clear == clear)
            places.append(held)
            keys.append(value[held] ^ clear)
    return np.concatenate(places), np.concatenate(keys)


def _listed(rows: DataFrame, parts: list[tuple[int, int]] | None) -> DataFrame:
    """Rows ``print, key, unused`` for each key; without ``parts``, the unused bits are halved, each half tolerating one."""
    names = ["print", "key", "unused"]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few rows at a time, as each becomes many.
        for batch in (b.slice(at, 4096) for b in batches for at in range(0, b.num_rows, 4096)):
            prints, before, unused = (batch.column(c).to_numpy().view(np.uint64) for c in names)
            for free in np.unique(unused):
                of = np.flatnonzero(unused == free)
                bits = [b for b in range(BITS) if int(free) >> b & 1]
                halves = [(sum(1 << b for b in half), 1) for half in (bits[::2], bits[1::2])]
                for mask, tolerance in parts or halves:
                    places, keys = _keys(prints[of], mask, tolerance)
                    # Keys of different parts are kept apart by hashing; a chance meeting costs one comparison.
                    keys = mix(keys ^ mix(before[of][places] + np.uint64(mask)))
                    left = np.full(len(keys), int(free) & ~mask, np.uint64)
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)) for a in (prints[of][places], keys, left)], names)

    return rows.mapInArrow(expand, "print long, key long, unused long")


def _roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of ``a`` and ``b``, pair by pair, in an array that leads each place to the first of its tree."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root[:] = root[root]


def close_groups(keys: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For rows in order of ``keys``, the first row of each one's group of close fingerprints with that key."""
    root, step = np.arange(len(keys)), 1
    left = np.flatnonzero(keys[:-1] == keys[1:])
    while len(left):
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= distance]
        _roots(root, near, near + step)
        step += 1
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
    return root


def _compared(listed: DataFrame, distance: int) -> DataFrame:
    """Compare the fingerprints under each key: links ``print, other``; ``other`` is null for rows of too large a key."""
    names = ["print", "other", "key", "unused"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = np.zeros((3, 0), np.int64), None

        def links(rows: np.ndarray) -> pa.RecordBatch:
            first = close_groups(rows[1], rows[0].view(np.uint64), distance)
            linked = rows[0] != rows[0][first]
            return pa.RecordBatch.from_arrays([pa.array(a) for a in (rows[0][linked], rows[0][first][linked], rows[1][linked], rows[2][linked])], names)

        def passed_on(rows: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.nulls(rows.shape[1], pa.int64()), pa.array(rows[1]), pa.array(rows[2])], names)

        for batch in batches:
            rows = np.concatenate([held, np.stack([batch.column(c).to_numpy() for c in ("print", "key", "unused")])], axis=1)
            starts = np.flatnonzero(np.concatenate([[True], rows[1, 1:] != rows[1, :-1]]))
            sizes = np.diff([*starts, rows.shape[1]])
            # A key that was too large before the last of its rows came stays so.
            split = (sizes > LARGE) | (rows[1, starts] == large if large is not None else False)
            split &= np.bitwise_count(rows[2, starts].view(np.uint64)) > FEW_BITS
            large = rows[1, starts[-1]] if split[-1] else None
            open_ = np.zeros(len(starts), bool)
            open_[-1] = not split[-1]
            yield passed_on(rows[:, np.repeat(split, sizes)])
            yield links(rows[:, np.repeat(~split & ~open_ & (sizes > 1), sizes)])
            held = rows[:, np.repeat(open_, sizes)]
        yield links(held)

    dealt = listed.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(compare, "print long, other long, key long, unused long")


def close_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``distance`` bits, directly or through others.

    ``prints`` has distinct values in ``print``.
    """
    parts = plan_parts(_together(prints), prints.count(), distance)
    rows = prints.select("print", F.lit(0).cast("long").alias("key"), F.lit(-1).cast("long").alias("unused"))
    links = None
    while True:
        found = staged(_compared(_listed(rows, parts), distance), "close_prints")
        new = found.where("other IS NOT NULL").select(F.col("print").alias("a"), F.col("other").alias("b"))
        links = new if links is None else links.union(new)
        rows, parts = found.where("other IS NULL").select("print", "key", "unused"), None
        if rows.isEmpty():
            return links


def hex_digits(prints: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(prints)), 16, "0")


def similar_documents(docs: DataFrame, distance: int = 3) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    Texts without words, null ones too, have fingerprint zero and are linked like
    any other.  A document without id gets the component of its text, which is
    null if no document there has an id; repeated ids and rows stay as they are,
    and other columns are ignored.  An empty table gives an empty result.
    """
    signed = staged(fingerprints(docs), "simhashes")
    first = staged(signed.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct_simhashes")
    parts = connected_components(close_links(first, distance))
    placed = first.join(parts.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "component").select("print", "component_id")
    return signed.join(named, "print").select("doc_id", hex_digits(F.col("print")).alias("fingerprint"), "component_id")
