"""Nearest vectors by multi-index hashing of binary codes.

Vectors are centred and rotated, by a rotation learned so that the signs of the
rotated components lose as little as possible, and the signs become a 64-bit
code.  Codes are cut into eight substrings, each with an index from value to
vectors.  If two codes differ in at most ``r`` bits, some substring differs in at
most its share of them, so probing each index for all values within that share
finds every code within the radius.  What is found is ranked by exact distance.

Vectors and queries travel in blocks of bounded size, and every block of vectors
meets every block of queries; only the nearest few of each meeting go on.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNKS = 8
BLOCK = 4096
_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def learn_rotation(vectors: np.ndarray, rounds: int = 30, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the vectors, and a projection to 64 components whose signs keep the most."""
    mean = vectors.mean(0)
    centred = vectors - mean
    axes = np.linalg.svd(centred, full_matrices=False)[2][:64]
    rng = np.random.default_rng(seed)
    # Fewer than 64 directions: repeat them, each time differently rotated.
    repeats = -(-64 // len(axes))
    turned = []
    for _ in range(repeats):
        rotation = np.linalg.qr(rng.normal(size=(len(axes), len(axes))))[0]
        flat = centred @ axes.T
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(flat @ rotation).T @ flat)
            rotation = (left @ right).T
        turned.append(axes.T @ rotation)
    return mean, np.hstack(turned)[:, :64]


def codes(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Eight bytes for each vector."""
    return np.packbits((vectors - mean) @ projection > 0, axis=1)


def within(code: np.ndarray, index: list[tuple[np.ndarray, np.ndarray]], all_codes: np.ndarray, radius: int) -> np.ndarray:
    """Numbers of all codes within a Hamming radius, found through the substring indexes."""
    found = np.zeros(len(all_codes), bool)
    for k, (order, starts) in enumerate(index):
        # The shares add up so that codes within the radius cannot exceed all of them.
        share = (radius - k) // CHUNKS if radius >= k else -1
        for value in np.flatnonzero(_BITS[np.arange(256) ^ int(code[k])] <= share) if share >= 0 else ():
            found[order[starts[value] : starts[value + 1]]] = True
    some = np.flatnonzero(found)
    return some[_BITS[all_codes[some] ^ code].sum(1, dtype=np.int64) <= radius]


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, fitted: tuple, k: int, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest ``k`` of a block for each query; the radius grows for queries that find fewer."""
    block, own = codes(vectors, *fitted), codes(queries, *fitted)
    index = []
    for c in range(CHUNKS):
        order = np.argsort(block[:, c], kind="stable")
        index.append((order, np.searchsorted(block[order, c], np.arange(257))))
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, query, code in zip(query_ids, queries, own, strict=True):
        reach = radius
        while True:
            near = within(code, index, block, reach)
            near = near[ids[near] != query_id]
            if len(near) >= k or reach >= 64:
                break
            reach += 4
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(1))
        best = np.lexsort((ids[near], distance))[:k]
        out.append((np.full(len(best), query_id), ids[near][best], distance[best]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Pack rows into blocks of about BLOCK, dealt by a hash of the whole row."""
    n = max(1, -(-rows.count() // BLOCK))
    dealt = rows.withColumn(name, F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int"))
    packed = dealt.groupBy(name).agg(F.collect_list("id").alias(f"{name}_ids"), F.flatten(F.collect_list("vector")).alias(f"{name}_values"))
    return packed


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    radius: int = 30,
    fit_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest other vectors of each query by Euclidean distance: ``query_id, rank, vec_id, score``.

    The rotation is fitted on at most ``fit_rows`` vectors, chosen by a hash;
    every vector is indexed.  Ties go to the smaller id.

    Left out are rows with a null id, and vectors that are null, all zero, of
    another length than most, or that hold a null or non-finite component.
    Equal rows count once.  Empty tables give an empty result.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        return rows.dropDuplicates(["id", "vector"])

    rows = usable(vectors)
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common[0] if common else 0
    rows, asked = (df.where(F.size("vector") == size) for df in (rows, usable(queries)))
    sample = rows.orderBy(F.xxhash64("id", "vector"), "id").limit(fit_rows)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [np.stack(b["vector"]) for b in batches if len(b)]
        if found:
            yield pd.DataFrame({"fitted": [pickle.dumps(learn_rotation(np.concatenate(found)))]})

    fitted = sample.repartition(1).mapInPandas(fit, "fitted binary").first()
    rotation = pickle.loads(fitted[0]) if fitted else None

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                held, wanted = (np.asarray(x).reshape(-1, size) for x in (row.block_values, row.asked_values))
                ids, query_ids = np.asarray(row.block_ids), np.asarray(row.asked_ids)
                found = search_block(ids, held, query_ids, wanted, rotation, k, radius)
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    questions = _blocks(asked, "asked")
    n = max(1, -(-asked.count() // BLOCK))
    blocks = _blocks(rows, "block").withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    found = blocks.join(questions, "asked").mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
