"""Near-duplicate documents by weighted MinHash over word shingles.

A text is the multiset of its runs of five words.  Each shingle owns Poisson
processes over the range of possible weights: one for weights up to 1, one for
1 to 2, one for 2 to 4 and so on, each at the rate of its width.  A point
carries a time, a weight and a register; it counts for a text in which the
shingle's weight reaches the point's.  A register keeps its earliest point, so
two texts agree in a register with exactly the probability of their weighted
Jaccard similarity.  Points are drawn in order of time and only until no
register can still change.

Texts that agree in a whole band of registers share a bucket.  There each is
compared exactly, by the overlap of the multisets, with a few of the others, which
joins most copies.  If that leaves a bucket in several classes, every text outside
its largest class is compared with that class and with the others outside it, in
blocks of bounded size.  Where these are many, they are first dealt out by a second
band that they agree in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quotestream.llm.components import connected_components
from quotestream.llm.hashing import mix, slices, word_hashes
from quotestream.llm.staging import staged

REGISTERS = 128
BAND_ROWS = 4
#: Texts are sketched in batches of up to two to the power of this.
TEXT_BITS = 10
#: A bucket first compares each member with this many of its members, which joins most copies.
HUBS = 4
#: Bands are taken in turns that end before these; later ones only compare texts that are still apart.
TURNS = (2, REGISTERS // BAND_ROWS)
#: A block holds about this many texts, and as many that are compared with them.
BLOCK = 256


def _unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1)."""
    return ((x >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def shingle_counts(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, shingle hash and count, for the distinct shingles of each text.

    Words are separated by ASCII white space and compared in lower case.  A text of
    fewer words is one shingle; a text without words has none.
    """
    if len(texts) > 1 << TEXT_BITS:
        raise ValueError(f"at most {1 << TEXT_BITS} texts at once, not {len(texts)}")
    hashes, sizes = word_hashes([(t or "").lower().encode() for t in texts])
    doc = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # A short text's only shingle runs from its first word to its last; the missing words count as 0.
    padded, owner = np.append(hashes, np.zeros(words, np.uint64)), np.append(doc, np.full(words, -1))
    shingle = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        other = np.where(owner[k : k + len(doc)] == doc, padded[k : k + len(doc)], np.uint64(0))
        shingle = shingle * np.uint64(0x9E3779B97F4A7C15) + other
    first = (place == 0) | (place <= np.repeat(sizes, sizes) - words)
    doc, shingle = doc[first], mix(shingle[first])
    # Document number and hash in one integer sort faster than two keys.
    # The number always takes as many bits, so that a text has the same hashes in every batch.
    bits = np.uint64(TEXT_BITS)
    key = np.sort((doc.astype(np.uint64) << (np.uint64(64) - bits)) | (shingle >> bits))
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    counts = np.diff(np.append(start, len(key)))
    return (key[start] >> (np.uint64(64) - bits)).astype(np.int64), key[start] << bits, counts


def signatures(doc: np.ndarray, shingle: np.ndarray, counts: np.ndarray, n_docs: int) -> np.ndarray:
    """One row of registers for each document; registers of a document without shingles are infinite."""
    registers = np.full(n_docs * REGISTERS, np.inf)
    # The band (0, 1], then (1, 2], (2, 4] and so on, as far as the count reaches.
    bands = np.ceil(np.log2(counts)).astype(np.int64) + 1 if len(counts) else counts
    pick = np.repeat(np.arange(len(doc)), bands)
    band = np.arange(len(pick)) - np.repeat(np.cumsum(bands) - bands, bands)
    low = np.where(band == 0, 0.0, 2.0 ** (band - 1.0))
    width = np.where(band == 0, 1.0, low)
    doc, weight = doc[pick], counts[pick].astype(np.float64)
    state = mix(shingle[pick] + band.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
    time = np.zeros(len(pick))
    while len(doc):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_unit(state)) / width
        latest = registers.reshape(n_docs, REGISTERS).max(1)
        alive = time < latest[doc]
        doc, weight, state, time, low, width = (x[alive] for x in (doc, weight, state, time, low, width))
        at = mix(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        # Weights are whole numbers: a point at height y belongs to texts with a count of at least y.
        reaches = low + width * _unit(at) <= weight
        register = (at & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(registers, (doc * REGISTERS + register)[reaches], time[reaches])
    return registers.reshape(n_docs, REGISTERS)


def _band_hashes(registers: np.ndarray) -> np.ndarray:
    bits = registers.view(np.uint64).reshape(len(registers), -1, BAND_ROWS)
    out = np.zeros(bits.shape[:2], np.uint64)
    for k in range(BAND_ROWS):
        out = mix(out + bits[:, :, k])
    return out.view(np.int64)


def _sketches(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch, batch["text"]):
                registers = signatures(*shingle_counts(list(part["text"]), words), len(part))
                has = np.isfinite(registers).all(1)
                bands = _band_hashes(registers)
                yield pd.DataFrame(
                    {
                        "id": part["id"].array,
                        "digest": part["digest"].array,
                        "bands": [list(b) if h else [] for b, h in zip(bands, has, strict=True)],
                    }
                )

    return run


def _multisets(words: int):
    """Each text as a set of 32-bit codes of (shingle, first, second, ... time), which makes multiset overlap set overlap."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch, batch["text"]):
                doc, shingle, counts = shingle_counts(list(part["text"]), words)
                nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                codes = mix(np.repeat(shingle, counts) + nth.astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D))
                codes = (codes >> np.uint64(32)).astype(np.uint32)
                ends = np.cumsum(np.bincount(np.repeat(doc, counts), minlength=len(part)))
                sets = [np.sort(x).tobytes() for x in np.split(codes, ends[:-1])]
                yield pd.DataFrame({"digest": part["digest"].array, "shingles": sets})

    return run


@F.pandas_udf(DoubleType())
def _overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two packed multisets."""

    def one(a: bytes, b: bytes) -> float:
        x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        merged = np.sort(np.concatenate([x, y]))
        both = np.count_nonzero(merged[1:] == merged[:-1])
        return both / max(len(merged) - both, 1)

    return pd.Series([one(a, b) for a, b in zip(left, right, strict=True)], dtype="float64")


def _matches(similarity: float):
    """Compare the texts of a block: a link from each query to one text of each other class that is similar enough."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint32) for x in block["shingles"]]
        sizes = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, place = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        seen = np.zeros(len(place), bool)
        found = []
        for query in np.flatnonzero(block["is_query"]):
            own = place[ends[query] - sizes[query] : ends[query]]
            seen[own] = True
            both = np.bincount(owner[seen[place]], minlength=len(sets))
            seen[own] = False
            near = both >= similarity * np.maximum(sizes + sizes[query] - both, 1)
            near &= (block["component"] != block["component"].iat[query]).to_numpy()
            texts = block[near].drop_duplicates("component")["digest"]
            found.append(pd.DataFrame({"a": block["digest"].iat[query], "b": texts}))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []})

    return run


def _shared(rows: DataFrame) -> DataFrame:
    """Rows of buckets with several members, with the number of members as ``n``."""
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return rows.join(sizes, "bucket")


def _first_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of each text and those of a few others of its bucket that are in another component.

    In every second band these are texts that most others agree with, else random ones.
    """
    rank = F.when(F.col("start") % 2 == 0, -F.col("company")).otherwise(F.xxhash64("digest", "bucket"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("rank", "digest"))
    hubs = members.withColumn("rank", rank).withColumn("place", place).where(F.col("place") <= HUBS)
    hubs = hubs.select("bucket", F.col("digest").alias("hub"), F.col("component").alias("joined"))
    pairs = members.join(hubs, "bucket").where("component <> joined")
    return pairs.select(F.least("digest", "hub").alias("a"), F.greatest("digest", "hub").alias("b")).distinct()


def _mixed(members: DataFrame) -> DataFrame:
    """Members of buckets that hold several classes; buckets of the same texts count once.

    Adds the bucket's size ``n``, its largest class as ``most``, the number of texts
    outside it as ``others``, and whether the text is one of these as ``is_other``.
    """
    classes = members.groupBy("bucket", "start", "component")
    classes = classes.agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("digest")).alias("texts"))
    largest = F.max(F.struct("size", "component")).alias("largest")
    buckets = classes.groupBy("bucket", "start").agg(F.sum("size").alias("n"), F.bit_xor("texts").alias("texts"), largest)
    # The earliest band stays, as it has the most later ones.
    buckets = buckets.where("n > largest.size").groupBy("texts", "n").agg(F.min(F.struct("start", "bucket", "largest")).alias("of"))
    others = F.col("n") - F.col("of.largest.size")
    buckets = buckets.select("of.bucket", "n", others.alias("others"), F.col("of.largest.component").alias("most"))
    members = members.select("bucket", "digest", "start", "component")
    return members.join(buckets, "bucket").withColumn("is_other", F.col("component") != F.col("most"))


def _blocks(members: DataFrame) -> DataFrame:
    """Cut buckets into a grid of blocks in which each text outside the largest class meets each text of the bucket.

    A text lies in one row of the grid, in all columns.  One outside the largest class
    is also a query in one column, in all rows.
    """
    rows, columns = (F.ceil(F.col(n) / BLOCK).cast("int") for n in ("n", "others"))
    row, column = (F.pmod(F.xxhash64("digest"), n).cast("int") for n in (rows, F.greatest(columns, F.lit(1))))

    def cell(r: Column, c: Column, is_query: Column) -> Column:
        return F.struct(r.alias("row"), c.alias("column"), is_query.alias("is_query"))

    along = F.transform(F.sequence(F.lit(0), columns - 1), lambda c: cell(row, c, F.col("is_other") & (c == column)))
    down = F.transform(F.filter(F.sequence(F.lit(0), rows - 1), lambda r: r != row), lambda r: cell(r, column, F.lit(True)))
    cells = F.when(F.col("is_other"), F.concat(along, down)).otherwise(along)
    return members.select("bucket", "digest", "component", F.explode(cells).alias("cell")).select("bucket", "digest", "component", "cell.*")


def _with_components(members: DataFrame, components: DataFrame | None) -> DataFrame:
    """Members with the component known so far; a text without links is its own."""
    if components is None:
        return members.withColumn("component", F.col("digest"))
    known = components.select(F.col("node").alias("digest"), F.col("component").alias("found"))
    return members.join(known, "digest", "left").withColumn("component", F.coalesce("found", "digest")).drop("found")


def _against_largest(mixed: DataFrame, texts: DataFrame) -> DataFrame:
    """For each class that is the largest of a bucket: its texts, and those that met it in any bucket, as ``is_other``."""
    asked = mixed.where("is_other").select(F.col("most").alias("class"), "digest", "component").distinct()
    counts = asked.groupBy("class").agg(F.count("*").alias("others"))
    held = texts.join(counts.select("class"), F.col("component") == F.col("class")).select("class", "digest", "component")
    sizes = held.groupBy("class").agg(F.count("*").alias("held")).join(counts, "class")
    rows = asked.withColumn("is_other", F.lit(True)).union(held.withColumn("is_other", F.lit(False)))
    rows = rows.join(sizes.select("class", (F.col("held") + F.col("others")).alias("n"), "others"), "class")
    return rows.select(F.xxhash64("class").alias("bucket"), "digest", "component", "is_other", "n", "others")


def _unsettled(members: DataFrame, bands: DataFrame, components: DataFrame) -> DataFrame:
    """Groups of texts to compare, from the buckets that still hold several classes.

    A text outside a bucket's largest class meets that class as a whole, once for
    all buckets.  With the other texts outside it, it meets in the bucket; if they
    are many, they are dealt out by each later band that they agree in.
    """
    members = _with_components(members.where(F.col("n") > HUBS + 1).select("bucket", "digest", "start"), components)
    mixed = staged(_mixed(members), "mixed")
    rest = staged(_mixed(mixed.where("is_other AND others > 1")), "rest")
    large = rest.where(F.col("n") > BLOCK).select("bucket", "digest", "start", "component").join(bands, "digest")
    dealt = large.select("*", F.posexplode("bands").alias("band", "hash")).where("band > start")
    dealt = dealt.select("digest", "start", "component", F.xxhash64("bucket", "band", "hash").alias("bucket"))
    found = _against_largest(mixed, _with_components(bands.select("digest"), components))
    return found.unionByName(rest.where(F.col("n") <= BLOCK).unionByName(_mixed(dealt)).select(*found.columns))


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Class of near-duplicates of each document: ``id, class_id, class_size``.

    ``class_id`` is the smallest id in the class.  Equal texts always share a
    class, empty and null ones too; different texts share one if a chain of
    pairs of at least the given similarity joins them.  Copies are compared
    once.  Of pairs with a similarity of exactly 0.8, one in 20 million agrees in no
    band, and one in a million in fewer than two, as buckets of more than ``BLOCK``
    texts need.
    Every pair that agrees so is compared unless other links join it already.

    Every row gets a class, also rows that share an id; rows with a null id
    take part, and a class of such rows only has a null ``class_id``.  Other
    columns are not read, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, digest binary, bands array<long>"
    sketched = staged(texts.withColumn("digest", digest).mapInPandas(_sketches(words), schema), "sketches")

    # Different texts, each known by its digest.
    distinct = staged(sketched.groupBy("digest").agg(F.min("id").alias("first_id"), F.first("bands").alias("bands")), "texts")
    rows = distinct.select("digest", F.posexplode("bands").alias("start", "hash"))
    rows = rows.select("digest", "start", F.xxhash64("start", "hash").alias("bucket"))
    members = staged(_shared(rows), "buckets")
    company = staged(members.groupBy("digest").agg(F.sum("n").alias("company")), "company")

    # The texts to compare grow with the corpus, so they are never broadcast.
    keyed = texts.select(digest.alias("digest"), "text")
    wanted = keyed.join(company.hint("shuffle_merge"), "digest").dropDuplicates(["digest"])
    sets = staged(wanted.select("digest", "text").mapInPandas(_multisets(words), "digest binary, shingles binary"), "shingles")

    left, right = (sets.select(F.col("digest").alias(x), F.col("shingles").alias(f"{x}_shingles")) for x in "ab")
    components = None
    for start, end in zip((0, *TURNS), TURNS):
        turn = members.where(F.col("start").between(start, end - 1)).join(company, "digest")
        pairs = staged(_first_pairs(_with_components(turn, components)), "pairs")
        links = pairs.join(left, "a").join(right, "b").where(_overlap("a_shingles", "b_shingles") >= similarity).select("a", "b")
        # Texts of one class stay linked through its smallest member.
        known = links.limit(0) if components is None else components.toDF("a", "b")
        components = staged(connected_components(links.union(known)), "components")

    blocks = staged(_blocks(_unsettled(members, distinct.select("digest", "bands"), components)), "blocks")
    compared = blocks.join(sets, "digest").groupBy("bucket", "row", "column")
    links = compared.applyInPandas(_matches(similarity), "a binary, b binary")
    components = connected_components(links.union(components.toDF("a", "b")))

    named = distinct.select("digest", "first_id").join(components, F.col("digest") == F.col("node"), "left")
    named = staged(named.select("digest", "first_id", F.coalesce("component", "digest").alias("component")), "classes")
    sizes = named.join(sketched.groupBy("digest").count(), "digest").groupBy("component")
    sizes = sizes.agg(F.min("first_id").alias("class_id"), F.sum("count").alias("class_size"))
    return sketched.select("id", "digest").join(named.join(sizes, "component"), "digest").select("id", "class_id", "class_size")
