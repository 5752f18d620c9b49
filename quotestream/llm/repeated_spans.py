"""Removing long byte strings that occur more than once in a corpus.

A sparse suffix array finds every repeat of ``length`` bytes exactly:

1. Each window of ``length`` bytes names one position inside it, its anchor:
   the 64-byte string with the lowest hash.  Equal windows name the same place,
   so only suffixes that start at anchors, about one in 70, need sorting.
2. Anchors whose 64 bytes occur once in the corpus cannot lie in a repeat and
   go no further.
3. Every task sorts its remaining anchor suffixes, with the bytes to their left
   as a tie-break, into a run and sends it front-coded: each suffix without the
   prefix it shares with the one before.
4. Runs meet by key range and are merged by a loser tree that keeps, for every
   waiting suffix, the length of its common prefix with the last winner, and so
   never compares known prefixes again.
5. The common prefixes of neighbours tell which windows around an anchor occur
   again.

Suffixes meet if their first 64 bytes agree.  Where over a thousand do, as with a
notice that many texts end in, they are split by where the anchor lies in the
window: then all bytes but a few that equal windows share are known, and only
suffixes that agree in these meet.  Of suffixes that are equal in one run, one
goes on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from quotestream.llm.hashing import mix
from quotestream.llm.staging import staged

GRAM = 64
#: Window starts handled at once; the position within a chunk takes the low bits of a sort key.
CHUNK_BITS = 18
#: Suffixes in a run, and suffixes that meet in one merge on average.
RUN_ROWS = 20_000
MERGE_ROWS = 5_000
#: Anchors that occur more often than this are split by offsets, so many at a time.
FREQUENT, OFFSETS = 1_000, 16
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 64 bytes from each position, built from those of 1, 2, 4 ... bytes."""
    h, n, step = _CODES[data], 1, 0x9E3779B97F4A7C15
    while n < GRAM:
        h = h[:-n] * np.uint64(step) + h[n:]
        n, step = 2 * n, (step * step + 2) % 2**64
    return mix(h)


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows that lie within one text of ``data``; ``bounds`` are the texts' ends, from 0.

    Returns for each anchor its position, the hash of its 64 bytes, the number
    of its text, and the least and greatest offset from the windows it stands
    for.  A text longer than a chunk may name an anchor twice, for different offsets.
    """
    inner = length - GRAM + 1
    low = np.uint64((1 << CHUNK_BITS) - 1)
    step = (1 << CHUNK_BITS) - length
    parts: list[tuple[np.ndarray, ...]] = []
    for at in range(0, len(data) - length + 1, step):
        n = min(step, len(data) - length + 1 - at)
        grams = _gram_hashes(data[at : at + n + length - 1])
        least, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
        while 2 * width <= inner:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < inner:
            least = np.minimum(least[: len(least) - inner + width], least[inner - width :])
        place = (least[:n] & low).astype(np.int64)
        start = np.arange(at, at + n)
        text = np.searchsorted(bounds, start, "right") - 1
        inside = start + length <= bounds[text + 1]
        place, start, text = place[inside], start[inside], text[inside]
        if not len(place):
            continue
        new = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(text) != 0)))
        last = np.append(new[1:], len(place)) - 1
        position = place[new] + at
        parts.append((position, grams[place[new]], text[new], position - start[last], position - start[new]))
    if not parts:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none, none
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and the texts' bounds in them."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def _parts(batch: pa.RecordBatch, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a part have about ``most`` bytes, or are one text."""
    sizes = np.cumsum(batch.column("text").cast(pa.large_binary()).to_pandas().str.len().to_numpy())
    at = 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, end - at)
        at = end


def _names(grams: pa.ListArray) -> np.ndarray:
    """Hashes of each text's listed anchors and the text's number."""
    owner = np.repeat(np.arange(len(grams)), np.diff(grams.offsets.to_numpy()))
    return mix(grams.flatten().to_numpy().view(np.uint64)) + owner.astype(np.uint64)


def _list_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                data, bounds = _buffer(part.column("text"))
                position, gram, text, *_ = anchors(data, bounds, length)
                once = np.append(True, np.diff(position) != 0) if len(position) else np.zeros(0, bool)
                counts = np.bincount(text[once], minlength=len(part))
                offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
                grams = pa.ListArray.from_arrays(offsets, pa.array(gram[once].view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("k1"), part.column("k2"), grams], ["k1", "k2", "grams"])

    return run


def _contexts(data: np.ndarray, bounds: np.ndarray, position: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """For each anchor the bytes from it on, then those before it, nearest first; zeros beyond the text.

    ``data`` has ``length`` zeros added at both ends; the positions do not count them.
    """
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    ahead, behind = windows[position + length], windows[position][:, : GRAM - 1 : -1]
    ahead = ahead * (np.arange(length) < (bounds[text + 1] - position)[:, None])
    behind = behind * (np.arange(length - GRAM) < (position - bounds[text])[:, None])
    return np.hstack([ahead, behind])


def _shared_prefix(rows: np.ndarray) -> np.ndarray:
    """Common prefix of each row of bytes with the row before; 0 for the first."""
    differs = rows[1:] != rows[:-1]
    found = np.where(differs.any(1), differs.argmax(1), rows.shape[1]) if len(rows) > 1 else np.zeros(0, np.int64)
    return np.append(0, found)[: len(rows)]


def _by_bytes(rows: np.ndarray) -> np.ndarray:
    """Order of rows of bytes; padding is not told from zero bytes, which only the order of equal rows could show."""
    return np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    """A hash of each row of bytes."""
    words = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(np.uint64)
    return mix(mix(words + np.arange(1, words.shape[1] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).sum(1))


def suffix_keys(
    heads: np.ndarray, contexts: np.ndarray, least: np.ndarray, most: np.ndarray, frequent: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys of anchors, and which anchor each is for: a head, the bytes around the anchor and its range of offsets.

    A frequent anchor has a key for each stretch of its offsets.  Equal windows at
    such an offset share most of the bytes that any of these windows hold; their hash
    is the head, and bytes that none of them holds are zero.
    """
    column, end = np.arange(contexts.shape[1]), length - GRAM
    # Distance from the anchor, and the side.
    far, ahead = np.where(column < length, column, column - length), column < length
    rows = np.flatnonzero(~frequent)
    # Anchors are the lowest hashes around; hashed again, they fill all ranges alike.
    parts = [(rows, mix(heads[rows]), contexts[rows], least[rows], most[rows])]
    for low in range(0, end + 1, OFFSETS):
        high = min(low + OFFSETS - 1, end)
        rows = np.flatnonzero(frequent & (least <= high) & (most >= low))
        shared = contexts[rows] * np.where(ahead, far < length - high, far < low)
        held = contexts[rows] * np.where(ahead, far < length - low, far < high)
        parts.append((rows, _row_hashes(shared) + np.uint64(low), held, np.maximum(least[rows], low), np.minimum(most[rows], high)))
    owner, heads, contexts, least, most = (np.concatenate(x) for x in zip(*parts, strict=True))
    head = heads.astype(">u8").view(np.uint8).reshape(-1, 8)
    return np.hstack([head, contexts, np.stack([least, most], 1).astype(np.uint8)]), owner


def _send_runs(length: int, ranges: int):
    def flush(held: list[tuple[np.ndarray, ...]]) -> Iterator[dict]:
        keys, k1, k2, position = (np.concatenate(x) for x in zip(*held, strict=True))
        order = _by_bytes(keys)
        keys, k1, k2, position = keys[order], k1[order], k2[order], position[order]
        shared = _shared_prefix(keys)
        # Of equal suffixes one travels, marked as repeated; the windows of the others are known to be.
        is_new = shared < keys.shape[1]
        new, rest = np.flatnonzero(is_new), np.flatnonzero(~is_new)
        repeated = np.diff(np.append(new, len(keys))) > 1
        if len(rest):
            start, end = position[rest] - keys[rest, -1], position[rest] - keys[rest, -2] + length
            yield {"range": int(k1[rest[0]] % ranges), "run": [zstandard.compress(x.tobytes(), 1) for x in (k1[rest], k2[rest], start, end)]}
        shared = np.minimum(shared[new], keys.shape[1] - 1)
        goes = (keys[new, :4].copy().view(">u4").ravel().astype(np.uint64) * np.uint64(ranges)) >> np.uint64(32)
        for to in np.unique(goes):
            mine = np.flatnonzero(goes == to)
            cut = shared[mine].copy()
            cut[0] = 0
            rest = keys[new[mine]][np.arange(keys.shape[1]) >= cut[:, None]]
            own = new[mine]
            fields = (cut.astype(np.uint16), repeated[mine], k1[own], k2[own], position[own], rest)
            packed = [zstandard.compress(x.tobytes(), 1) for x in fields]
            yield {"range": int(to), "run": packed}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("range", pa.int32()), ("run", pa.list_(pa.binary()))])
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for part in _parts(batch):
                data, bounds = _buffer(part.column("text"))
                position, gram, text, least, most = anchors(data, bounds, length)
                name = mix(gram) + text.astype(np.uint64)
                keep, often = (np.isin(name, _names(part.column(c))) for c in ("grams", "frequent"))
                keep = np.flatnonzero(keep)
                padded = np.pad(data, length) if len(keep) else data
                for at in range(0, len(keep), RUN_ROWS):
                    some = keep[at : at + RUN_ROWS]
                    contexts = _contexts(padded, bounds, position[some], text[some], length)
                    keys, owner = suffix_keys(gram[some], contexts, least[some], most[some], often[some], length)
                    some = some[owner]
                    places = position[some] - bounds[text[some]]
                    k1, k2 = (part.column(k).to_numpy()[text[some]] for k in ("k1", "k2"))
                    held.append((keys, k1, k2, places))
                    if sum(len(x[0]) for x in held) >= RUN_ROWS:
                        yield pa.RecordBatch.from_pylist(list(flush(held)), schema)
                        held = []
        if held:
            yield pa.RecordBatch.from_pylist(list(flush(held)), schema)

    return run


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two keys of one size that share ``known`` bytes."""
    if a == b:
        return len(a)
    step = 8
    while a[known : known + step] == b[known : known + step]:
        known += step
        step *= 2
    while step > 1:
        step //= 2
        if a[known : known + step] == b[known : known + step]:
            known += step
    return known


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> tuple[list[tuple[int, int]], list[int], list[bytes]]:
    """Merge front-coded sorted runs; a run has each key's shared prefix and remaining bytes.

    Returns (run, place in the run) in order of the keys, each key's common
    prefix with the one before, and the keys.  Every inner node of the tree holds the loser
    of its match and the loser's common prefix with the winner.  The last
    winner passed all nodes on its path, so its successor meets losers whose
    prefix with that winner is known: the longer prefix wins, and only equal
    ones compare bytes, from there on.
    """
    size = 1
    while size < max(len(runs), 1):
        size *= 2
    keys: list[bytes | None] = [rest[0] if rest else None for _, rest in runs] + [None] * (size - len(runs))
    at = [0] * size
    loser: list[tuple[int, int]] = [(-1, 0)] * size

    def match(a: int, shared_a: int, b: int, shared_b: int) -> tuple[int, int, int, int]:
        """Winner, its prefix with the last output, loser, its prefix with the winner."""
        x, y = keys[a], keys[b]
        if x is None or y is None:
            return (b, shared_b, a, 0) if x is None else (a, shared_a, b, 0)
        if shared_a != shared_b:
            return (a, shared_a, b, shared_b) if shared_a > shared_b else (b, shared_b, a, shared_a)
        common = _common(x, y, shared_a)
        return (a, shared_a, b, common) if x[common:] <= y[common:] else (b, shared_b, a, common)

    level = [(i, 0) for i in range(size)]
    node = size
    while len(level) > 1:
        node //= 2
        above = []
        for k in range(0, len(level), 2):
            winner, shared, lost, prefix = match(*level[k], *level[k + 1])
            loser[node + k // 2] = (lost, prefix)
            above.append((winner, shared))
        level = above
    winner, shared = level[0]
    order, prefixes, merged = [], [], []
    while (key := keys[winner]) is not None:
        place = at[winner]
        order.append((winner, place))
        prefixes.append(shared)
        merged.append(key)
        at[winner] = place = place + 1
        cuts, rests = runs[winner]
        if place < len(rests):
            shared = cuts[place]
            keys[winner] = key[:shared] + rests[place]
        else:
            shared, keys[winner] = 0, None
        node = (size + winner) // 2
        while node:
            other, known = loser[node]
            winner, shared, lost, prefix = match(winner, shared, other, known)
            loser[node] = (lost, prefix)
            node //= 2
    return order, prefixes, merged


def repeated_offsets(keys: np.ndarray, prefixes: np.ndarray, repeated: np.ndarray, length: int) -> np.ndarray:
    """Which windows around each anchor occur again: a row for each key, a column for each offset.

    A window at offset ``o`` is the last ``o`` bytes before the anchor and the
    first ``length - o`` from it.  Keys with those first bytes in common are
    neighbours; the order of the bytes before the anchor gives the other half.
    """
    before = keys[:, 8 + length : -2]
    least, most = keys[:, -2].astype(np.int64), keys[:, -1].astype(np.int64)
    ahead = np.clip(prefixes - 8, 0, length)
    by_left = _by_bytes(before)
    behind = _shared_prefix(before[by_left])
    found = np.zeros((len(keys), length - GRAM + 1), bool)
    left = np.empty(len(keys), np.int64)
    for offset in range(found.shape[1]):
        rows = np.flatnonzero((least <= offset) & (offset <= most))
        if not len(rows):
            continue
        left[by_left] = np.cumsum(behind < offset)
        right = np.cumsum(ahead < length - offset)
        pair = right[rows] * (len(keys) + 1) + left[rows]
        order = np.argsort(pair, kind="stable")
        same = np.diff(pair[order]) == 0
        again = np.append(False, same) | np.append(same, False)
        found[rows[order], offset] = again
        found[rows, offset] |= repeated[rows]
    return found


def _merge(length: int):
    width = 8 + length + (length - GRAM) + 2

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        columns, kinds = ["k1", "k2", "start", "end"], (np.uint16, np.bool_, np.int64, np.int64, np.int64, np.uint8)
        runs, marks, places, spans = [], [], [], []
        for packed in batch["run"]:
            packed = [zstandard.decompress(x) for x in packed]
            if len(packed) == len(columns):
                spans.append(pd.DataFrame({c: np.frombuffer(x, np.int64) for c, x in zip(columns, packed)}))
                continue
            cut, repeated, k1, k2, position, rest = (np.frombuffer(x, kind) for x, kind in zip(packed, kinds, strict=True))
            ends = np.cumsum(width - cut.astype(np.int64)).tolist()
            data = rest.tobytes()
            runs.append((cut.tolist(), [data[a:b] for a, b in zip([0, *ends], ends)]))
            marks.append(repeated)
            places.append((k1, k2, position))
        if not runs:
            return pd.concat(spans)
        order, prefixes, merged = merge_runs(runs)
        starts = np.cumsum([0, *(len(m) for m in marks)])
        row = np.array([starts[r] + p for r, p in order], np.int64)
        keys = np.frombuffer(b"".join(merged), np.uint8).reshape(-1, width)
        found = repeated_offsets(keys, np.array(prefixes, np.int64), np.concatenate(marks)[row], length)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        key, first = np.nonzero(edge == 1)
        last = np.nonzero(edge == -1)[1] - 1
        k1, k2, position = (np.concatenate(x)[row[key]] for x in zip(*places, strict=True))
        return pd.concat([*spans, pd.DataFrame({"k1": k1, "k2": k2, "start": position - last, "end": position - first + length})])

    return run


_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


@F.pandas_udf(_SPANS)
def _joined(found: pd.Series) -> pd.Series:
    """Each text's spans in order, joined where they touch."""
    out = []
    for rows in found:
        spans: list[dict] = []
        for start, end in sorted((s["start"], s["end"]) for s in (rows if rows is not None else [])):
            if spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], end)
            else:
                spans.append({"start": start, "end": end})
        out.append(spans)
    return pd.Series(out, dtype=object)


def _rest(text: Column, spans: Column, whole_characters: bool) -> Column:
    """The bytes outside the spans; Latin-1 strings stand in for bytes, as only strings can be joined."""
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text).cast("long")))

    def piece(start: Column, end: Column) -> Column:
        part = F.decode(F.substring(text, (start + 1).cast("int"), (end - start).cast("int")), "ISO-8859-1")
        if not whole_characters:
            return part
        # Bytes of a character that a cut went through: the end of one in front, the start of one behind.
        part = F.regexp_replace(part, r"^[\x80-\xBF]+", "")
        return F.regexp_replace(part, r"(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})$", "")

    joined = F.encode(F.array_join(F.zip_with(starts, ends, piece), ""), "ISO-8859-1")
    return F.when(F.size(spans) == 0, text).otherwise(joined)


def remove_repeated_spans(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id",),
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 200,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Returns one row per document: the struct ``row`` with the given columns,
    ``spans`` (the removed byte ranges, joined where they touch), ``kept`` (the
    other bytes of the UTF-8 text, joined) and ``kept_text`` (the same as a
    string, without characters that a cut went through).  All strings are judged on the
    input, so every copy of a repeated passage goes, the first one too.

    Null texts count as empty, texts shorter than ``length`` lose nothing,
    repeated rows are copies of each other also if they share an id, and an
    empty table gives an empty result.  ``length`` may be 65 to 319.
    """
    if not GRAM < length < GRAM + 256:
        raise ValueError(f"length must be {GRAM + 1} to {GRAM + 255}, not {length}")
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    # Two hashes of id and text name a document; equal rows may share a name.
    rows = docs.select(F.struct(*[F.col(c) for c in columns]).alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.select("row", "text", F.xxhash64("id", "text").alias("k1"), F.xxhash64(F.lit(7), "text", "id").alias("k2"))

    listed = rows.select("k1", "k2", "text").mapInArrow(_list_anchors(length), "k1 long, k2 long, grams array<long>")
    places = staged(listed, "anchors").select("k1", "k2", F.explode("grams").alias("gram"))
    again = places.groupBy("gram").count().where("count > 1").select("gram", F.when(F.col("count") > FREQUENT, F.col("gram")).alias("often"))
    grams = F.collect_set("gram").alias("grams"), F.collect_set("often").alias("frequent")
    wanted = places.join(again, "gram").groupBy("k1", "k2").agg(*grams)
    wanted = staged(wanted, "repeated_anchors")
    total = wanted.agg(F.sum(F.size("grams"))).first()[0] or 0
    ranges = max(total // MERGE_ROWS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    runs = rows.select("k1", "k2", "text").join(wanted, ["k1", "k2"]).mapInArrow(_send_runs(length, ranges), "range int, run array<binary>")
    found = runs.groupBy("range").applyInPandas(_merge(length), "k1 long, k2 long, start long, end long")
    spans = staged(found, "repeated_spans").groupBy("k1", "k2").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    cut = rows.join(spans, ["k1", "k2"], "left").select("row", "text", _joined("found").alias("spans"))
    rest = [_rest(F.col("text"), F.col("spans"), whole) for whole in (False, True)]
    return cut.select("row", "spans", rest[0].alias("kept"), rest[1].cast("string").alias("kept_text"))
