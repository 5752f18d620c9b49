"""Patched frame-of-reference coding of token ids.

Ids are cut into blocks of 1,024.  A block stores its least value once and every
id as the difference from it, in as many bits as most of the block's differences
need: the width is that of the percentile which makes the block smallest.  The
few larger differences leave their upper bits in an exception list.  An index of
block starts lets a reader unpack any range of blocks alone.

Layout, little-endian: ``PFR1``, the number of ids and of blocks (unsigned 32-bit);
for each block its least value (32-bit), width (8-bit) and number of exceptions
(16-bit); where each block starts (32-bit, one more than blocks); then the blocks:
packed differences, places of the exceptions (16-bit) and their upper bits (32-bit).
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
PERCENTILES = (50, 75, 90, 95, 98, 100)
_MAGIC = b"PFR1"
_EXCEPTION_BYTES = 6
#: Widths that need no work on single bits.
_WHOLE = {8: "u1", 16: "<u2", 32: "<u4"}


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits that unsigned 32-bit values need; a double's exponent holds that number exactly."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def pack_ids(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids."""
    blocks = -(-len(ids) // BLOCK)
    values = np.pad(ids.astype(np.uint32), (0, blocks * BLOCK - len(ids)), mode="edge" if len(ids) else "constant")
    values = values.reshape(blocks, BLOCK)
    least = values.min(1) if blocks else np.zeros(0, np.uint32)
    values = values - least[:, None]
    bits = _bit_lengths(values)
    ordered = np.sort(bits, axis=1)
    widths = ordered[:, [max(0, p * BLOCK // 100 - 1) for p in PERCENTILES]]
    over = np.stack([(bits > widths[:, [k]]).sum(1) for k in range(len(PERCENTILES))], 1)
    sizes = widths.astype(np.int64) * (BLOCK // 8) + over * _EXCEPTION_BYTES
    best = sizes.argmin(1) if blocks else np.zeros(0, np.int64)
    width, excess, size = (x[np.arange(blocks), best] for x in (widths, over, sizes))
    packed: list[bytes] = [b""] * blocks
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        if w in _WHOLE:
            rows = values[own].astype(_WHOLE[w]).view(np.uint8)
        else:
            low = (values[own][:, :, None] >> np.arange(w, dtype=np.uint32)) & np.uint32(1)
            rows = np.packbits(low.astype(np.uint8).reshape(len(own), -1), axis=1, bitorder="little")
        for block, row in zip(own, rows, strict=True):
            large = np.flatnonzero(bits[block] > w)
            upper = values[block, large].astype(np.uint64) >> np.uint64(w)
            packed[block] = row.tobytes() + large.astype("<u2").tobytes() + upper.astype("<u4").tobytes()
    starts = np.concatenate([[0], np.cumsum(size)])
    head = np.array([len(ids), blocks], "<u4").tobytes()
    index = least.astype("<u4").tobytes() + width.tobytes() + excess.astype("<u2").tobytes() + starts.astype("<u4").tobytes()
    return _MAGIC + head + index + b"".join(packed)


def unpack_ids(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Decode the blocks from ``first`` up to ``last``, by default all."""
    if data[:4] != _MAGIC:
        raise ValueError("not packed token ids")
    total, blocks = (int(x) for x in np.frombuffer(data, "<u4", 2, 4))
    at, fields = 12, []
    for kind, count in (("<u4", blocks), ("u1", blocks), ("<u2", blocks), ("<u4", blocks + 1)):
        fields.append(np.frombuffer(data, kind, count, at))
        at += fields[-1].nbytes
    least, width, excess, starts = fields
    last = max(first, blocks if last is None else min(last, blocks))
    out = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[first:last]):
        own = np.flatnonzero(width[first:last] == w) + first
        size = int(w) * (BLOCK // 8)
        rows = np.stack([np.frombuffer(data, np.uint8, size, at + starts[b]) for b in own])
        if w in _WHOLE:
            out[own - first] = rows.view(_WHOLE[w])
            continue
        bits = np.unpackbits(rows, axis=1, bitorder="little").reshape(len(own), BLOCK, int(w))
        # Whole bytes of each value's bits, then the bytes as one integer.
        octets = np.zeros((len(own), BLOCK, 4), np.uint8)
        found = np.packbits(bits, axis=2, bitorder="little")
        octets[:, :, : found.shape[2]] = found
        out[own - first] = octets.view("<u4")[:, :, 0]
    for b in np.flatnonzero(excess[first:last]) + first:
        lists = at + int(starts[b]) + int(width[b]) * (BLOCK // 8)
        places = np.frombuffer(data, "<u2", excess[b], lists)
        upper = np.frombuffer(data, "<u4", excess[b], lists + 2 * int(excess[b]))
        out[b - first, places] |= upper << np.uint32(width[b])
    out += least[first:last, None]
    return out.ravel()[: max(0, total - first * BLOCK)]
