"""Hashes of all words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20
_UP = np.cumprod(np.full(_CHUNK, _BASE, np.uint64))
_DOWN = np.cumprod(np.full(_CHUNK, pow(_BASE, -1, 2**64), np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of the UTF-8 texts, in order, and the number of words of each text.

    Words are separated by ASCII white space.  A word's hash is a difference of
    running sums of its bytes, each times a power of an odd base, divided by
    the power at which the word starts.
    """
    data = b"\n".join([*texts, b""])
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + _CHUNK, len(data))
        cut = max(data.rfind(b" ", at, end), data.rfind(b"\n", at, end)) + 1
        if not cut:  # a single word of the size of a chunk
            cut = data.find(b"\n", end) + 1
        part = np.frombuffer(data, np.uint8, cut - at, at)
        up, down = (_UP, _DOWN) if len(part) <= _CHUNK else (np.resize(_UP, len(part)), np.resize(_DOWN, len(part)))
        space = _SPACE[part]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
        first, last = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[part] * up[: len(part)])])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        at = cut
    found = np.concatenate([np.zeros(0, np.uint64), *hashes])
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return found, np.diff(np.searchsorted(np.concatenate([np.zeros(0, np.int64), *starts]), bounds))


def slices(batch: pd.DataFrame | pd.Series, texts: pd.Series, rows: int = 512, chars: int = 1 << 21) -> Iterator:
    """Cut a batch into parts of bounded size, or of one row."""
    total = np.cumsum(texts.str.len().fillna(0).to_numpy())
    at = 0
    while at < len(batch):
        before = total[at - 1] if at else 0
        end = min(max(at + 1, int(np.searchsorted(total, before + chars, "right"))), at + rows)
        yield batch.iloc[at:end]
        at = end
