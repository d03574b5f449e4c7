"""Words of many texts at once, as 64-bit keys in numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z when ``lower`` is set.  Keys are
polynomial hashes of the bytes.  Two lanes with different constants give
128-bit keys where a chance collision would change a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

U = np.uint64
BLOCK_BYTES = 1 << 20
_RATIOS = (0x9E3779B97F4A7C1B, 0xD1342543DE82EF93)


def _powers(ratio: int, n: int) -> np.ndarray:
    steps = np.full(n, ratio, dtype=U)
    steps[0] = 1
    return np.cumprod(steps, dtype=U)


@cache
def _tables(lane: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the lane's ratio and of its inverse modulo 2**64."""
    ratio = _RATIOS[lane]
    return _powers(ratio, size), _powers(pow(ratio, -1, 1 << 64), size)


@cache
def _letters(lane: int, lower: bool) -> np.ndarray:
    codes = np.random.default_rng(7 + lane).integers(1, 1 << 63, 256, dtype=U) | U(1)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def mixed(x: np.ndarray) -> np.ndarray:
    """The keys with their bits well spread, so that any bits can serve as a hash."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def _size(n: int) -> int:
    return max(BLOCK_BYTES * 2, 1 << int(n).bit_length())


def windows(keys: np.ndarray, length: int, lane: int = 0) -> np.ndarray:
    """Key of every run of ``length`` consecutive keys (one per start)."""
    if len(keys) < length:
        return np.empty(0, dtype=U)
    up, down = _tables(lane, _size(len(keys)))
    sums = np.zeros(len(keys) + 1, dtype=U)
    np.cumsum(keys * up[: len(keys)], out=sums[1:])
    starts = len(keys) - length + 1
    return mixed((sums[length:] - sums[:-length]) * down[:starts] + U(length))


class Words:
    """Word keys of a block of texts; text ``i`` owns ``keys[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: list[bytes], lower: bool, lanes: int = 1):
        data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
        gap = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        if not gap[0]:
            edges = np.concatenate(([0], edges))
        starts, ends = edges[::2], edges[1::2]
        self.keys = []
        for lane in range(lanes):
            up, down = _tables(lane, _size(len(data)))
            sums = np.zeros(len(data) + 1, dtype=U)
            np.cumsum(_letters(lane, lower)[data] * up[: len(data)], out=sums[1:])
            self.keys.append(mixed((sums[ends] - sums[starts]) * down[starts]))
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.bounds = np.searchsorted(starts, offsets)

    def whole(self, length: int) -> np.ndarray:
        """For every window start, whether the window lies within one text."""
        n = len(self.keys[0])
        owner = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        return owner[: max(0, n - length + 1)] == owner[length - 1 :]


def blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``BLOCK_BYTES`` in all."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= BLOCK_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encoded(texts) -> list[bytes]:
    """UTF-8 bytes of the texts, a missing text as an empty one."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def signed(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.int64)
