"""Words of many texts as numbers, and hashes of all runs of consecutive words.

Everything is computed on arrays over a whole batch of texts, not word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes of text that are hashed at once; only a longer word makes a larger array.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(3).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WordCodes:
    """Gives each word of texts its 64-bit number; words are runs of anything but ASCII white space."""

    def __init__(self):
        self._grow(BLOCK)

    def _grow(self, n: int) -> None:
        self.powers, self.inverses = _powers(_BASE, n), _powers(_INVERSE, n)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words, and how many words each text has."""
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        edges = np.flatnonzero(np.diff(_WHITE[data]))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        codes, at = [np.empty(0, np.uint64)], 0
        while at < len(starts):
            first = starts[at]
            to = max(at + 1, int(np.searchsorted(ends, first + BLOCK, side="right")))
            part = data[first : ends[to - 1]]
            if len(part) > len(self.powers):
                self._grow(len(part))
            # A word's polynomial is a difference of two running sums, moved to the same place for all words.
            sums = np.append(np.uint64(0), np.cumsum(_BYTES[part] * self.powers[: len(part)], dtype=np.uint64))
            begin = starts[at:to] - first
            codes.append(_mixed((sums[ends[at:to] - first] - sums[begin]) * self.inverses[begin]))
            at = to
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        stops = np.searchsorted(starts, np.cumsum(sizes + 1))
        return np.concatenate(codes), np.diff(stops, prepend=0)


def text_parts(sizes: np.ndarray, limit: int = BLOCK) -> Iterator[slice]:
    """Slices of a batch of texts with about ``limit`` characters each, for even memory."""
    part = np.cumsum(sizes) // limit
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, stop in zip(cuts, np.append(cuts, len(sizes))[1:], strict=True):
        yield slice(int(start), int(stop))


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive codes; none if there are fewer."""
    n = len(codes) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total, done = np.zeros(n, np.uint64), 0
    part, width = codes, 1  # hashes of all runs of `width`, a power of two
    while done < size:
        factor = np.uint64(pow(_BASE, width, 1 << 64))
        if size & width:
            total = total * factor + part[done : done + n]
            done += width
        if done < size:
            part = part[:-width] * factor + part[width:]
        width *= 2
    return _mixed(total)


def running_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    least, width = values, 1
    while 2 * width <= size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(values) - size + 1], least[size - width :])
