"""64-bit hashes of the words and word shingles of many texts at once.

Words are runs of bytes other than space and tab to carriage return, with A-Z
lowered. Every byte value has a random 64-bit weight; a word's hash is the
mixed sum of its bytes' weights times powers of an odd number, taken from one
running sum over the batch, so the cost per byte is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_WEIGHTS = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 64, 256, np.uint64)[_LOWER]
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Characters of scripts without spaces between words: where each range begins and where it has ended.
_UNSPACED = np.array([
    0x0E00, 0x10A0, 0x1780, 0x1800, 0x1950, 0x1A00, 0x1A20, 0x1AB0, 0x2E80, 0x2FE0, 0x3000, 0x3130, 0x31A0, 0x3200,
    0x3400, 0x4DC0, 0x4E00, 0xA000, 0xA980, 0xAA00, 0xAA60, 0xAAE0, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x20000, 0x40000,
])
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
_STEPS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = np.ones((2, 1), np.uint64)


def byte_powers(n: int) -> np.ndarray:
    """Powers of the base and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        bases = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        steps = np.repeat(bases, 1 << (n - 1).bit_length(), axis=1)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def unspaced_edges(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces, such as Chinese or Thai, begin and end in UTF-8 text with a space after it."""
    at = np.flatnonzero(data >= 0xE0)
    long = data[at] >= 0xF0
    first, *more = (data[at + n].astype(np.int64) & 63 for n in range(4))
    codes = (first & 15) << 12 | more[0] << 6 | more[1]
    codes = np.where(long, (codes & 0x7FFF) << 6 | more[2], codes)
    unspaced = np.searchsorted(_UNSPACED, codes, "right") % 2 == 1
    return np.unique(np.concatenate([at[unspaced], (at + 3 + long)[unspaced]]))


class Words:
    """The words of a batch of texts: ``hashes``, byte places, and where each text's words start.

    With ``characters``, each character of a script without spaces is a word.
    """

    def __init__(self, texts: list[str | None], separators: np.ndarray = _SPACE, characters: bool = False):
        encoded = [(t or "").encode("utf-8", "replace") for t in texts]
        joined = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
        inside = ~separators[joined]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        if characters and len(cuts := unspaced_edges(joined)):
            cuts = cuts[inside[cuts - 1] & inside[cuts]]
            self.starts, self.ends = (np.sort(np.concatenate([places, cuts])) for places in (self.starts, self.ends))
        up, down = byte_powers(len(joined) + 1)
        sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(_WEIGHTS[joined] * up[: len(joined)], out=sums[1:])
        self._sums, self._down = sums, down
        self.hashes = self.prefix_hashes(None)
        self.text_starts = np.cumsum([1, *(len(e) + 1 for e in encoded)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def prefix_hashes(self, length: int | None) -> np.ndarray:
        """Hashes of the words' first ``length`` bytes (None: all)."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._down[self.starts])

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of ``k`` words, repeats included, and where each text's begin.

        A text of fewer words has its whole sequence as the only one; a text without words has none.
        """
        sums = np.zeros(max(0, len(self.hashes) - k + 1), np.uint64)
        for j in range(k):
            sums += self.hashes[j : j + len(sums)] * _STEPS[j]
        counts = np.diff(self.bounds)
        owner = np.repeat(np.arange(len(counts)), counts)
        full = owner[: len(sums)] == owner[k - 1 :][: len(sums)]
        hashes, owners = mix(sums[full]), owner[: len(sums)][full]
        short = np.flatnonzero((counts > 0) & (counts < k))
        if len(short):
            whole = np.zeros(len(short), np.uint64)
            for j in range(k - 1):
                has = counts[short] > j
                whole[has] += self.hashes[self.bounds[short[has]] + j] * _STEPS[j]
            hashes = np.concatenate([hashes, mix(whole + counts[short].astype(np.uint64))])
            owners = np.concatenate([owners, short])
            order = np.argsort(owners, kind="stable")
            hashes, owners = hashes[order], owners[order]
        return hashes, np.searchsorted(owners, np.arange(len(counts) + 1))


def in_parts(texts: list[str | None], most: int = 500_000) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of about ``most`` characters, each with the place of its first; a longer text stands alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most:
            yield first, texts[first : i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]
