"""Token ids of many texts at once.

Byte-pair tokenizers cut a text into words and encode each piece on its own, so
a text's ids are the ids of its pieces in a row. Pieces are found and hashed
with array operations over a batch of texts. The ids of those met before are
copied from one long array; only new pieces go to the tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from blotter.llm.encoding import PieceEncoder
from blotter.llm.word_hashes import byte_powers, in_parts, mix

_WEIGHTS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 64, 256, np.uint64)
#: After a space, white space and bytes that may begin it in UTF-8: there the space can belong to a longer run.
_MAY_BE_SPACE = np.isin(np.arange(256), [32, *range(9, 14), 0xC2, 0xE1, 0xE2, 0xE3])
LONGEST = 64  # bytes of pieces that are remembered
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_LATIN = (np.arange(256) >= 0x80) & ~np.isin(np.arange(256), [0x97, 0xB7])  # after 0xC3: letters with accents, no times or division sign
_STOP = np.isin(np.arange(256), [*b".,;:!?\n"])


def piece_starts(read: np.ndarray) -> np.ndarray:
    """Marks the bytes of UTF-8 text before which every tokenizer here cuts too."""
    cut = np.zeros(len(read), bool)
    if len(read) > 2:
        before, here, after = read[:-2], read[1:-1], read[2:]
        cut[:-1] = (read[:-1] == 32) & ~_MAY_BE_SPACE[read[1:]]
        cut[2:] |= _STOP[after] & (_LETTER[here] | ((before == 0xC3) & _LATIN[here]))
        cut[2:] |= _LETTER[after] & (here == 10) & (before < 0x80) & ~_SPACE[before]  # one line end between words
    return cut


class TextEncoder:
    """Gives the tokenizer's own ids; memory stays within ``slots`` pieces and ``most`` ids.

    Each piece has one slot, named by its hash. A piece that finds another one
    in its slot is encoded anew and takes its place.
    """

    def __init__(self, path: str, slots: int = 1 << 21, most: int = 8_000_000):
        self.pieces = PieceEncoder(path, limit=1)
        self.tokenizer = self.pieces.tokenizer
        self.keys, self.starts, self.counts = np.zeros(slots, np.uint64), np.zeros(slots, np.int32), np.zeros(slots, np.int32)
        self.ids, self.used = np.zeros(most, np.uint32), 0

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; null counts as empty."""
        for _, part in in_parts(texts):
            data = [(t or "").encode("utf-8", "replace") for t in part]
            starts = np.cumsum([0, *map(len, data)])
            ids, ends = self._encode(b"".join(data), starts)
            yield from (ids[a:b] for a, b in zip(ends, ends[1:]))

    def _encode(self, data: bytes, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of joined texts, and where each text's begin."""
        if not data:
            return self.ids[:0], np.zeros(len(texts), np.int64)
        read = np.frombuffer(data, np.uint8)
        begins = np.append(piece_starts(read), True)
        begins[texts[1:] - 1] &= read[texts[1:] - 1] != 32  # a text's last space isn't cut off from those before it
        begins[texts] = True
        at = np.flatnonzero(begins)
        lengths = np.diff(at)
        up, down = byte_powers(len(read) + 1)
        sums = np.zeros(len(read) + 1, np.uint64)
        np.cumsum(_WEIGHTS[read] * up[: len(read)], out=sums[1:])
        at = at[:-1]
        keys = mix((sums[at + lengths] - sums[at]) * down[at])

        slots = (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)
        starts, counts = self.starts[slots].astype(np.int64), self.counts[slots]
        missed = np.flatnonzero((self.keys[slots] != keys) | (lengths > LONGEST))
        ids = self.ids
        if len(missed):
            pieces = [data[a : a + n] for a, n in zip(at[missed].tolist(), lengths[missed].tolist())]
            order = {piece: k for k, piece in enumerate(dict.fromkeys(pieces))}
            known = self.pieces._values({piece.decode() for piece in order})
            found = [known[piece.decode()] for piece in order]
            new = np.frombuffer(b"".join(found), "<u4")
            sizes = np.array([len(x) // 4 for x in found])
            if self.used + len(new) > len(self.ids):
                self.keys[:], self.used = 0, 0
                hits = np.ones(len(keys), bool)
                hits[missed] = False
                if len(new) > len(self.ids) or hits.any():  # the ids found before are about to be overwritten
                    ids = np.concatenate([self.ids, new])
            base = self.used if ids is self.ids else len(self.ids)
            which = np.array([order[piece] for piece in pieces])
            ends = np.cumsum(sizes)
            starts[missed], counts[missed] = (ends - sizes)[which] + base, sizes[which]
            if ids is self.ids:
                self.ids[base : base + len(new)] = new
                self.used += len(new)
                short = missed[lengths[missed] <= LONGEST]
                self.keys[slots[short]], self.starts[slots[short]], self.counts[slots[short]] = keys[short], starts[short], counts[short]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])
        return ids[places], ends[np.searchsorted(at, texts)]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and tokenizer file, so that later tasks find its pieces."""
    return TextEncoder(path)
