"""Token ids of whole texts, with the pieces between spaces remembered.

Byte-pair tokenizers split a text into short pieces and encode each piece on
its own, so a text's ids are the ids of its pieces in a row. Encoding a piece
once per Python worker and looking it up afterwards gives the library's exact
ids at a fraction of its time. Cuts are made only where the tokenizer cuts too.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from blotter.llm.word_hashes import in_parts

#: Letters that every tokenizer's split pattern also takes for letters.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_WORD = re.compile(rf" ?[{_LETTERS}]+")
_PLAIN = re.compile(rf"[{_LETTERS}]+")
_PIECES = re.compile(rf" ?[{_LETTERS}]+(?=[\s.,;:!?]|$)|\n(?=[{_LETTERS}])|\s*\S+|\s+")
_CHUNKS = re.compile(r"\s*\S+|\s+")
#: A space before other white space or the end: white space must then be cut as a run.
_LOOSE_SPACE = re.compile(r" (?!\S)")
#: Python counts these as white space, the tokenizers don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class PieceEncoder:
    """Encodes texts with one tokenizer file, remembering pieces.

    ``counts=True`` keeps only the number of tokens of each piece. Special
    strings inside a text are treated as the tokenizer treats them by default.
    Once ``limit`` pieces are held, those not met again are forgotten in turn.
    """

    def __init__(self, path: str, counts: bool = False, limit: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit, self.counts = limit, counts
        self.join = sum if counts else b"".join
        self.known: dict = {}  # values of pieces
        self.older: dict = {}

    def pieces(self, texts: list[str | None]) -> Iterator[tuple[list[str], list]]:
        """Each text cut before white space, and the parts' values. Parts after the first may lack the space before them."""
        for _, part in in_parts(texts):
            loose = [bool(t and _LOOSE_SPACE.search(t)) for t in part]
            cut = [
                [] if not t else t.split(" ") if not wide else [t] if _SEPARATORS.search(t) else _CHUNKS.findall(t)
                for t, wide in zip(part, loose)
            ]
            whole = {x for parts, wide in zip(cut, loose) for x in (parts if wide else parts[:1])}
            spaced = set().union(*(parts[1:] for parts, wide in zip(cut, loose) if not wide))
            exact, after_space = self._values(whole), self._after_space(spaced)
            for parts, wide in zip(cut, loose):
                first = parts if wide else parts[:1]
                yield parts, [*map(exact.__getitem__, first), *map(after_space.__getitem__, parts[len(first) :])]

    def encode(self, texts: list[str | None]) -> Iterator:
        """Each text's ids as little-endian unsigned 32-bit integers, or their number."""
        return (self.join(values) for _, values in self.pieces(texts))

    def words(self, parts: list[str]) -> Iterator[tuple[list[str], list]]:
        """Parts of ``pieces``, with the space before them, cut before all other white space too, and the values."""
        cut = [[p] if _SEPARATORS.search(p) else _PIECES.findall(p) for p in parts]
        values = self._values(set().union(*cut))
        return ((pieces, [values[x] for x in pieces]) for pieces in cut)

    def _after_space(self, parts: set[str]) -> dict:
        """Values of words with a space before them, by the words."""
        plain = {p for p in parts if _PLAIN.fullmatch(p)}
        split = {p: [" " + p] if _SEPARATORS.search(p) else _PIECES.findall(" " + p) for p in parts - plain}
        values = self._values({" " + p for p in plain}.union(*split.values()))
        found = {p: values[" " + p] for p in plain}
        found.update((p, self.join([values[x] for x in pieces])) for p, pieces in split.items())
        return found

    def _values(self, pieces: set[str]) -> dict:
        """The pieces' values; unknown ones are encoded."""
        if len(self.known) > self.limit:
            self.older, self.known = self.known, {}
        new = [x for x in pieces if x not in self.known]
        self.known.update((x, self.older[x]) for x in new if x in self.older)
        new = [x for x in new if x not in self.known]
        words = [x for x in new if _WORD.fullmatch(x)]
        if len(words) > 1 and self._learn_words(words):
            new = [x for x in new if x not in self.known]
        for piece, found in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False) if new else []):
            self.known[piece] = len(found.ids) if self.counts else np.array(found.ids, "<u4").tobytes()
        return {x: self.known[x] for x in pieces}

    def _learn_words(self, words: list[str]) -> bool:
        """Encode many plain words in one call, a line each, and tell them apart by the tokenizer's own word numbers."""
        found = self.tokenizer.encode("\n".join(words), add_special_tokens=False)
        at = np.array(found.word_ids, dtype=np.int64)
        steps = {2 * len(words) - 1: 2, len(words): 1}.get(int(at[-1]) + 1)  # with or without pieces for line ends
        if not steps:
            return False
        numbers = np.arange(len(words)) * steps
        starts, ends = np.searchsorted(at, numbers), np.searchsorted(at, numbers, "right")
        if self.counts:
            self.known.update(zip(words, (ends - starts).tolist()))
        else:
            ids = np.array(found.ids, "<u4").tobytes()
            self.known.update((w, ids[a:b]) for w, a, b in zip(words, (4 * starts).tolist(), (4 * ends).tolist()))
        return True


@lru_cache(maxsize=2)
def piece_encoder(path: str, counts: bool = False) -> PieceEncoder:
    """One encoder per Python worker and tokenizer file, so that later tasks find its pieces."""
    return PieceEncoder(path, counts)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file's path; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
