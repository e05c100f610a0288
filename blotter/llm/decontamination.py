"""Search for passages of a benchmark in documents, edited ones included.

A random walk over a passage's words reads the word it stands on at every step
and then, by a coin tossed for that step and word, moves on or stays. The walks
through two passages a few edits apart soon read the same words again, so edit
distance becomes Hamming distance. Each repetition tosses new coins and samples
a few steps as a key. Windows of the documents whose key is that of a passage
are compared with the whole passage word by word. Passages too short for walks
are cut into one part more than they may have edits, so that one part is
unchanged in every copy; where a document has a part, it is compared too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import in_small_batches
from blotter.llm.names import unused_name
from blotter.llm.word_hashes import Words, in_parts, mix
from blotter.session import job_folder
from blotter.sources.tables import read_table

REPEATS = 12  # finds 99 percent of passages with a tenth of their words edited
SAMPLES = 3  # steps that make a key
WALK_WORDS = 8  # shorter passages are sought by their parts
BLOCK_BYTES = 5_000_000  # text of the passages that one search of the documents takes along
#: A table of known keys has at most 2 ** 22 places, so that a block's tables stay small; fuller ones only drop fewer windows.
KNOWN_BITS = 22
#: White space and ASCII marks part words, so that punctuation makes no difference.
_PARTING = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_COINS = mix(np.arange(1, 64 * REPEATS + 1, dtype=np.uint64)).reshape(REPEATS, 64)
_MIXER = np.uint64(0x9E3779B97F4A7C15)
PASSAGES_TYPE = "array<struct<item_id: bigint, start: int, end: int, edits: int, n_words: int>>"


def window_words(n: int) -> int:
    """Words of the windows that stand for a passage of ``n`` words: a power of two up to 16, at most two thirds of it."""
    return min(16, 1 << (2 * (n + 1) // 3).bit_length() - 1)


def walk_keys(
    words: np.ndarray, starts: np.ndarray, width: int, repeat: int, known: list[np.ndarray], learn: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """The starts of the windows worth a comparison, and the keys of their walks.

    ``known`` has a table for each sample with the low bits of the keys that
    passages have there; windows with others are dropped at once. With
    ``learn``, all windows stay and fill ``known``.
    """
    samples = np.sort(np.random.default_rng([width, repeat]).choice(2 * width, SAMPLES, replace=False))
    at, keys, step = starts, np.zeros(len(starts), np.uint64), 0
    for n, sample in enumerate(samples):
        for coins in _COINS[repeat, step:sample]:
            moves = ((words[at] ^ coins) * _MIXER) >> np.uint64(63)
            at = np.minimum(at + moves.astype(np.int64), starts + width - 1)
        step = sample
        keys = mix(keys ^ words[at])
        if learn:
            known.append(np.zeros(1 << min(max(12, 5 + len(keys).bit_length()), KNOWN_BITS), bool))
            known[n][(keys & np.uint64(len(known[n]) - 1)).astype(np.int64)] = True
        else:
            on = np.flatnonzero(known[n][(keys & np.uint64(len(known[n]) - 1)).astype(np.int64)])
            at, keys, starts = at[on], keys[on], starts[on]
    return starts, keys


def run_keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Keys of the runs of ``length`` words from each start."""
    keys = np.zeros(len(starts), np.uint64)
    for step in range(length):
        keys = mix(keys ^ words[starts + step])
    return keys


def alignment(item: np.ndarray, text: np.ndarray, anchored: bool = False) -> tuple[int, int]:
    """Fewest word edits between ``item`` and a stretch of ``text``, and where that ends.

    The stretch begins anywhere, or at the text's start if ``anchored``.
    """
    place = np.arange(len(text) + 1)
    row = place if anchored else np.zeros(len(place), np.int64)
    for n, word in enumerate(item):
        changed = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[n + 1], changed]) - place) + place
    end = int(row.argmin())
    return int(row[end]), end


class PassageIndex:
    """Keys of a block of passages, and the comparison with documents."""

    def __init__(self, items: list[tuple[int, str | None]], max_edits: float):
        self.max_edits = max_edits
        found = Words([text for _, text in items], _PARTING, characters=True)
        spans = zip(items, found.bounds, found.bounds[1:])
        self.items = [(item_id, found.hashes[a:b]) for (item_id, _), a, b in spans if b > a]
        self.sets = [frozenset(words.tolist()) for _, words in self.items]
        by_width, parts = defaultdict(list), defaultdict(list)
        for number, (_, words) in enumerate(self.items):
            if len(words) >= WALK_WORDS:
                by_width[window_words(len(words))].append(number)
                continue
            cuts = np.linspace(0, len(words), min(int(max_edits * len(words)) + 1, len(words)) + 1).astype(int)
            for a, b in zip(cuts, cuts[1:]):
                parts[b - a].append((run_keys(words, np.array([a]), b - a)[0], number, a))
        self.tables = []
        for length, rows in parts.items():
            keys, owners, shifts = (np.array(column) for column in zip(*sorted(rows)))
            self.tables.append((length, None, [], keys, owners, shifts))
        for width, numbers in by_width.items():
            words = np.concatenate([self.items[n][1] for n in numbers])
            lengths = np.array([len(self.items[n][1]) for n in numbers])
            counts = lengths - width + 1  # a window at every word, so that any part of a passage leads to it
            shifts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = np.repeat(np.cumsum(lengths) - lengths, counts) + shifts
            owners, shifts = np.repeat(numbers, counts).astype(np.int32), shifts.astype(np.int32)
            for repeat in range(REPEATS):
                known: list[np.ndarray] = []
                keys = walk_keys(words, starts, width, repeat, known, learn=True)[1]
                order = np.argsort(keys, kind="stable")
                self.tables.append((width, repeat, known, keys[order], owners[order], shifts[order]))

    def search(self, texts: list[str | None]) -> Iterator[list[dict]]:
        """The passages found in each text, each with its place in characters."""
        found = Words(texts, _PARTING, characters=True)
        pairs = []
        for width, repeat, known, keys, owners, shifts in self.tables:
            starts = np.arange(0, len(found.hashes) - width + 1, 1 if repeat is None else width // 2)
            owner = np.searchsorted(found.bounds, starts, "right")
            starts = starts[starts + width <= found.bounds[np.minimum(owner, len(texts))]]
            if repeat is None:
                seen = run_keys(found.hashes, starts, width)
            else:
                starts, seen = walk_keys(found.hashes, starts, width, repeat, known)
            low, high = np.searchsorted(keys, seen), np.searchsorted(keys, seen, "right")
            hits = np.repeat(np.arange(len(seen)), high - low)
            at = np.arange(len(hits)) - np.repeat(np.cumsum(high - low) - high, high - low)
            begins = starts[hits] - shifts[at]
            pairs.append(np.stack([np.searchsorted(found.bounds, starts[hits], "right") - 1, owners[at], begins], axis=1))
        matches: list[dict[int, dict]] = [{} for _ in texts]
        for text, number, low, high in self._stretches(np.concatenate(pairs)) if pairs else []:
            if number not in matches[text] or matches[text][number]["edits"]:
                self._compare(found, text, number, low, high, matches)
        for text, held in zip(texts, matches):
            rows = []
            for number, match in sorted(held.items()):
                data = text.encode("utf-8", "replace")
                start, end = (len(data[: match[k]].decode("utf-8", "ignore")) for k in ("start", "end"))
                rows.append({
                    "item_id": self.items[number][0], "start": start, "end": end, "edits": match["edits"],
                    "n_words": len(self.items[number][1]),
                })
            yield rows

    def _stretches(self, pairs: np.ndarray) -> list[list[int]]:
        """Text, passage, first and last begin of the places to compare; those that overlap are one, so no word is compared twice."""
        text, number, begin = pairs[np.lexsort(pairs.T[::-1])].T
        lengths = np.array([len(words) for _, words in self.items])
        reach = (lengths + 2 * (self.max_edits * lengths).astype(np.int64))[number[1:]]
        apart = (text[1:] != text[:-1]) | (number[1:] != number[:-1]) | (begin[1:] - begin[:-1] > reach)
        firsts = np.flatnonzero(np.concatenate([np.ones(min(1, len(text)), bool), apart]))
        lasts = np.append(firsts[1:], len(text))[: len(firsts)] - 1
        return np.stack([text[firsts], number[firsts], begin[firsts], begin[lasts]], axis=1).tolist()

    def _compare(self, found: Words, text: int, number: int, low: int, high: int, matches: list[dict[int, dict]]) -> None:
        """Keep the passage for the text if its words around begins ``low`` to ``high`` are near enough and nearer than before."""
        words = self.items[number][1]
        most = int(self.max_edits * len(words))
        first = max(low - most, int(found.bounds[text]))
        around = found.hashes[first : min(high + len(words) + most, int(found.bounds[text + 1]))]
        if len(self.sets[number].intersection(around.tolist())) < len(self.sets[number]) - most:
            return
        edits, end = alignment(words, around)
        best = matches[text].get(number)
        if edits > most or best and best["edits"] <= edits:
            return
        start = end - alignment(words[::-1], around[max(0, end - len(words) - most) : end][::-1], anchored=True)[1]
        base = found.text_starts[text]
        matches[text][number] = {
            "edits": edits, "start": int(found.starts[first + start] - base), "end": int(found.ends[first + end - 1] - base),
        }


def _search(items: list[tuple[int, str | None]], max_edits: float) -> Callable[[str], Column]:
    @F.pandas_udf(PASSAGES_TYPE)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(items, max_edits)
        for texts in batches:
            yield pd.Series([rows for _, part in in_parts(texts.tolist()) for rows in index.search(part)], dtype=object)

    return search


def with_passages(docs: DataFrame, items: DataFrame, max_edits: float = 0.2, name: str = "passages") -> DataFrame:
    """Add column ``name`` with the passages of ``items`` that each text holds.

    A passage (``item_id``, ``text``) counts as held if some stretch of the text
    differs from it by at most ``max_edits`` of its words; case A-Z, white space
    and ASCII marks make no difference. In scripts without spaces, such as
    Chinese or Thai, each character counts as a word. Each passage comes once per
    text with its best place in characters. Passages without words, null and
    empty texts match nothing; an existing column of that name is replaced. Many passages are sought block
    by block, so that neither the driver nor a task holds more than one block.
    """
    docs = in_small_batches(docs)
    spark = docs.sparkSession
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    docs = docs.withColumn(name, F.array().cast(PASSAGES_TYPE))
    for block in range(blocks):
        if block:
            folder = job_folder(spark, "passages")
            docs.write.parquet(folder)
            docs = spark.read.parquet(folder)
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(r.item_id, r.text) for r in part.select("item_id", "text").distinct().collect()]
        docs = docs.withColumn(name, F.concat(name, _search(rows, max_edits)("text")))
    return docs


def without_passages(docs: DataFrame, items: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """The same columns, without the documents that hold a passage of ``items``."""
    name = unused_name(docs, "passages")
    return with_passages(docs, items, max_edits, name).where(F.size(name) == 0).drop(name)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage held by a document: one row for each document and passage."""
    docs = with_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.explode("passages").alias("found")).select("doc_id", "found.*")
