"""The language of a text, by how few phrases of labelled text it can be put together from.

For each language a suffix automaton is built over a sample of its labelled
text. It knows every run of letters that occurs there. Another text is parsed
into phrases: each is the longest run from where the last one ended that the
language knows. Text in the same language takes few long phrases. A phrase
costs as many bits as are needed to point into the sample, and the language
with the fewest bits wins.

Automata are read as tables from state and letter to the next state, so many
texts take a step at once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import in_small_batches
from blotter.llm.word_hashes import in_parts
from blotter.sources.tables import read_table

UNKNOWN = "und"
#: Bounds of the labelled sample: passages of a language, their length in characters, letters learned of one language and of all.
PASSAGES, PASSAGE, LETTERS, ALL_LETTERS = 200, 1000, 60_000, 400_000
SYMBOLS = 64  # 0 parts words; then come the most frequent letters, those that share a symbol, and the filler
_COMMON, _FILLER = 46, SYMBOLS - 1
BLOCK = 512  # letters parsed in one go; each block begins a phrase


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)


def automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The suffix automaton of a sequence: each state's next states; state 0 is the start."""
    following, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        state, at = len(following), last
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = following[at][symbol]
            if length[target] > length[at] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return following


class Languages:
    """Automata of several languages, learned from (language, text) pairs."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        counts = Counter(c for _, text in samples for c in text.lower() if c.isalpha())
        letters = np.flatnonzero(_letters())
        self.symbols = np.zeros(0x110000, np.uint8)
        self.symbols[letters] = 1 + _COMMON + letters % (_FILLER - _COMMON - 1)
        for k, (letter, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:_COMMON]):
            self.symbols[ord(letter)] = 1 + k
        self.names = sorted({name for name, _ in samples})
        most = min(LETTERS, ALL_LETTERS // max(1, len(self.names)))
        self.tables, self.bits = [], []
        for name in self.names:
            learned = np.concatenate([self.read(text) for own, text in samples if own == name])[:most]
            self.tables.append(self._table(automaton(learned.tolist())))
            self.bits.append(math.log2(len(learned) + 2))

    def read(self, text: str) -> np.ndarray:
        """The text's symbols; whatever lies between words counts as one."""
        found = self.symbols[_codes(text)]
        return found[(found > 0) | (np.roll(found, 1) > 0)]

    @staticmethod
    def _table(following: list[dict[int, int]]) -> np.ndarray:
        """Twice the next state's row, plus 1 where a new phrase begins with the symbol.

        After the automaton's states comes one that no symbol continues: it
        stands before the text and after symbols that the language lacks.
        """
        lost = len(following)
        states = np.repeat(np.arange(len(following)), [len(f) for f in following])
        symbols = np.array([s for f in following for s in f], np.int64)
        table = np.full((lost + 1, SYMBOLS), -1, np.int32)
        table[states, symbols] = np.array([t for f in following for t in f.values()], np.int64) * SYMBOLS * 2
        begin = np.where(table[0] < 0, lost * SYMBOLS * 2, table[0]) + 1
        table = np.where(table < 0, begin, table).astype(np.int32)
        table[:, _FILLER] = np.arange(lost + 1) * SYMBOLS * 2
        return table.ravel()

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text takes in each language, one row per text."""
        blocks = np.array([-(-len(t) // BLOCK) for t in texts])
        filled = [np.pad(t, (0, b * BLOCK - len(t)), constant_values=_FILLER) for t, b in zip(texts, blocks)]
        steps = np.ascontiguousarray(np.concatenate([np.zeros(0, np.uint8), *filled]).reshape(-1, BLOCK).T)
        owner = np.repeat(np.arange(len(texts)), blocks)
        found = np.zeros((len(texts), len(self.names)))
        for k, table in enumerate(self.tables):
            state, begun = np.full(len(owner), len(table) * 2 - SYMBOLS * 2, np.int32), np.zeros(len(owner), np.int32)
            for step in steps:
                state = table[(state >> 1) + step]
                begun += state & 1
            found[:, k] = np.bincount(owner, begun, len(texts))
        return found

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and its share of the weight 2 ** -bits of all."""
        names, scores = [], []
        for _, part in in_parts(texts):
            symbols = [self.read(t or "") for t in part]
            bits = self.phrases(symbols) * np.array(self.bits)
            best = bits.argmin(axis=1) if self.names else np.zeros(len(part), int)
            for own, cost, k in zip(symbols, bits, best):
                known = len(cost) > 0 and own.any()
                names.append(self.names[k] if known else UNKNOWN)
                scores.append(float(1 / np.exp2(np.maximum(cost[k] - cost, -1000)).sum()) if known else 0.0)
        return names, scores


@lru_cache(maxsize=1)
def languages(samples: tuple[tuple[str, str], ...]) -> Languages:
    """Built once in each Python worker; the samples are much smaller than the tables."""
    return Languages(samples)


def labelled_sample(docs: DataFrame) -> tuple[tuple[str, str], ...]:
    """About ``PASSAGES`` different passages of each ``lang``, chosen and cut by a hash of the text.

    Rows without language or letter are left out.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row for each language
    if not counts:
        return ()
    share = F.coalesce(*[F.when(F.col("lang") == name, F.lit(min(1.0, PASSAGES / n))) for name, n in sorted(counts.items())])
    drawn = known.withColumn("_h", F.xxhash64("text")).where(F.pmod(F.col("_h"), F.lit(1 << 20)) < share * (1 << 20))
    start = F.pmod(F.shiftright("_h", 20), F.greatest(F.length("text") - PASSAGE, F.lit(1))).cast("int") + 1
    rows = drawn.select("_h", "lang", F.substring("text", start, F.lit(PASSAGE)).alias("text")).distinct()
    return tuple((r["lang"], r["text"]) for r in sorted(rows.collect()))


def language(text: Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """Struct of ``lang``, one of the samples' languages, and ``score``, from 0 to 1.

    Null texts and those without a letter are ``und`` with score 0; so is
    every text if there are no samples.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = languages(samples)
        for texts in batches:
            names, scores = model.predict(texts.tolist())
            yield pd.DataFrame({"lang": names, "score": scores})

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    samples = labelled_sample(docs.where(~held_out))
    found = in_small_batches(docs).select("doc_id", held_out.alias("held_out"), language(F.col("text"), samples).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
