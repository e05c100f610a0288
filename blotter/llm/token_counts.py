"""Token counts for every prefix of a text that ends between words.

The count of a prefix is the count of the prefix one word shorter plus the
tokens of that word. Words of more than 32 characters, such as sentences in
scripts without spaces, also have a count at the end of each of their tokens.
The stored table of running counts then answers how many
tokens the first n characters take, or how many characters fit a budget,
without encoding the text again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import in_small_batches
from blotter.llm.encoding import PieceEncoder, piece_encoder, tokenizer_file
from blotter.sources.tables import read_table

#: Running totals: text[:ends[i]] takes tokens[i] tokens.
PREFIX_TYPE = "struct<ends: array<int>, tokens: array<int>>"
LONG_WORD = 32
_BREAKS = re.compile(r"[^\S ]+")  # line ends and tabs; texts are cut at spaces anyway
_LONG_WORDS = re.compile(rf"\S{{{LONG_WORD + 1},}}")


def with_inner_ends(
    encoder: PieceEncoder, text: str, ends: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The running totals of ``text`` with those at word ends and in long words that lie between them."""
    breaks = (m.start() for m in _BREAKS.finditer(text))
    word_ends = {at for at in breaks if at and text[at - 1] != " "}.difference(ends.tolist())
    has_long = np.diff(ends, prepend=0).max() > LONG_WORD
    long_words = np.array([m.span() for m in _LONG_WORDS.finditer(text)] if has_long else [], np.int64).ravel()
    if not word_ends and not len(long_words):
        return ends, tokens
    hard = set(np.searchsorted(ends, long_words[1::2]).tolist())
    parts = sorted(hard.union(np.searchsorted(ends, list(word_ends)).tolist()))
    bounds, totals = [0, *ends.tolist()], [0, *tokens.tolist()]
    inner = {}
    easy = [n for n in parts if n not in hard]
    for n, (pieces, counts) in zip(easy, encoder.words([text[bounds[n] : bounds[n + 1]] for n in easy])):
        end, total = bounds[n], totals[n]
        for piece, count in zip(pieces, counts):
            end, total = end + len(piece), total + count
            if end in word_ends:
                inner[end] = total
    for n in hard:
        found = encoder.tokenizer.encode(text[bounds[n] : bounds[n + 1]], add_special_tokens=False)
        spans = np.array(found.offsets, np.int64).reshape(-1, 2) + bounds[n]
        whole = np.flatnonzero(spans[1:, 0] >= spans[:-1, 1])  # a character can take several tokens
        at = spans[whole, 1]
        in_long = np.searchsorted(long_words, at, "right") % 2 == 1
        inner.update((a, totals[n] + k + 1) for a, k, long in zip(at.tolist(), whole.tolist(), in_long.tolist()) if long or a in word_ends)
    inner.update(zip(bounds[1:], totals[1:]))
    order = sorted(inner)
    return np.array(order, np.int32), np.array([inner[end] for end in order], np.int32)


def with_prefix_counts(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "prefix") -> DataFrame:
    """Add column ``name`` with the token count of each prefix ending between words, or between tokens of a long word.

    ``ends`` holds the prefix lengths in characters and ``tokens`` their exact
    token counts; the last entry is the whole text. Null and empty texts get
    empty arrays. An existing column of that name is replaced.
    """

    @F.pandas_udf(PREFIX_TYPE)
    def prefixes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(tokenizer, counts=True)
        for texts in batches:
            ends, tokens = [], []
            values = texts.tolist()
            for value, (parts, counts) in zip(values, encoder.pieces(values)):
                lengths = np.fromiter(map(len, parts), np.int32, len(parts))
                if len(parts) > 1 and sum(lengths.tolist()) < len(value):  # cut at single spaces, which belong to the next part
                    lengths[1:] += 1
                totals = np.cumsum(lengths, dtype=np.int32), np.cumsum(np.array(counts, np.int32), dtype=np.int32)
                totals = with_inner_ends(encoder, value, *totals) if value else totals
                ends.append(totals[0])
                tokens.append(totals[1])
            yield pd.DataFrame({"ends": ends, "tokens": tokens})

    return in_small_batches(docs).withColumn(name, prefixes(F.col(text)))


def total_tokens(prefix: Column) -> Column:
    """Token count of the whole text."""
    return F.coalesce(F.try_element_at(prefix["tokens"], F.lit(-1)), F.lit(0)).cast("long")


def longest_prefix(prefix: Column, budget: int) -> Column:
    """Length in characters of the longest stored prefix of at most ``budget`` tokens."""
    fitting = F.size(F.filter(prefix["tokens"], lambda n: n <= budget))
    return F.when(fitting == 0, 0).otherwise(F.try_element_at(prefix["ends"], fitting))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = with_prefix_counts(docs, tokenizer_file("word_bpe_49k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total_tokens(F.col("prefix")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
