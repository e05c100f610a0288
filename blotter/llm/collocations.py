"""Phrases of two or three words that occur together more often than their parts suggest.

Texts are parsed without regard to documents: punctuation and line ends part
them into pieces, and a long piece is cut into chunks before each word whose
hash says so. Equal passages are thus cut alike wherever they stand, and their
chunks are kept once in a dictionary, with the number of times that each was
met. A chunk also holds the first two words of the one after it, so every
phrase lies whole in the chunk in which it begins, and is counted there only.

Phrases are counted inside the dictionary's chunks, times the chunks' numbers.
Numbers are first added up by a short hash, for words and pairs, then for runs
of three words whose pairs are frequent. Only phrases whose hash was met often
enough are written out and counted exactly, so the many phrases that occur once
or twice are never moved as text. Frequent hashes are kept as bits in a filter
of bounded size, so the dictionary is never shuffled to look them up. The filter
may let a rare phrase through, which the exact count then drops.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.batches import in_small_batches
from blotter.operators.joins import small_side, stored
from blotter.session import job_folder, with_setting
from blotter.sources.tables import read_table

MOST_WORDS = 3
LONG_PIECE = 16  # words; shorter pieces are one chunk
CUT_ONE_IN = 8  # words at which a long piece is cut
RANKED_IN = 32  # parts of a language
HASH_BITS = 40  # fewer bits make less to shuffle; phrases that share a hash are told apart by the exact count
FILTER_ROW = 1024  # numbers of 64 bits in a row of the filter
KEYS_PER_NUMBER = 4
MOST_FILTER_ROWS = 16_384  # 128 MB
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ENDS = re.compile(rb"[.,;:!?\n-\r]+")


def chunks_of(text: bytes) -> Iterator[tuple[bytes, int]]:
    """The chunks of a text in UTF-8, and how many of their last words belong to the next chunk."""
    for piece in _ENDS.split(text.lower()):  # of bytes, this lowers A-Z only
        words = piece.split()
        if len(words) <= LONG_PIECE:
            if words:
                yield b" ".join(words), 0
            continue
        starts = [0, *(k for k in range(1, len(words)) if crc32(words[k]) % CUT_ONE_IN == 0), len(words)]
        for start, end in pairwise(starts):
            chunk = words[start : end + MOST_WORDS - 1]
            yield b" ".join(chunk), len(chunk) - (end - start)


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks of each ``lang`` with the number of times each was met (``times``).

    ``own`` is the number of words at which phrases begin that are counted in
    the chunk. A-Z are lowered. Null languages count as ``und``; null and empty
    texts have no chunks.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                times = Counter(chain.from_iterable(map(chunks_of, texts)))
                words, shared = zip(*times) if times else ((), ())
                yield pd.DataFrame({"lang": lang, "words": words, "shared": shared, "times": times.values()})

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    met = in_small_batches(texts).mapInPandas(parse, "lang string, words binary, shared int, times long")
    chunks = met.groupBy("lang", F.col("words").cast("string").alias("words"), "shared").agg(F.sum("times").alias("times"))
    return chunks.select("lang", "words", (F.size(F.split("words", " ")) - F.col("shared")).alias("own"), "times")


def _filter_place(key: Column, rows: int) -> tuple[Column, Column, Column]:
    """Where a key stands in a filter of so many rows: its row, the number in that row, and the three bits to set there."""
    spread = F.xxhash64(key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, at).bitwiseAND(63).cast("int")) for at in (46, 52, 58)]
    row = F.pmod(F.shiftrightunsigned(spread, 10).bitwiseAND((1 << 36) - 1), F.lit(rows)).cast("int")
    return row, spread.bitwiseAND(FILTER_ROW - 1).cast("int"), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


def keep_known(keys: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """A function that keeps the rows of a table whose named column is among the ``key`` values of ``keys``.

    It keeps all of those and a few others: about one in a hundred, more beyond
    ``MOST_FILTER_ROWS``. Nulls are dropped. Only the filter is sent to the tasks; the table stays where it is.
    """
    keys = stored(keys, "keys")
    rows = min(MOST_FILTER_ROWS, keys.count() // (FILTER_ROW * KEYS_PER_NUMBER) + 1)
    row, number, bits = _filter_place(F.col("key"), rows)
    blank = keys.sparkSession.range(rows * FILTER_ROW).select((F.col("id") / FILTER_ROW).cast("int").alias("row"), (F.col("id") % FILTER_ROW).cast("int").alias("number"), F.lit(0).cast("long").alias("bits"))
    numbers = keys.select(row.alias("row"), number.alias("number"), bits.alias("bits")).unionByName(blank).groupBy("row", "number").agg(F.bit_or("bits").alias("bits"))
    in_order = F.array_sort(F.collect_list(F.struct("number", "bits")))
    known = F.broadcast(stored(numbers.groupBy("row").agg(in_order["bits"].alias("numbers")), "filter"))

    def keep(df: DataFrame, column: str) -> DataFrame:
        row, number, bits = _filter_place(F.col(column), rows)
        return df.where(F.col(column).isNotNull()).join(known, (row == known["row"]) & (F.get(known["numbers"], number).bitwiseAND(bits) == bits), "left_semi")

    return keep


def phrase_counts(chunks: DataFrame, least: int) -> DataFrame:
    """Runs of one to three words that occur at least ``least`` times in a language: ``lang``, ``phrase``, ``size`` and ``f``."""
    split = chunks.select("lang", "own", "times", F.split("words", " ").alias("w"))
    begun = split.select("lang", "times", "w", F.explode(F.sequence(F.lit(0), F.col("own") - 1)).alias("at"))
    words = [F.get("w", F.col("at") + k) for k in range(MOST_WORDS)]

    def key(start: int, end: int) -> Column:
        return F.when(words[end - 1].isNotNull(), F.shiftrightunsigned(F.xxhash64("lang", *words[start:end]), 64 - HASH_BITS))

    def frequent(runs: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
        return keep_known(runs.groupBy("key").agg(F.sum("times").alias("f")).where(F.col("f") >= least).select("key"))

    short = begun.select("lang", "times", "w", "at", F.posexplode(F.array(key(0, 1), key(0, 2))).alias("more", "key")).where("key IS NOT NULL")
    keep = frequent(short)
    # Three words can only be frequent if the first two and the last two are.
    long = begun.select("lang", "times", "w", "at", F.lit(2).alias("more"), key(0, 3).alias("key"), key(0, 2).alias("first"), key(1, 3).alias("rest"))
    for pair in ("first", "rest"):
        long = keep(long, pair)
    long = long.drop("first", "rest")
    met = keep(short, "key").unionByName(frequent(long)(long, "key"))
    phrases = met.select("lang", F.array_join(F.slice("w", F.col("at") + 1, F.col("more") + 1), " ").alias("phrase"), "times")
    counts = phrases.groupBy("lang", "phrase").agg(F.sum("times").alias("f")).where(F.col("f") >= least)
    return counts.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "f")


def score(a: Column, l: Column, r: Column) -> Column:
    """``a * a / (l * r)`` in millionths, rounded down; exact for counts up to a quadrillion."""
    a, l, r = (value.cast("decimal(15,0)") for value in (a, l, r))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, inside: int = 50) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language.

    A phrase that occurs ``a`` times and whose first and last part, at its
    weakest cut, occur ``l`` and ``r`` times scores ``a * a / (l * r)`` in
    millionths. Phrases that lie inside a longer one with at least ``inside``
    percent of their number are left out. ``n`` counts the language's words.
    ``docs`` needs ``text`` and ``lang``; other columns are ignored, repeated
    rows count each time, and an empty table gives no phrases.
    """
    folder = job_folder(docs.sparkSession, "collocations")

    def compressed(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    with with_setting(docs.sparkSession, FREE_SHUFFLES, "true"):  # each step's shuffle files go when its rows are written
        chunks = compressed(chunk_dictionary(docs), "chunks")
        counts = compressed(phrase_counts(chunks, least), "phrases")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))

    longest = counts.where(F.col("size") == MOST_WORDS)
    within = F.explode(F.array(F.substring_index("phrase", " ", MOST_WORDS - 1), F.substring_index("phrase", " ", 1 - MOST_WORDS)))
    covered = longest.select("lang", within.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    phrases = counts.where(F.col("size") > 1).join(covered, ["lang", "phrase"], "left")
    phrases = phrases.where((F.col("size") == MOST_WORDS) | F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("f")))

    parts = small_side(counts.where(F.col("size") < MOST_WORDS).select("lang", "phrase", "f"))
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size")
    words = {"first": F.col("k"), "rest": F.col("k") - F.col("size")}
    cuts = cuts.withColumns({side: F.call_function("substring_index", F.col("phrase"), F.lit(" "), at) for side, at in words.items()})
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    cuts = cuts.withColumn("score", score(F.col("a"), F.col("l"), F.col("r")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    scored = scored.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_IN)))
    for keys in (["lang", "_part"], ["lang"]):  # the best of each part first, so that no task ranks a whole language
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        scored = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    best = scored
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
