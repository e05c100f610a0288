"""Short fingerprints whose likeness estimates how much text two documents share.

One-permutation MinHash hashes every run of five words once. The top bits of a
hash name its bin, and each bin keeps its smallest hash. An empty bin takes the
value of the first filled bin in a fixed random order of its own, the same for
every document. Four bits of each bin are kept, drawn anew for each bin so that bins
with one borrowed value don't all agree by one chance; the share of bins that
agree by chance is taken off again when fingerprints are compared.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.joins import small_side
from blotter.sources.tables import read_table

BIN_BITS = 8
BINS = 1 << BIN_BITS
BITS = 4  # kept of each bin
PER_WORD = 64 // BITS  # bins in one packed integer
_REST = (1 << (64 - BIN_BITS)) - 1  # a hash without its bin; all ones mark an empty bin
WORDS = 5
#: Places of a bin's order that are drawn beforehand; the others follow by hash.
TRIES = 16


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def _filled(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_REST)) != _REST


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words; fewer words count as one run, none give no hashes."""
    words = F.filter(F.split(F.lower(text), "[ \\t-\\r]+"), lambda w: w != "")

    def runs(hashes: Column) -> Column:
        several = F.transform(
            F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WORDS - 1), F.lit(0))),
            lambda first, i: F.xxhash64(first, *(F.get(hashes, i + j) for j in range(1, WORDS))),
        )
        return F.when(F.size(hashes).between(1, WORDS - 1), F.array(F.xxhash64(hashes))).otherwise(several)

    return _with(F.transform(words, lambda w: F.xxhash64(w)), runs)


def fingerprint(text: Column) -> Column:
    """The packed fingerprint as an array of 64-bit integers; empty for texts without words and null."""
    signed = [b - BINS if b >= BINS // 2 else b for b in range(BINS)]
    marks = F.array(*(F.lit((b << (64 - BIN_BITS)) | _REST).cast("long") for b in signed))
    draw = Random(BINS)
    orders = F.from_json(F.lit(json.dumps([draw.sample(range(BINS), TRIES) for _ in range(BINS)])), "array<array<int>>")

    def smallest(hashes: Column) -> Column:
        return F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))

    def densified(bins: Column, filled: Column) -> Column:
        def borrowed(b: Column) -> Column:
            order = F.get(orders, b)
            tried = [F.get(bins, F.get(order, F.lit(t))) for t in range(TRIES)]
            rest = F.array_min(F.transform(filled, lambda value: F.struct(F.xxhash64(b, _bin(value)), value.alias("value"))))
            return F.coalesce(*(F.when(_filled(value), value) for value in tried), rest["value"])

        values = F.transform(bins, lambda value, b: F.when(_filled(value), value).otherwise(borrowed(b)))
        # Odd factors below 2 ** 31 keep the products within 62 bits.
        return F.transform(values, lambda value, b: F.shiftright(value.bitwiseAND(F.lit((1 << 31) - 1)) * (b.cast("long") * 5308870 + 24691), 27))

    def fill(bins: Column) -> Column:
        return _with(F.filter(bins, _filled), lambda filled: densified(bins, filled))

    def packed(bins: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_WORD - 1)), lambda w: F.aggregate(
            F.slice(bins, w * PER_WORD + 1, F.lit(PER_WORD)), F.lit(0).cast("long"),
            lambda held, value: F.shiftleft(held, BITS).bitwiseOR(value.bitwiseAND(F.lit((1 << BITS) - 1))),
        ))

    def of(hashes: Column) -> Column:
        bins = _with(F.sort_array(F.concat(hashes, marks)), smallest)
        return F.when(F.size(hashes) > 0, _with(_with(bins, fill), packed)).otherwise(F.array().cast("array<long>"))

    return _with(shingle_hashes(F.coalesce(text, F.lit(""))), of)


def as_text(packed: Column) -> Column:
    """A fingerprint as hexadecimal digits, one per bin."""
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common word runs, 0 to 1; two texts without words are alike."""

    def equal_bins(x: Column, y: Column) -> Column:
        differ = x.bitwiseXOR(y)
        for shift in (1, 2):
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, shift))
        return PER_WORD - F.bit_count(differ.bitwiseAND(F.lit(0x1111111111111111)))

    equal = F.aggregate(F.zip_with(a, b, equal_bins), F.lit(0), lambda n, x: n + x)
    chance = 1 / (1 << BITS)
    estimate = F.greatest((equal / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(estimate)


def with_next(docs: DataFrame, columns: list[str], width: int = 5000) -> DataFrame:
    """Add ``next_<column>`` from the document that follows in descending ``doc_id`` order.

    The first document follows the last. Ids are cut into spans of ``width``,
    each handled by one task; a copy of the next span's first document closes
    each span.
    """
    docs = docs.withColumn("_span", F.floor(F.col("doc_id") / width))
    order = Window.orderBy(F.desc_nulls_last("_span"))  # one row per span
    heads = docs.groupBy("_span").agg(F.max("doc_id").alias("head"))
    first = F.first("head").over(order.rowsBetween(Window.unboundedPreceding, 0))
    heads = heads.select("_span", F.coalesce(F.lead("head").over(order), first).alias("doc_id"))
    closing = docs.drop("_span").join(small_side(heads), "doc_id")
    both = docs.withColumn("_closing", F.lit(False)).unionByName(closing.withColumn("_closing", F.lit(True)))
    span = Window.partitionBy("_span").orderBy("_closing", F.desc_nulls_last("doc_id"))
    following = both.withColumns({f"next_{c}": F.lead(c).over(span) for c in columns})
    return following.where(~F.col("_closing")).drop("_span", "_closing")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with the second half overwritten by the next document's start."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("own", fingerprint(F.col("text"))), ["text", "own"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "own", "next_own")
    docs = docs.select("*", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("changed"))
    return docs.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
