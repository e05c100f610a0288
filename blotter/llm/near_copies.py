"""Groups of documents whose word runs are nearly the same.

Fast similarity sketching places the hashed word runs of a text into the
coordinates of a sketch, one round of placements after another, and stops when
every coordinate has a value; later rounds leave nothing empty, however short
the text. Two sketches agree in each coordinate with the probability of their
texts' similarity. Texts that agree in all coordinates of one band meet, and
the runs of texts that meet are compared in full.

Equal sets of runs are settled first, so copies cost one comparison. Texts that
meet in a band are gathered around the one with the most meetings. The texts
around one centre are dealt into blocks of bounded size, which the centre joins,
and each block reports groups, not pairs. Nearly all copies of one text are in one
group after that. Only texts outside the largest group are then compared with the
other blocks, so the work grows with the number of copies, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import in_small_batches
from blotter.llm.word_hashes import Words, in_parts, mix
from blotter.operators.graph import connected_components
from blotter.operators.joins import small_side
from blotter.session import job_folder
from blotter.sources.tables import read_table

ROWS, BANDS = 7, 64  # a pair at similarity 0.8 misses every band about 3 times in 10 million
SIZE = ROWS * BANDS
#: Texts and characters that one comparison holds from either of two blocks.
BLOCK_TEXTS, BLOCK_CHARS = 300, 2_000_000
_ROUNDS = mix(np.arange(1, 2 * SIZE + 1, dtype=np.uint64))
_MIXERS = mix(np.arange(1, ROWS + 1, dtype=np.uint64) << np.uint64(32)) | np.uint64(1)
_BAND_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(40))
_FRACTION = np.uint64(64 - 10)  # bits of a value below its round
SIGNATURE_SCHEMA = "doc_id long, text_key long, n_chars long, n_shingles long, set_key binary, bands array<long>"


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set of distinct 64-bit hashes that isn't empty."""
    values = np.full(SIZE, np.iinfo(np.uint64).max, np.uint64)
    first, step = 0, max(1, 7 * SIZE // len(hashes))
    while first < SIZE:
        rounds = np.arange(first, min(first + step, SIZE), dtype=np.uint64)
        drawn = mix(hashes ^ _ROUNDS[first : first + len(rounds), None])
        places = (drawn >> np.uint64(32)) * np.uint64(SIZE) >> np.uint64(32)
        drawn = (rounds[:, None] << _FRACTION) | (mix(drawn) >> np.uint64(10))
        np.minimum.at(values, places.ravel().astype(np.int64), drawn.ravel())
        empty = np.flatnonzero(values == np.iinfo(np.uint64).max)
        if not len(empty):
            # Rounds beyond the one that filled the last coordinate can't lower any value.
            return values
        first += len(rounds)
    for place in empty:
        values[place] = mix(hashes ^ _ROUNDS[SIZE + place]).min() >> np.uint64(10) | np.uint64(SIZE) << _FRACTION
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """A key for each band of a sketch."""
    return mix((values.reshape(BANDS, ROWS) * _MIXERS).sum(1, dtype=np.uint64) ^ _BAND_SEEDS)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Length, number of distinct runs, key of the set of runs and band keys of each document."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows = batch["text"].tolist(), []
            for _, part in in_parts(texts):
                hashes, bounds = Words(part).shingles(words)
                for text, a, b in zip(part, bounds, bounds[1:]):
                    own = np.unique(hashes[a:b])
                    key = [mix(own).sum(dtype=np.uint64), mix(own ^ _ROUNDS[0]).sum(dtype=np.uint64)] if len(own) else []
                    bands = band_keys(sketch(own)).view(np.int64) if len(own) else np.zeros(0, np.int64)
                    rows.append((len(text or ""), len(own), np.array(key, np.uint64).tobytes() if key else None, bands))
            found = pd.DataFrame(rows, columns=["n_chars", "n_shingles", "set_key", "bands"])
            found.insert(0, "doc_id", batch["doc_id"])
            found.insert(1, "text_key", batch["text_key"])
            yield found

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInPandas(sign, SIGNATURE_SCHEMA)


def groups_in_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its group; groups are chained by pairs that share enough."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    column = np.cumsum(counts > 1) - 1
    shared = counts[ids] > 1
    owners, ids = owners[shared], column[ids[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(ids, kind="stable")
    owners, ids = owners[order], ids[order]
    width = 2048  # columns of the table of ones that is held at a time
    for start in range(0, int(ids[-1]) + 1 if len(ids) else 0, width):
        a, b = np.searchsorted(ids, [start, start + width])
        ones = np.zeros((len(sets), min(width, int(ids[b - 1]) - start + 1)), np.float32)
        ones[owners[a:b], ids[a:b] - start] = 1
        common += ones @ ones.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    labels = np.arange(len(sets))
    while True:
        lower = np.where(linked, labels, len(sets)).min(1)
        lower = np.minimum(lower, labels)[np.minimum(lower, labels)]
        if (lower == labels).all():
            return labels
        labels = lower


def _compare(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links inside each block of ``members`` (``centre``, ``low``, ``high``, ``doc_id``, ``text``)."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            sets: list[np.ndarray] = []
            for _, part in in_parts(rows["text"].tolist()):
                hashes, bounds = Words(part).shingles(words)
                sets += [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
            keys = rows[["centre", "low", "high"]].to_numpy()
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(rows)]
            ids, src, dst = rows["doc_id"].to_numpy(), [], []
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1:
                    first = groups_in_block(sets[a:b], percent)
                    moved = np.flatnonzero(first != np.arange(b - a))
                    src.append(ids[a + moved])
                    dst.append(ids[a + first[moved]])
            none = np.zeros(0, np.int64)
            return pd.DataFrame({"src": np.concatenate([none, *src]), "dst": np.concatenate([none, *dst])})

        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            keys = batch[["centre", "low", "high"]].to_numpy()
            last = len(batch) - int((keys == keys[-1]).all(1)[::-1].cumprod().sum())  # where the block begins that may go on
            if last or held and (held[-1][["centre", "low", "high"]].to_numpy()[-1] != keys[0]).any():
                yield links(pd.concat([*held, batch.iloc[:last]], ignore_index=True))
                held = []
            held.append(batch.iloc[last:])
        if held:
            yield links(pd.concat(held, ignore_index=True))

    order = ["centre", "low", "high"]
    return members.repartition(*order).sortWithinPartitions(*order, "doc_id").mapInPandas(compare, "src long, dst long")


def _blocks_for(counted: Column) -> Column:
    """The number of blocks that hold a group's rows for which ``counted`` is true."""
    n, chars = F.count_if(counted), F.sum(F.when(counted, F.col("n_chars")).otherwise(0))
    return F.greatest(F.ceil(n / BLOCK_TEXTS), F.ceil(chars / BLOCK_CHARS)).cast("int")


def _across_blocks(crowded: DataFrame, links: DataFrame) -> DataFrame:
    """What is left to compare around each centre of ``crowded`` (``centre``, ``doc_id``, ``n_chars``) after ``links``.

    Texts in the largest group around a centre need no comparison with each other.
    All others are dealt into blocks of their own, which meet each other and those
    of the largest group. Centres with one group have no rows.
    """
    groups = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    labelled = crowded.join(groups, crowded["doc_id"] == groups["node"], "left").select(
        "centre", "doc_id", "n_chars", F.coalesce("group_id", "doc_id").alias("group")
    )
    sizes = labelled.groupBy("centre", "group").agg(F.count("*").alias("n"))
    largest = small_side(sizes.groupBy("centre").agg(F.max(F.struct("n", "group"))["group"].alias("largest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    parted = labelled.join(largest, "centre").withColumn("settled", F.col("group") == F.col("largest"))
    blocks = small_side(parted.groupBy("centre").agg(_blocks_for(~F.col("settled")).alias("open"), _blocks_for(F.col("settled")).alias("closed")))
    number = F.xxhash64("doc_id")
    own = F.when(F.col("settled"), F.col("open") + F.pmod(number, "closed")).otherwise(F.pmod(number, "open")).cast("int")
    last = F.when(F.col("settled"), F.col("open")).otherwise(F.col("open") + F.col("closed")) - 1
    met = parted.join(blocks, "centre").select("centre", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    return met.select("centre", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id")


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Add to each ``doc_id`` its group of near copies.

    Two documents are linked if they share at least ``percent`` percent of their
    distinct runs of ``words`` lower-case words; a text of fewer words is one
    run. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that links lead to), ``kept`` (it is its own) and ``text_key`` (the
    text's 64-bit hash, to tell rows with one ``doc_id`` apart). Null texts and
    texts without words have no links. Rows that repeat a ``doc_id`` stay
    separate, each grouped by its own text; a null ``doc_id`` is in no group.
    Other columns are ignored.
    """
    docs = in_small_batches(docs)
    spark, folder = docs.sparkSession, job_folder(docs.sparkSession, "near-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(signatures(docs, words), "signatures")
    named = signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    # One document stands for all with the same runs.
    repeated = named.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    repeated = small_side(repeated.drop("n"))
    placed = stored(
        signed.drop("bands").join(repeated, "set_key", "left")
        .select("doc_id", "text_key", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")),
        "placed",
    )
    single = named.join(repeated, "set_key", "left").where("first_id IS NULL OR first_id = doc_id")
    keys = single.select("doc_id", "n_chars", F.explode("bands").alias("key"))
    meetings = small_side(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    met = stored(keys.join(meetings, "key"), "met")
    crowd = met.groupBy("doc_id").agg(F.sum("n").alias("crowd"))
    centres = met.join(crowd, "doc_id").groupBy("key").agg(F.max(F.struct("crowd", F.col("doc_id").alias("centre"))).alias("top"))
    around = stored(met.join(centres, "key").select(F.col("top.centre").alias("centre"), "doc_id", "n_chars").distinct(), "around")
    # A pair that meets has its band's centre in common, so comparing all around each centre misses none.
    blocks = small_side(around.groupBy("centre").agg(_blocks_for(F.lit(True)).alias("blocks")))
    dealt = around.join(blocks, "centre")
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    places = F.when(F.col("doc_id") == F.col("centre"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    members = dealt.select("centre", F.explode(places).alias("low"), F.lit(-1).alias("high"), "doc_id")
    texts = docs.select("doc_id", "text").join(small_side(around.select("doc_id").distinct()), "doc_id", "left_semi")
    links = stored(_compare(members.join(texts, "doc_id"), words, percent), "links")
    crowded = dealt.where("blocks > 1").drop("blocks")
    if not crowded.isEmpty():
        members = stored(_across_blocks(crowded, links), "across")
        texts = docs.select("doc_id", "text").join(small_side(members.select("doc_id").distinct()), "doc_id", "left_semi")
        links = links.unionByName(stored(_compare(members.join(texts, "doc_id"), words, percent), "further-links"))
    ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = connected_components(ends, links)
    moved = small_side(groups.where("node != group_id").withColumnRenamed("node", "first_id"))
    component = F.coalesce("group_id", "first_id").alias("component_id")
    found = placed.join(moved, "first_id", "left").select("doc_id", "n_shingles", component, "text_key")
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"), "text_key")


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The same columns, with one document left of each group of near copies and of each repeated row.

    Rows with a null ``doc_id`` and texts without words have no copies and stay.
    """
    groups = near_copy_groups(docs, words, percent)

    def among(rows: DataFrame) -> Column:
        return (docs["doc_id"] == rows["doc_id"]) & (F.xxhash64(docs["text"]) == rows["text_key"])

    gone = small_side(groups.where(~F.col("kept")).select("doc_id", "text_key").distinct())
    twice = small_side(groups.groupBy("doc_id", "text_key").agg(F.count("*").alias("n")).where("n > 1 AND doc_id IS NOT NULL").drop("n"))
    left = docs.join(gone, among(gone), "left_anti")
    several = left.join(twice, among(twice), "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(twice, among(twice), "left_anti").unionByName(several)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that share 80 percent of their runs of four words."""
    return near_copy_groups(read_table(spark, data_dir, "documents"), words=4)
