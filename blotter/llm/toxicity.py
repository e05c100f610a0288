"""Toxicity classifier that does not judge by the group a text mentions.

A logistic model scores the words and word beginnings of a text. For training,
each labelled text that mentions an identity term is also read with the term
swapped for others, and the squared change of its score is penalised, so that
identity terms get no weight of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import in_small_batches
from blotter.llm.word_hashes import Words, in_parts
from blotter.sources.tables import read_table

#: Terms that name a group, each list a set of swaps for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender", "gay", "lesbian", "straight", "queer"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "indian"),
    ("immigrants", "refugees", "foreigners", "locals", "natives"),
    ("frauen", "männer", "juden", "christen", "ausländer", "flüchtlinge"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes"),
)
_SWAPS = {term: group for group in IDENTITY_TERMS for term in group}
_TERM = re.compile(rf"\b(?:{'|'.join(_SWAPS)})\b", re.IGNORECASE)
#: White space and ASCII marks part words; letters, digits and all other characters form them.
_PARTING = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BEGINNINGS = (4, 5)  # bytes; compounds and inflected words share their beginnings


def features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct features of each text, as signed 64-bit hashes."""
    for _, part in in_parts(texts):
        words = Words(part, _PARTING)
        kinds = [words.hashes, *(words.prefix_hashes(n) + np.uint64(n) for n in _BEGINNINGS)]
        for a, b in zip(words.bounds, words.bounds[1:]):
            yield np.unique(np.concatenate([kind[a:b] for kind in kinds])).view(np.int64)


def swapped(text: str, turn: int) -> str:
    """The text with each identity term replaced by one ``turn`` places further in its list."""

    def other(match: re.Match) -> str:
        group = _SWAPS[match[0].lower()]
        return group[(group.index(match[0].lower()) + turn) % len(group)]

    return _TERM.sub(other, text)


def train(
    labelled: DataFrame, vocabulary: int = 2000, contrast: float = 4.0, penalty: float = 10.0, ridge: float = 0.02,
    rounds: int = 400,
) -> dict[int, float]:
    """Fit feature weights to rows of ``text`` and ``toxic`` (0 or 1); key 0 holds the bias.

    The caller bounds the number of rows. Kept are up to ``vocabulary`` features
    whose document counts differ most between the classes, by at least
    ``contrast`` standard deviations, and all identity terms. Without
    rows of both classes, every score is the share of toxic rows (0 for none).
    """
    labelled = in_small_batches(labelled).where("toxic IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic"))

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = batch["toxic"].to_numpy(np.int64)
            for first, part in in_parts(batch["text"].tolist()):
                found = list(features(part))
                toxic = np.repeat(marks[first : first + len(part)], [len(x) for x in found])
                ids, at = np.unique(np.concatenate(found), return_inverse=True)
                yield pd.DataFrame({"feature": ids, "toxic": np.bincount(at, toxic), "n": np.bincount(at)})

    rows, positive = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < positive < rows:
        share = positive / rows if rows else 0.0
        return {0: 20.0 * (2 * share - 1)}
    seen = labelled.mapInPandas(counts, "feature long, toxic double, n double").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    expected = F.col("n") * (positive / rows)
    strength = F.abs(F.col("toxic") - expected) / F.sqrt(expected * (1 - positive / rows) + 1)
    kept = [r.feature for r in seen.where(strength >= contrast).orderBy(strength.desc(), "feature").limit(vocabulary).collect()]
    terms = [int(w) for t in _SWAPS for w in next(features([t]))]
    columns = np.array(sorted({*kept, *terms}), np.int64)

    def places(texts: list[str | None]) -> list[list[int]]:
        return [np.flatnonzero(np.isin(columns, x, assume_unique=True)).tolist() for x in features(texts)]

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            yield pd.DataFrame({"toxic": batch["toxic"], "own": places(texts), "other": [None] * len(texts)})
            for turn in (1, 2):
                named = [i for i, t in enumerate(texts) if t and _TERM.search(t)]
                if named:
                    yield pd.DataFrame({
                        "toxic": -1, "own": places([texts[i] for i in named]),
                        "other": places([swapped(texts[i], turn) for i in named]),
                    })

    data = labelled.mapInPandas(examples, "toxic int, own array<int>, other array<int>").toPandas()
    real, pairs = data[data["toxic"] >= 0], data[data["toxic"] < 0]
    y, x = real["toxic"].to_numpy(float), _Rows(real["own"])
    before, after = _Rows(pairs["own"]), _Rows(pairs["other"])
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    weights, bias = np.zeros(len(columns)), 0.0
    speed, scale = np.zeros(len(columns) + 1), np.zeros(len(columns) + 1)
    for step in range(1, rounds + 1):  # Adam
        error = weight * (1 / (1 + np.exp(-np.clip(x.sums(weights) + bias, -30, 30))) - y) / len(y)
        slope = x.spread(error, len(columns)) + ridge / 100 * weights
        if len(pairs):
            change = penalty * (after.sums(weights) - before.sums(weights)) / len(pairs)
            slope += after.spread(change, len(columns)) - before.spread(change, len(columns))
        slope = np.append(slope, error.sum())
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        move = 0.05 * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return {0: float(bias)} | {int(c): float(w) for c, w in zip(columns, weights) if w}


class _Rows:
    """A matrix of zeros and ones, held as the places of its ones."""

    def __init__(self, places: pd.Series):
        self.height = len(places)
        self.row = np.repeat(np.arange(len(places)), [len(x) for x in places])
        self.column = np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int64)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The product with a column of weights."""
        return np.bincount(self.row, weights[self.column], self.height)

    def spread(self, values: np.ndarray, width: int) -> np.ndarray:
        """The transposed product with a value per row."""
        return np.bincount(self.column, values[self.row], width)


def toxicity(weights: dict[int, float], text: str = "text") -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get the score of a text without words."""
    known = np.array(sorted(k for k in weights if k), np.int64)
    values = np.array([weights[k] for k in known.tolist()] + [0.0])
    bias = weights.get(0, 0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        low = np.zeros(1 << 20, bool)  # a quick look that rules out most words
        low[known & (len(low) - 1)] = True
        for texts in batches:
            sums = []
            for _, part in in_parts(texts.tolist()):
                words, total = Words(part, _PARTING), np.full(len(part), bias)
                found = []
                for hashes in (words.hashes, *(words.prefix_hashes(n) + np.uint64(n) for n in _BEGINNINGS)):
                    hashes = hashes.view(np.int64)
                    at = np.flatnonzero(low[hashes & (len(low) - 1)])
                    place = np.searchsorted(known, hashes[at])
                    hit = known[np.minimum(place, len(known) - 1)] == hashes[at] if len(known) else np.zeros(0, bool)
                    owner = np.searchsorted(words.bounds, at[hit], "right") - 1
                    found.append(owner * (len(known) + 1) + place[hit])
                pairs = np.unique(np.concatenate(found))
                np.add.at(total, pairs // (len(known) + 1), values[pairs % (len(known) + 1)])
                sums.append(total)
            total = np.concatenate(sums) if sums else np.zeros(0)
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """Every third document by the checksum of its id is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> dict[int, float]:
    """Train on at most ``max_rows`` labelled documents, picked by a hash of their ids."""
    rows = labels.where(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return train(docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The same columns, without the documents that score ``threshold`` or more."""
    return docs.where(toxicity(train_on(docs, labels)) < threshold)


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score of every document, with the ones held out from training marked."""
    docs = read_table(spark, data_dir, "documents")
    weights = train_on(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
