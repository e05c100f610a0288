"""Packing of tokenized documents into training sequences of fixed length.

Sum-of-squares packing keeps the number of open sequences per free length
(gap) and puts each piece where the sum of the squares of these numbers ends
up smallest, which keeps gaps of all lengths on offer. Pieces come longest
first, and a sequence is opened only when no open one has room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import in_small_batches
from blotter.llm.encoding import tokenizer_file
from blotter.llm.token_ids import text_encoder
from blotter.session import job_folder
from blotter.sources.tables import read_table

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut each document's ids, ended by ``end_id``, into pieces of at most ``size``.

    Only the first piece of a longer document may be shorter than ``size``.
    ``ids`` are little-endian unsigned 32-bit integers; a null or empty text is
    one piece holding only the end id.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer)
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist())):
                ids = ids.tobytes() + end
                total = len(ids) // 4
                first = total % size or min(size, total)
                cuts = [0, *range(first, total + 1, size)]
                rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return in_small_batches(docs).select("doc_id", "text").mapInPandas(cut, PIECES_SCHEMA)


class SquaresPacker:
    """Places lengths one after another; memory grows with the open sequences only."""

    def __init__(self, size: int):
        self.size = size
        self.open = np.zeros(size + 1, dtype=np.int64)  # open sequences per gap
        self.ids: list[list[int]] = [[] for _ in range(size + 1)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset of the next piece."""
        fits = self.open[length:]
        if fits.any():
            change = self.open[: len(fits)] - fits + 1  # half the change of the sum of squares
            change = change * 2
            change[0] = 1 - 2 * fits[0]  # a filled sequence leaves no gap
            change[fits == 0] = np.iinfo(np.int64).max
            gap = length + int(change.argmin())
            self.open[gap] -= 1
            sequence = self.ids[gap].pop()
        else:
            gap, sequence = self.size, self.opened
            self.opened += 1
        if gap > length:
            self.open[gap - length] += 1
            self.ids[gap - length].append(sequence)
        return sequence, self.size - gap


def pack(pieces: DataFrame, size: int = 2048, per_group: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``size``.

    Rows are dealt by hash into groups of about ``per_group``, each packed by
    one task; a group leaves only a few sequences unfilled. Ties in length are
    settled by the other columns' order. Other columns pass through; columns
    already named like the new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, -(-pieces.count() // per_group))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        packer, group = SquaresPacker(size), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([packer.place(n) for n in batch["length"].tolist()], dtype=np.int64).reshape(-1, 2)
            yield batch.assign(sequence_id=placed[:, 0] + group, offset=placed[:, 1])

    keys = ["doc_id", "piece"]
    return pieces.repartition(groups, *keys).sortWithinPartitions(F.desc("length"), *keys).mapInPandas(place, schema)


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, size: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack ``docs``; ids appear as their checksum ``ids_crc32``.

    With ``keep_ids``, column ``ids`` holds them too, ready for training: each
    as a little-endian unsigned integer of 2 bytes if all ids of the tokenizer
    fit in, else of 4. ``octet_length(ids) / length`` tells which.
    """
    folder = job_folder(spark, "packing")
    pieces = token_pieces(docs, tokenizer, size).withColumn("ids_crc32", F.crc32("ids"))
    (narrow_ids(pieces, tokenizer) if keep_ids else pieces.drop("ids")).write.option("compression", "zstd").parquet(folder)
    return pack(spark.read.parquet(folder), size)


def narrow_ids(pieces: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces with their ids in 2 bytes each, where the tokenizer has few enough."""

    @F.pandas_udf("binary")
    def narrow(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        wide = text_encoder(tokenizer).tokenizer.get_vocab_size(with_added_tokens=True) > 1 << 16
        for batch in batches:
            yield batch if wide else batch.map(lambda ids: np.frombuffer(ids, "<u4").astype("<u2").tobytes())

    return pieces.withColumn("ids", narrow("ids"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as possible."""
    return packed_documents(spark, read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
