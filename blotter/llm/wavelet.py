"""Token ids stored as wavelet matrices, one per shard of documents.

A wavelet matrix keeps a sequence of ids as one bit-plane per id bit, from the
highest down; after each plane the ids are split, zeros before ones. With
running counts of the ones, it gives any token, the number of times an id
occurs before a place, and the place of an id's k-th occurrence, all without
unpacking the shard. Shards are rows of compressed Parquet files, so Spark
commits them and any Parquet reader opens one alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.batches import in_small_batches
from blotter.llm.encoding import tokenizer_file
from blotter.llm.token_ids import text_encoder
from blotter.session import job_folder
from blotter.sources.tables import read_table

BLOCK = 64  # bytes of a bit-plane between two running counts
SHARD_SCHEMA = (
    "part int, shard int, n_tokens long, zeros array<long>, planes array<binary>, ranks array<binary>, "
    "doc_ids binary, doc_lengths binary"
)


class WaveletMatrix:
    """A sequence of unsigned ids below ``2 ** len(planes)``."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.n, self.zeros = n, [int(z) for z in zeros]
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @staticmethod
    def pack(ids: np.ndarray, bits: int) -> tuple[int, list[int], list[bytes], list[bytes]]:
        """The parts of the matrix of ``ids``, as the constructor takes them."""
        zeros, planes, ranks = [], [], []
        for bit in range(bits - 1, -1, -1):
            ones = (ids >> bit) & 1 != 0
            plane = np.packbits(ones)
            counts = np.bitwise_count(np.pad(plane, (0, -len(plane) % BLOCK))).reshape(-1, BLOCK).sum(1, dtype=np.uint32)
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            planes.append(plane.tobytes())
            low = ids[~ones]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[ones]])
        return len(ids), zeros, planes, ranks

    def _ones(self, level: int, at: int) -> int:
        """Ones before place ``at`` of a plane."""
        block, plane = at // (8 * BLOCK), self.planes[level]
        whole = at // 8
        count = int(self.ranks[level][block]) + int(np.bitwise_count(plane[block * BLOCK : whole]).sum())
        return count + (int(plane[whole] >> (8 - at % 8)).bit_count() if at % 8 else 0)

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.n:
            raise IndexError(at)
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> (7 - at % 8) & 1
            ones = self._ones(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def rank(self, value: int, before: int) -> int:
        """How often ``value`` occurs before place ``before``."""
        low, high = self._range(value, before)
        return high - low

    def _range(self, value: int, before: int) -> tuple[int, int]:
        if value >> len(self.planes):
            return 0, 0
        low, high = 0, min(before, self.n)
        for level in range(len(self.planes)):
            a, b = self._ones(level, low), self._ones(level, high)
            one = value >> (len(self.planes) - 1 - level) & 1
            low, high = (self.zeros[level] + a, self.zeros[level] + b) if one else (low - a, high - b)
        return low, high

    def select(self, value: int, k: int) -> int:
        """The place of occurrence ``k`` (from 0) of ``value``, or -1."""
        if k < 0 or k >= self.rank(value, self.n):
            return -1
        low, high = 0, self.n - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(value, middle + 1) > k else (middle + 1, high)
        return low

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        values = np.zeros(self.n, np.uint32 if len(self.planes) > 16 else np.uint16)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n).view(bool)
            above = np.empty_like(values)
            zeros = self.zeros[level]
            above[~ones] = values[:zeros]
            above[ones] = values[zeros:] | values.dtype.type(1 << (len(self.planes) - 1 - level))
            values = above
        return values


def write_shards(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_tokens: int = 2_000_000, partitions: int | None = None
) -> None:
    """Encode ``docs`` in ascending ``doc_id`` order and write their shards to ``path``.

    A shard closes with the document that brings it to ``shard_tokens``.
    Null texts count as empty; each document ends with ``end_id``.
    """
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, part, shard = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        bits = max(1, (encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())
        keep = np.uint16 if bits <= 16 else np.uint32
        held: list[np.ndarray] = []
        doc_ids: list[int] = []

        def close() -> pd.DataFrame:
            n, zeros, planes, ranks = WaveletMatrix.pack(np.concatenate(held), bits)
            lengths = np.array([len(x) for x in held], "<i8").tobytes()
            row = (part, shard, n, zeros, planes, ranks, np.array(doc_ids, "<i8").tobytes(), lengths)
            return pd.DataFrame([row], columns=[x.split()[0] for x in SHARD_SCHEMA.split(", ")])

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].tolist(), encoder.encode(batch["text"].tolist())):
                held.append(np.append(ids, np.uint32(end_id)).astype(keep))
                doc_ids.append(doc_id)
                size += len(held[-1])
                if size >= shard_tokens:
                    yield close()
                    held, doc_ids, size, shard = [], [], 0, shard + 1
        if held:
            yield close()

    ordered = in_small_batches(docs).where("doc_id IS NOT NULL").select("doc_id", "text").repartitionByRange(partitions, "doc_id")
    ordered.sortWithinPartitions("doc_id").mapInPandas(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document's place in the whole corpus and the checksum of its ids."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = WaveletMatrix(row.n_tokens, row.zeros, row.planes, row.ranks).ids()
                lengths = np.frombuffer(row.doc_lengths, "<i8")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(ends - lengths, ends)]
                yield pd.DataFrame({
                    "doc_id": np.frombuffer(row.doc_ids, "<i8"), "part": row.part, "shard": row.shard,
                    "at": ends - lengths, "n_tokens": lengths, "ids_crc32": np.array(sums, np.int64),
                })

    shards = spark.read.parquet(path)
    in_part = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each partition written
    over_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(over_parts), F.lit(0)).alias("before"))
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0)).alias("in_part"))
    starts = starts.join(parts, "part").select("part", "shard", (F.col("before") + F.col("in_part")).alias("base"))
    schema = "doc_id long, part int, shard int, at long, n_tokens long, ids_crc32 long"
    return shards.mapInPandas(unpack, schema).join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "part", "shard"
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as wavelet shards and list them as read back from the files."""
    folder = job_folder(spark, "token-shards")
    write_shards(read_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_documents(spark, folder)
