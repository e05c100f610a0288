"""Assignment of rows to numbered shards by jump consistent hashing.

A key's shard follows from a chain of hashed jumps: from shard b it jumps to
floor((b + 1) / r) with r drawn by hashing the key and b, and the last shard
reached below the shard count is its own. No table of shards is kept, and with
one more shard only the rows that jump onto it move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.tables import read_table


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key; equal keys share one, null keys too."""

    def jump(at: Column) -> Column:
        draw = (F.pmod(F.xxhash64(key, at), F.lit(1 << 31)) + 1) / F.lit(float(1 << 31))
        return F.floor((at + 1) / draw).cast("long")

    def step(state: Column, _: Column) -> Column:
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), jump(state["next"]).alias("next"))
        )

    first = F.struct(F.lit(0).cast("long").alias("at"), jump(F.lit(0).cast("long")).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), first, step, lambda state: state["at"].cast("int"))


def with_slots(rows: DataFrame, shard: str = "shard", key: str = "doc_id", per_chunk: int = 50_000) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as column ``slot``.

    Each shard is numbered in chunks of about ``per_chunk`` rows, told apart by
    a hash of the row's columns, so that no task holds a whole shard.
    """
    chunks = max(1, -(-rows.count() // per_chunk))
    light = rows.withColumn("_chunk", F.pmod(F.xxhash64(key, F.lit("chunk")), F.lit(chunks)))
    before = Window.partitionBy(shard).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = light.groupBy(shard, "_chunk").count()
    bases = bases.select(shard, "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    place = F.row_number().over(Window.partitionBy(shard, "_chunk").orderBy(key)) - 1
    return (
        light.withColumn("_place", place).join(bases, [shard, "_chunk"])
        .withColumn("slot", F.col("_base") + F.col("_place")).drop("_chunk", "_place", "_base")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, and its shard if one more were added.

    ``size`` is the text's UTF-8 length plus 16 bytes; null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return with_slots(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
