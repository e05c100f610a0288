"""Join helpers with checked broadcast sizes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import job_folder

# A lookup side is broadcast only when its rows are at most this many bytes.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written once under the shared checkpoint folder and read back, so that later steps don't work them out again."""
    path = job_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_side(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Prepare a lookup side whose size is measured before it is broadcast.

    The side is written once under the shared checkpoint folder and read back
    from there. Up to ``max_bytes`` of rows it is hinted for broadcast, so the
    large side is not shuffled; beyond that the join stays a shuffle join.
    """
    side = stored(df, "lookup")
    width = sum(
        (F.coalesce(F.octet_length(c), F.lit(0)) if kind in ("string", "binary") else F.lit(0)) + 16
        for c, kind in df.dtypes
    )
    size = side.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(side) if size <= max_bytes else side


def merge_repeated(rows: DataFrame, merge: Callable[[DataFrame], DataFrame], key: str = "id") -> DataFrame:
    """``merge(rows)``, for a merge by ``key`` that leaves a row alone if no other has its key.

    Where few keys repeat, only their rows are merged: all others stay where
    they are, and of them only the columns that a job uses are read. The keys
    are counted at once, by a shuffle of nothing else.
    """
    counts = rows.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = stored(counts.where("_n > 1").select("_repeated"), "repeated")
    if repeated.count() * 16 > BROADCAST_MAX_BYTES:
        return merge(rows)
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    alone, others = (rows.join(F.broadcast(repeated), same, how) for how in ("left_anti", "left_semi"))
    merged = merge(others)
    return alone.select(*merged.columns).unionByName(merged)


def with_one_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame (a global aggregate) to every row.

    The single row is a proven size bound, so it is broadcast; the join key
    is a constant, so no rows are paired beyond that one.
    """
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(row.withColumn("_one", F.lit(1))), "_one").drop("_one")
