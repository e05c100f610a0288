"""Statistics over aggregated incident counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def period_rates(
    df: DataFrame,
    key: str | list[str],
    boundary: int = 2011,
    lengths: tuple[float, float] = (11.0, 4.0),
    keep_one_sided: bool = False,
) -> DataFrame:
    """Yearly rate of each key before (year_num <= boundary) and after it.

    One aggregate counts both periods, so the input is scanned once. Keys
    lacking either period are dropped unless ``keep_one_sided``, where a
    missing period has rate 0.
    """
    keys = [key] if isinstance(key, str) else list(key)
    before_n = F.count_if(F.col("year_num") <= boundary)
    after_n = F.count_if(F.col("year_num") > boundary)
    rates = df.where(F.col("year_num").isNotNull()).groupBy(*keys).agg(
        before_n.alias("_nb"), after_n.alias("_na")
    )
    if not keep_one_sided:
        rates = rates.where((F.col("_nb") > 0) & (F.col("_na") > 0))
    before = F.col("_nb") / F.lit(float(lengths[0]))
    after = F.col("_na") / F.lit(float(lengths[1]))
    return rates.select(*keys, before.alias("before"), after.alias("after"), (before - after).alias("diff"))


def paired_test(diffs: DataFrame, group: list[str] | None = None, diff: str = "diff") -> DataFrame:
    """Paired-difference test over the rows of ``diffs`` (one row per pair).

    Returns n, mean_diff, sd_diff (divisor n - 1), effect_size = mean / sd,
    t_stat = effect_size * sqrt(n) and dof = n - 1. sd, effect and t are
    NULL when n < 2; effect and t also when sd is 0.
    """
    group = group or []
    agg = diffs.groupBy(*group).agg(
        F.count(F.col(diff)).alias("n"),
        F.avg(diff).alias("mean_diff"),
        F.stddev_samp(diff).alias("_sd"),
    )
    return _test_columns(agg, group)


def _test_columns(agg: DataFrame, group: list[str]) -> DataFrame:
    sd = F.when(F.col("n") >= 2, F.col("_sd"))
    effect = F.when(sd != 0, F.col("mean_diff") / sd)
    return agg.select(
        *group,
        F.col("n").cast("bigint").alias("n"),
        F.col("mean_diff").cast("double").alias("mean_diff"),
        sd.cast("double").alias("sd_diff"),
        effect.cast("double").alias("effect_size"),
        (effect * F.sqrt(F.col("n"))).cast("double").alias("t_stat"),
        (F.col("n") - 1).cast("bigint").alias("dof"),
    )


def paired_test_floored(diffs: DataFrame, diff: str = "diff") -> DataFrame:
    """The paired test with integer flooring of mean and variance.

    mean = floor(sum / n); ss = sum((d - mean)^2) computed from sum and sum
    of squares in the same pass (exact for integer diffs);
    sd = sqrt(floor(ss / (n - 1))).
    """
    d = F.col(diff).cast("bigint")
    agg = diffs.agg(
        F.count(d).alias("n"),
        F.sum(d).alias("_s"),
        F.sum(d * d).alias("_s2"),
    )
    mean = F.floor(F.col("_s") / F.col("n"))
    with_mean = agg.select("n", "_s", "_s2", F.when(F.col("n") > 0, mean).alias("_m"))
    ss = F.col("_s2") - 2 * F.col("_m") * F.col("_s") + F.col("n") * F.col("_m") * F.col("_m")
    sd = F.when(F.col("n") >= 2, F.sqrt(F.floor(ss / (F.col("n") - 1))))
    return with_mean.select(
        "n", F.col("_m").cast("double").alias("mean_diff"), sd.alias("_sd")
    ).transform(lambda t: _test_columns(t, []))


def series_sums(panel: DataFrame, entity: str, period: str, value: str = "n") -> DataFrame:
    """One row per entity: its integer series in period order, with its sum
    and sum of squares. Each series is as long as the period range, so the
    per-entity array is bounded whatever the number of incidents."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(period).alias("p"), F.col(value).cast("bigint").alias("v"))))
    per = panel.groupBy(entity).agg(ordered.alias("_s"))
    xs = F.transform(F.col("_s"), lambda e: e["v"])
    return per.select(entity, xs.alias("x")).select(
        entity,
        "x",
        F.aggregate("x", F.lit(0).cast("bigint"), lambda acc, v: acc + v).alias("sx"),
        F.aggregate("x", F.lit(0).cast("bigint"), lambda acc, v: acc + v * v).alias("sxx"),
        F.size("x").cast("bigint").alias("m"),
    )


def _pair_blocks(spark: SparkSession) -> int:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, math.ceil(math.sqrt(2 * partitions)))


def all_pairs(items: DataFrame, key: str, payload: list[str], blocks: int | None = None) -> DataFrame:
    """Every unordered pair of distinct items, as (key_a, ..., key_b, ...) with key_a < key_b.

    The output has B(B-1)/2 rows for B items, which is the point of the
    operator (a correlation matrix). To spread that work evenly, items are
    hashed into ``blocks`` blocks and each pair of blocks (lo <= hi) becomes
    one join key: an item is replicated once per block pairing it takes part
    in, so each task computes one tile of the matrix and no task sees all
    items against all items.
    """
    nb = blocks or _pair_blocks(items.sparkSession)
    tagged = items.withColumn("_blk", F.pmod(F.xxhash64(F.col(key)), F.lit(nb)).cast("int"))
    cols_a = [F.col(key).alias(f"{key}_a")] + [F.col(p).alias(f"{p}_a") for p in payload]
    cols_b = [F.col(key).alias(f"{key}_b")] + [F.col(p).alias(f"{p}_b") for p in payload]
    left = tagged.select(
        *cols_a, F.col("_blk").alias("_lo"), F.explode(F.sequence(F.col("_blk"), F.lit(nb - 1))).alias("_hi")
    )
    right = tagged.select(
        *cols_b, F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_lo"), F.col("_blk").alias("_hi")
    )
    joined = left.join(right, ["_lo", "_hi"])
    same_block = F.col("_lo") == F.col("_hi")
    joined = joined.where(~same_block | (F.col(f"{key}_a") < F.col(f"{key}_b")))
    a_first = F.col(f"{key}_a") < F.col(f"{key}_b")
    out = []
    for name in [key] + payload:
        out.append(F.when(a_first, F.col(f"{name}_a")).otherwise(F.col(f"{name}_b")).alias(f"{name}_a"))
        out.append(F.when(a_first, F.col(f"{name}_b")).otherwise(F.col(f"{name}_a")).alias(f"{name}_b"))
    return joined.select(*out)


def correlation_pairs(panel: DataFrame, entity: str, period: str, value: str = "n") -> DataFrame:
    """Pearson r of every pair of entities' series; NULL where either is constant.

    r = (m*Sxy - Sx*Sy) / sqrt((m*Sxx - Sx^2) * (m*Syy - Sy^2)). The counts are
    integers, so numerator and both variance terms are exact integers and a
    perfectly correlated pair gives exactly 1.
    """
    sums = series_sums(panel, entity, period, value)
    pairs = all_pairs(sums, entity, ["x", "sx", "sxx", "m"])
    sxy = F.aggregate(
        F.zip_with(F.col("x_a"), F.col("x_b"), lambda a, b: a * b), F.lit(0).cast("bigint"), lambda acc, v: acc + v
    )
    m = F.col("m_a")
    num = (m * sxy - F.col("sx_a") * F.col("sx_b")).cast("double")
    va = (m * F.col("sxx_a") - F.col("sx_a") * F.col("sx_a")).cast("double")
    vb = (m * F.col("sxx_b") - F.col("sx_b") * F.col("sx_b")).cast("double")
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), num / F.sqrt(va * vb)))
    r = F.when((va > 0) & (vb > 0), clamped)
    return pairs.select(F.col(f"{entity}_a"), F.col(f"{entity}_b"), r.alias("r"))


def fixed_histogram(values: DataFrame, col: str, edges: list[float]) -> DataFrame:
    """Counts over buckets [lo, hi), the last one closed; out-of-range values ignored.

    One pass with one conditional counter per bucket; empty buckets give 0.
    """
    c = F.col(col)
    counters = []
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        last = i == len(edges) - 2
        cond = (c >= lo) & ((c <= hi) if last else (c < hi))
        counters.append(F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.count_if(cond).alias("n")))
    return values.agg(F.array(*counters).alias("_b")).select(F.inline("_b"))


def linear_trend(panel: DataFrame, entity: str, x: str, y: str) -> DataFrame:
    """Least-squares slope and intercept of y on x per entity, with r^2 and total."""
    yv = F.col(y).cast("double")
    xv = F.col(x).cast("double")
    return panel.groupBy(entity).agg(
        F.regr_slope(yv, xv).alias("slope"),
        F.regr_intercept(yv, xv).alias("intercept"),
        F.when(F.stddev_pop(yv) > 0, F.regr_r2(yv, xv)).alias("r2"),
        F.sum(F.col(y)).cast("bigint").alias("total"),
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows under ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a distributed top-k
    (TakeOrderedAndProject): each partition keeps k rows, so only k rows per
    partition move. The rank is attached after the limit, over k rows.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows of each group under ``order``, ranked 1..k.

    Spark plans ``row_number() <= k`` with a group limit below the shuffle,
    so each partition keeps at most k rows per group before exchanging.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)
