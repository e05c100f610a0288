"""Counts per entity and period, and zero-filled panels built from them.

A panel gives every entity a row for every period of a period set, with 0
where the entity has no incident. Panels are always built from the
aggregated counts, never from raw rows, so their size is entities x periods
whatever the number of incidents.

Grids are made without cross joins: each entity expands its own calendar
with ``sequence`` over an integer period ordinal, and the grid is narrowed to
the observed periods by an equi-join. The counts are written once and the
grid is made from them, so incident versions are merged once for each panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import iso_week, iso_year
from blotter.operators.joins import stored, with_one_row


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per key combination (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def zero_fill(
    counts: DataFrame,
    entity: str,
    ordinal: Column,
    periods: list[str],
    values: list[str],
    span: tuple[int, int] | None = None,
    observed_only: bool = True,
    decode: list[Column] | None = None,
) -> DataFrame:
    """Give each entity of ``counts`` a row per period, 0 where it has none.

    ``ordinal`` maps a period to an integer; consecutive periods need not be
    consecutive integers when ``observed_only`` is set, because the grid is
    then joined to the periods that occur in ``counts``. ``span`` fixes the
    ordinal range; otherwise it is the observed minimum and maximum, read
    from a one-row aggregate inside the same plan (no driver round trip).
    Without ``observed_only`` every ordinal in the span becomes a period and
    ``decode`` rebuilds the period columns from ``_ord``.
    """
    keyed = stored(counts.withColumn("_ord", ordinal), "counts")
    entities = keyed.select(entity).distinct()
    if span is None:
        bounds = keyed.agg(F.min("_ord").alias("_lo"), F.max("_ord").alias("_hi"))
        entities = with_one_row(entities, bounds)
        seq = F.sequence(F.col("_lo"), F.col("_hi"))
    else:
        seq = F.sequence(F.lit(span[0]), F.lit(span[1]))
    grid = entities.select(entity, F.explode(seq).alias("_ord"))
    if observed_only:
        grid = grid.join(keyed.select("_ord", *periods).distinct(), "_ord")
    else:
        grid = grid.select(entity, "_ord", *(decode or [F.col("_ord").alias(periods[0])]))
    filled = grid.join(keyed.select(entity, "_ord", *values), [entity, "_ord"], "left")
    return filled.select(
        entity, *periods, *[F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(v) for v in values]
    )


def yearly_counts(current: DataFrame, entity: str = "beat", first: int | None = None, last: int | None = None) -> DataFrame:
    """Incidents per entity and ``year_num`` (NULL years dropped, optional range)."""
    rows = current.where(F.col("year_num").isNotNull())
    if first is not None:
        rows = rows.where(F.col("year_num").between(first, last))
    return count_by(rows.select(entity, F.col("year_num").alias("year")), entity, "year")


def yearly_panel(current: DataFrame, first: int = 2001, last: int = 2015, entity: str = "beat") -> DataFrame:
    """Every active entity x every year in ``first..last``, zero-filled."""
    counts = yearly_counts(current, entity, first, last)
    return zero_fill(
        counts, entity, F.col("year"), ["year"], ["n"], span=(first, last), observed_only=False
    )


def before_cutoff(current: DataFrame, cutoff: str) -> DataFrame:
    """Rows whose ts is known and strictly before the ``yyyy-MM-dd`` cutoff."""
    return current.where(F.col("ts") < F.lit(cutoff).cast("timestamp_ntz"))


def weekly_counts(current: DataFrame, cutoff: str, entity: str = "beat") -> DataFrame:
    """Incidents per entity and ISO week (iso_year, week) before the cutoff."""
    rows = before_cutoff(current, cutoff).select(
        entity, iso_year("ts").alias("iso_year"), iso_week("ts").alias("week")
    )
    return count_by(rows, entity, "iso_year", "week")


def iso_week_ordinal(iso_year_col: str = "iso_year", week_col: str = "week") -> Column:
    """Consecutive integer for ISO weeks: weeks since 1970-01-05 (a Monday)."""
    # The Monday of ISO week 1 is the Monday of the week holding 4 January.
    jan4 = F.make_date(F.col(iso_year_col), F.lit(1), F.lit(4))
    monday = F.date_add(F.date_sub(jan4, F.weekday(jan4)), (F.col(week_col) - 1) * 7)
    return F.floor(F.datediff(monday, F.lit("1970-01-05").cast("date")) / 7).cast("int")


def weekly_panel(current: DataFrame, cutoff: str, entity: str = "beat") -> DataFrame:
    """Every entity x every ISO week observed anywhere before the cutoff, zero-filled."""
    counts = weekly_counts(current, cutoff, entity)
    return zero_fill(counts, entity, iso_week_ordinal(), ["iso_year", "week"], ["n"])


def weekly_counts_calendar_year(current: DataFrame, cutoff: str, entity: str = "beat") -> DataFrame:
    """Counts keyed by calendar year with ISO week, as an earlier analysis did."""
    rows = before_cutoff(current, cutoff).select(
        entity, F.year("ts").alias("year"), iso_week("ts").alias("week")
    )
    return count_by(rows, entity, "year", "week")


def weekly_panel_calendar_year(current: DataFrame, cutoff: str, entity: str = "beat") -> DataFrame:
    counts = weekly_counts_calendar_year(current, cutoff, entity)
    ordinal = (F.col("year") * 100 + F.col("week")).cast("int")
    return zero_fill(counts, entity, ordinal, ["year", "week"], ["n"])


def missing_cells(panel: DataFrame, entity: str, periods: list[str]) -> DataFrame:
    """Panel cells with no incident."""
    return panel.where(F.col("n") == 0).select(entity, *periods)


def fill_fixed_domain(counts: DataFrame, group: list[str], key: str, domain: Column, values: list[str]) -> DataFrame:
    """Zero-fill a small fixed key domain (hours, months, buckets) per group.

    Each group's counts (at most one per domain value) are gathered into a
    map and the domain is expanded from ``domain`` (an array column), so no
    join is needed and no group holds more entries than the domain.
    """
    entry = F.struct(F.col(key).alias("k"), F.struct(*[F.col(v) for v in values]).alias("v"))
    per_group = counts.groupBy(*group).agg(F.map_from_entries(F.collect_list(entry)).alias("_m"))
    expanded = per_group.select(*group, "_m", F.explode(domain).alias(key))
    looked = F.try_element_at(F.col("_m"), F.col(key))
    return expanded.select(
        *group, key, *[F.coalesce(looked[v], F.lit(0)).cast("bigint").alias(v) for v in values]
    )
