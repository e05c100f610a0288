"""Repeated and corrected incident records.

An incident id can occur on many rows: identical copies from overlapping
downloads and corrected re-exports with a later ``updated_on``. These
operators pick the current version of each incident and describe the
repeats.

Scale notes. Every operator here first aggregates, so copies are combined
on the map side before any shuffle: a single id carrying a third of all rows
(one large group of copies) is reduced to one row per input partition before
it reaches the reducer that owns the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from blotter.functions.parsing import (
    exact_flag,
    incident_time,
    int_if_digits,
    year_number,
)
from blotter.operators.joins import merge_repeated


def version_order_key(raw: DataFrame, key: str = "id") -> tuple[Column, list[Column]]:
    """A struct whose ordering ranks the versions of one incident, and the
    expressions that read the winning row back out of it.

    Later ``updated_on`` (read as a time; unreadable sorts lowest) ranks
    higher; remaining ties go to the greatest row, compared column by column
    as text with NULL lowest. String columns are their own text; other
    columns (except the grouping key, equal within a group) get a text copy
    for the comparison and ride along unchanged at the end of the struct.
    """
    fields = [incident_time("updated_on").alias("k_updated")]
    payload, readers = [], []
    for f in raw.schema.fields:
        if f.name == key:
            readers.append(F.col(key))
        elif isinstance(f.dataType, StringType):
            fields.append(F.col(f.name).alias(f.name))
            readers.append(F.col(f"_v.{f.name}").alias(f.name))
        else:
            fields.append(F.col(f.name).cast("string").alias(f"k_{f.name}"))
            payload.append(F.col(f.name).alias(f.name))
            readers.append(F.col(f"_v.{f.name}").alias(f.name))
    return F.struct(*fields, *payload), readers


def current_versions(raw: DataFrame, with_counts: bool = False, by_range: bool = False) -> DataFrame:
    """One row per id: the current version, all input columns unchanged.

    Rows whose id occurs once are not moved; ids are counted at once. With
    ``by_range`` the merged rows are laid out by ranges of ids, not by hash.

    With ``with_counts`` it adds ``n_versions`` (distinct rows of the id) and
    ``n_rows`` (rows including exact copies). That needs a first aggregate
    over whole rows, which collapses copies map-side.
    """
    if with_counts:
        distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        order, readers = version_order_key(raw)
        picked = distinct_rows.groupBy("id").agg(
            F.max(order).alias("_v"),
            F.count(F.lit(1)).alias("n_versions"),
            F.sum("_copies").alias("n_rows"),
        )
        return picked.select(*readers, "n_versions", "n_rows")
    order, readers = version_order_key(raw)

    def merge(rows: DataFrame) -> DataFrame:
        merged = rows.groupBy("id").agg(F.max(order).alias("_v")).select(*readers)
        return merged.repartitionByRange("id") if by_range else merged

    return merge_repeated(raw, merge)


def with_typed_columns(df: DataFrame) -> DataFrame:
    """Add ts, updated_ts, year_num, district_num, arrested and domestic_flag."""
    return df.select(
        "*",
        incident_time("date").alias("ts"),
        incident_time("updated_on").alias("updated_ts"),
        year_number("year").alias("year_num"),
        int_if_digits("district").alias("district_num"),
        exact_flag("arrest").alias("arrested"),
        exact_flag("domestic").alias("domestic_flag"),
    )


def current_typed(raw: DataFrame) -> DataFrame:
    """Current incidents with the typed columns most analyses start from."""
    return with_typed_columns(current_versions(raw))


def typed_rows(raw: DataFrame) -> DataFrame:
    """Every raw row, typed, none dropped or merged."""
    return raw.select(
        "id",
        incident_time("date").alias("ts"),
        "block",
        "beat",
        "primary_type",
        exact_flag("arrest").alias("arrested"),
        exact_flag("domestic").alias("domestic_flag"),
        year_number("year").alias("year_num"),
        int_if_digits("district").alias("district_num"),
        incident_time("updated_on").alias("updated_ts"),
    )


def version_summary(raw: DataFrame) -> DataFrame:
    """Per id: n_rows, n_versions, first/last update and whether arrest changed.

    Distinct rows are formed first (copies combine map-side), then each id's
    versions are summarised in a second aggregate.
    """
    columns = raw.columns
    distinct_rows = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    updated = incident_time("updated_on")
    arrest_key = F.coalesce(F.concat(F.lit("v:"), F.col("arrest")), F.lit("null"))
    return distinct_rows.groupBy("id").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min(updated).alias("first_updated"),
        F.max(updated).alias("last_updated"),
        (F.min(arrest_key) != F.max(arrest_key)).alias("arrest_changed"),
    )


def incident_versions(raw: DataFrame) -> DataFrame:
    """Ids exported in two or more distinct versions, with their change facts."""
    return (
        version_summary(raw)
        .where(F.col("n_versions") >= 2)
        .select("id", "n_versions", "first_updated", "last_updated", "arrest_changed")
    )


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids on two or more rows, with row and distinct-version counts."""
    return (
        version_summary(raw)
        .where(F.col("n_rows") >= 2)
        .select("id", "n_rows", "n_versions")
    )


RETIRED_DISTRICTS = [13, 21, 23, 31]


def quality_report(raw: DataFrame) -> DataFrame:
    """One row of data-quality counts over the raw table.

    Row counts come from one pass; the value checks run over distinct rows
    (copies combined map-side), then a final single-row aggregate.
    """
    columns = raw.columns
    distinct_rows = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    typed = with_typed_columns(distinct_rows)
    per_id = typed.groupBy("id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("ts").isNull()).alias("bad_date"),
        F.count_if(F.col("year_num").isNull()).alias("blank_year"),
        F.count_if(F.col("year_num") != F.year("ts")).alias("year_mismatch"),
        F.count_if(F.col("district_num").isNull()).alias("blank_district"),
        F.count_if(F.col("district_num").isin(RETIRED_DISTRICTS)).alias("retired_district"),
        F.count_if(F.col("latitude").isNull()).alias("no_coordinates"),
        F.count_if(~F.coalesce(F.col("arrest").isin("true", "false"), F.lit(False))).alias("odd_arrest"),
    )
    return per_id.agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_ids"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("n_exact_repeats"),
        F.count_if(F.col("versions") >= 2).alias("n_corrected_ids"),
        F.sum("bad_date").cast("bigint").alias("n_bad_date"),
        F.sum("blank_year").cast("bigint").alias("n_blank_year"),
        F.sum("year_mismatch").cast("bigint").alias("n_year_mismatch"),
        F.sum("blank_district").cast("bigint").alias("n_blank_district"),
        F.sum("retired_district").cast("bigint").alias("n_retired_district"),
        F.sum("no_coordinates").cast("bigint").alias("n_no_coordinates"),
        F.sum("odd_arrest").cast("bigint").alias("n_odd_arrest"),
    )


def table_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per id on which two current-incident tables differ.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` names a
    changed row's differing columns in table order. Null and empty text are
    equal, and so are two numbers that are both NaN.
    """
    columns = [c for c in old.columns if c != "id"]
    texts = {f.name for f in old.schema.fields if isinstance(f.dataType, StringType)}

    def side(table: DataFrame, name: str) -> DataFrame:
        values = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in texts else F.col(c) for c in columns]
        return table.select("id", F.struct(*values).alias(name))

    both = side(old, "_old").join(side(new, "_new"), "id", "full")
    differ = F.array(*(F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    found = both.select("id", change.alias("change"), F.when(change == "changed", F.array_compact(differ)).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
