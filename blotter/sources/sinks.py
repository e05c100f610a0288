"""Writers for exports and reports.

Every writer refuses an existing target unless ``overwrite`` is asked for,
writes with Spark's distributed writers (one file per partition), and never
deletes anything it did not create.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def plain_number(c: Column) -> Column:
    """Decimal text of a double without exponent that reads back to the same double.

    Spark prints the shortest text that reads back to the same double, in
    scientific notation for very large or small values; the decimal point of
    that text is moved by its exponent, so every printed digit is kept.
    """
    text = c.cast("string")
    pattern = r"^(-?)([0-9])\.?([0-9]*)E(-?[0-9]+)\z"
    sign = F.regexp_extract(text, pattern, 1)
    digits = F.regexp_replace(
        F.concat(F.regexp_extract(text, pattern, 2), F.regexp_extract(text, pattern, 3)), r"(?<=.)0+\z", ""
    )
    point = F.regexp_extract(text, pattern, 4).try_cast("int") + 1
    width = F.length(digits)
    shifted = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= width, F.concat(digits, F.repeat(F.lit("0"), point - width)))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, width)))
    )
    plain = F.when(text.rlike(pattern), F.concat(sign, shifted)).otherwise(text)
    return F.regexp_replace(plain, r"\.0\z", "")


def write_headerless_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``df`` as CSV without a header; quotes only where a field needs them.

    White space around values is kept.
    """
    options = {"header": "false", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.mode(_mode(overwrite)).options(**options).csv(path)


def write_lines(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a one-column string DataFrame as text files, one value per line."""
    lines.write.mode(_mode(overwrite)).text(path)


def write_sectioned_report(
    rows: DataFrame,
    section: str,
    section_rank: str,
    order: list[str],
    body: list[str],
    path: str,
    overwrite: bool = False,
) -> None:
    """Write a readable report: each section's name on its own line, then a
    column header line and its rows as CSV text. Sections follow
    ``section_rank`` and rows within a section follow ``order``.

    Meant for small, fixed-size reports (such as a 43-row profile); the
    report is written as one file so its reading order is its line order.
    """
    header = ",".join(body)
    as_text = F.concat_ws(",", *[F.col(c).cast("string") for c in body])
    pos = F.struct(*[F.col(c) for c in order])
    data = rows.select(
        F.col(section_rank).alias("_rank"), F.lit(2).alias("_part"), pos.alias("_pos"), as_text.alias("value")
    )
    names = rows.select(F.col(section_rank).alias("_rank"), F.col(section).alias("_sec")).distinct()
    null_pos = F.lit(None).cast(data.schema["_pos"].dataType)
    titles = names.select("_rank", F.lit(0).alias("_part"), null_pos.alias("_pos"), F.col("_sec").alias("value"))
    headers = names.select("_rank", F.lit(1).alias("_part"), null_pos.alias("_pos"), F.lit(header).alias("value"))
    report = titles.unionByName(headers).unionByName(data)
    report.orderBy("_rank", "_part", "_pos").coalesce(1).select("value").write.mode(_mode(overwrite)).text(path)
