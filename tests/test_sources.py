"""CSV readers: write the tables as CSV extracts and read them back."""

import os

from pyspark.sql import functions as F

import sql_check
from blotter.sources import tables


def test_incident_csv_round_trip(spark, odd, scratch):
    raw = tables.incidents(spark, odd)
    path = os.path.join(scratch, "extract")
    header = dict(zip(tables.INCIDENT_COLUMNS, tables.EXTRACT_HEADER))
    out = raw.select(*[F.col(c).alias(header[c]) for c in tables.INCIDENT_COLUMNS])
    out.write.options(header="true", quote='"', escape='"', emptyValue='""').csv(path)
    back = tables.read_incident_csv(spark, path)
    assert back.columns == tables.INCIDENT_COLUMNS
    norm = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in tables.INCIDENT_COLUMNS]
    assert sql_check.spark_rows(back.select(norm)) == sql_check.spark_rows(raw.select(norm))


def test_overrides_csv_keeps_leading_zeros(spark, scratch):
    path = os.path.join(scratch, "overrides.csv")
    with open(path, "w") as f:
        f.write("0111,1\n1312,12\n")
    rows = [tuple(r) for r in tables.read_beat_overrides_csv(spark, path).collect()]
    assert rows == [("0111", 1), ("1312", 12)]
