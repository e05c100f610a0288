"""Exports read back exactly, and never overwrite an existing target."""

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import districts, exports, periods, profiles


def test_beat_mapping_round_trip(spark, sf001, scratch):
    mapping = districts.beat_district_mapping(spark, sf001)
    path = os.path.join(scratch, "mapping")
    exports.export_beat_mapping(mapping, path)
    lines = {r.value for r in spark.read.text(path).collect() if r.value}
    assert lines == {f"{r.beat},{r.district}" for r in mapping.collect()}
    with pytest.raises(Exception):
        exports.export_beat_mapping(mapping, path)


def test_paired_rates_read_back_to_same_doubles(spark, sf001, scratch):
    rates = periods.paired_district_rates(spark, sf001)
    path = os.path.join(scratch, "rates")
    exports.export_paired_rates(rates, path)
    back = {}
    for r in spark.read.text(path).collect():
        district, before, after = r.value.split(",")
        assert "E" not in before and "E" not in after
        back[int(district)] = (float(before), float(after))
    assert back == {r.district: (r.before, r.after) for r in rates.collect()}


def test_plain_number_handles_large_and_small(spark):
    from blotter.sources.sinks import plain_number

    values = [1.5e7 / 11, 1 / 3, 0.0, 12.0, 1e-5 / 7, 123456789012.25]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r[0] for r in df.select(plain_number(F.col("v"))).collect()]
    assert all("E" not in t for t in texts)
    assert [float(t) for t in texts] == values


def test_arrest_report_sections(spark, sf001, scratch):
    profile = profiles.arrest_profile(spark, sf001)
    path = os.path.join(scratch, "report")
    exports.export_arrest_report(profile, path)
    text = [r.value for r in spark.read.text(path).collect()]
    assert text[0] == "Arrests By Month" and "Arrests By Hour" in text and "Arrests By Weekday" in text
    back = exports.read_arrest_report(spark, path)
    names = {"month": "Arrests By Month", "hour": "Arrests By Hour", "weekday": "Arrests By Weekday"}
    want = sorted((names[r.dimension], r.bucket, r.n) for r in profile.collect())
    assert sorted(tuple(r) for r in back.collect()) == want and len(want) == 43
