"""Readers of raw incident text, checked on hand-made values."""

import datetime as dt

from pyspark.sql import functions as F

from blotter.functions import calendar_parts, epoch_seconds, exact_flag, incident_time, int_if_digits, year_number


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_incident_time_reads_padded_and_unpadded(spark):
    got = _one(
        spark,
        ["03/18/2015 07:44:00 PM", "5/7/2015 1:05:09 AM", "12/31/2014 12:00:00 AM", "01/01/2015 12:30:00 PM"],
        incident_time,
    )
    assert got == [
        dt.datetime(2015, 3, 18, 19, 44, 0),
        dt.datetime(2015, 5, 7, 1, 5, 9),
        dt.datetime(2014, 12, 31, 0, 0, 0),
        dt.datetime(2015, 1, 1, 12, 30, 0),
    ]


def test_incident_time_unreadable_is_null(spark):
    junk = ["", "2015-03-18T19:44:00", "13/01/2015 01:00:00 AM", "02/30/2015 01:00:00 AM",
            "01/01/2015 13:00:00 PM", "01/01/2015 00:10:00 AM", "01/01/15 01:00:00 AM", None,
            "01/01/2015 01:00:00 AM trailing"]
    assert _one(spark, junk, incident_time) == [None] * len(junk)


def test_incident_time_ignores_daylight_saving_gap(spark):
    # 02:30 on 2015-03-08 does not exist in Chicago; the zone-less value must keep it.
    assert _one(spark, ["03/08/2015 02:30:00 AM"], incident_time) == [dt.datetime(2015, 3, 8, 2, 30)]


def test_exact_flag(spark):
    assert _one(spark, ["true", "TRUE", "False", "false", None, ""], exact_flag) == [True, False, False, False, False, False]


def test_int_if_digits_and_year(spark):
    assert _one(spark, ["012", "12", "", None, " 12", "1a", "031"], int_if_digits) == [12, 12, None, None, None, None, 31]
    assert _one(spark, ["2015", "15", "", None, "20155", "2O15"], year_number) == [2015, None, None, None, None, None]


def test_calendar_parts_iso_weeks(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2014, 12, 30, 10, 0),), (dt.datetime(2005, 1, 1, 0, 0),), (dt.datetime(2015, 5, 17, 23, 59),)],
        "ts timestamp_ntz",
    )
    rows = df.select(*calendar_parts("ts")).collect()
    assert (rows[0]["iso_year"], rows[0]["iso_week"], rows[0]["compat_week_year"]) == (2015, 1, 2014)
    assert (rows[1]["iso_year"], rows[1]["iso_week"], rows[1]["weekday"]) == (2004, 53, 5)
    assert (rows[2]["weekday"], rows[2]["hour"]) == (6, 23)


def test_epoch_seconds_is_zone_free(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 2, 0, 0, 1),), (dt.datetime(2015, 3, 8, 2, 30),)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(epoch_seconds("ts")).collect()]
    assert got == [86401, int((dt.datetime(2015, 3, 8, 2, 30) - dt.datetime(1970, 1, 1)).total_seconds())]
