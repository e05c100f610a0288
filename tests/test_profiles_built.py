"""The hotspot hour profile and the district month panel on a handful of
built incidents, with an older version of one id, an exact repeated row, a
NULL block, an unreadable time, tied blocks and a month with no incident.
All rows are made up for the test."""

import datetime
import os

from blotter.plans import profiles

COLUMNS = (
    "id bigint, case_number string, date string, block string, iucr string, primary_type string, "
    "description string, location_description string, arrest string, domestic string, beat string, "
    "district string, ward string, community_area string, fbi_code string, x_coordinate string, "
    "y_coordinate string, year string, updated_on string, latitude double, longitude double, location string"
)


def _row(id_, date, block, district, arrest="false", updated="01/01/2015 12:00:00 PM"):
    return (
        id_, f"HX{id_}", date, block, "0486", "BATTERY", "SIMPLE", "STREET", arrest, "false", "0111",
        district, "1", "1", "08B", "1100000", "1900000", "2014", updated, 41.8, -87.6, None,
    )


ROWS = [
    _row(1, "01/05/2014 10:15:00 AM", "A", "001"),
    # An older version of id 1 at another block and district; only the latest counts.
    _row(1, "01/05/2014 10:15:00 AM", "Z", "009", updated="01/01/2014 12:00:00 PM"),
    _row(2, "01/05/2014 10:45:00 PM", "A", "001", arrest="true"),
    _row(3, "03/10/2014 10:05:00 AM", "B", "002"),
    _row(3, "03/10/2014 10:05:00 AM", "B", "002"),
    _row(4, "03/10/2014 10:30:00 AM", "B", "002"),
    _row(5, "03/11/2014 03:00:00 AM", "C", "002", arrest="true"),
    _row(6, "01/20/2014 05:00:00 AM", None, "001"),
    _row(7, "not a date", "A", "001"),
]


def _tables(spark, scratch):
    path = os.path.join(scratch, "incidents.parquet")
    spark.createDataFrame(ROWS, COLUMNS).write.parquet(path)
    return scratch


def test_district_month_panel_spans_all_months_for_every_district(spark, scratch):
    data_dir = _tables(spark, scratch)
    rows = profiles.district_month_panel(spark, data_dir).collect()
    got = {(r.district, r.month_start): (r.n, r.n_arrests) for r in rows}
    months = [datetime.date(2014, m, 1) for m in (1, 2, 3)]
    want = {(d, m): (0, 0) for d in (1, 2) for m in months}
    want[(1, months[0])] = (3, 1)
    want[(2, months[2])] = (3, 1)
    assert got == want
