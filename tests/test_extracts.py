"""Extract-line parsing checked against Python's csv module, line by line."""

import csv

from pyspark.sql import functions as F

from blotter.plans import ingest
from blotter.sources import extracts, tables
from blotter.sources.tables import INCIDENT_COLUMNS


def _expected(lines):
    """Brute force: classify every line with the csv module."""
    headers = {r["file_name"]: r["line"].removesuffix("\r") for r in lines if r["line_no"] == 1}
    kept, rejected = {}, {}
    for r in lines:
        if r["line_no"] == 1:
            continue
        key = (r["file_name"], r["line_no"])
        text = r["line"].removesuffix("\r")
        if r["line"] == "":
            rejected[key] = "empty"
            continue
        if text == headers.get(r["file_name"]):
            rejected[key] = "header"
            continue
        if text.count('"') % 2 == 0:
            fields = next(csv.reader([text]))
            if len(fields) == len(INCIDENT_COLUMNS):
                kept[key] = fields
                continue
        rejected[key] = "malformed"
    return kept, rejected


def _check(spark, data_dir):
    lines = [r.asDict() for r in tables.export_lines(spark, data_dir).collect()]
    kept, rejected = _expected(lines)
    got_rejects = {(r.file_name, r.line_no): r.reason for r in ingest.incidents_rejects(spark, data_dir).collect()}
    assert got_rejects == rejected
    typed = {(r.file_name, r.line_no): r for r in ingest.incidents_ingest(spark, data_dir).collect()}
    assert set(typed) == set(kept)
    for key, fields in kept.items():
        row = typed[key]
        for name in ["case_number", "date", "block", "description", "beat", "district", "year", "location"]:
            want = fields[INCIDENT_COLUMNS.index(name)]
            assert row[name] == (want if want != "" else None), (key, name)
        raw_id = fields[0]
        assert row["id"] == (int(raw_id) if raw_id.isdigit() else None)
        assert row["arrested"] == (fields[8] == "true")


def test_extract_lines_match_csv_reader(spark, sf001):
    _check(spark, sf001)


def test_odd_extract_lines_match_csv_reader(spark, odd):
    _check(spark, odd)


def test_hand_made_lines(spark):
    # Made-up extract lines for the test: quoting, a stray carriage return,
    # a cut-off line, an extra field, an empty line and a repeated header.
    header = ",".join(tables.EXTRACT_HEADER)
    good = '7,C1,03/18/2015 07:44:00 PM,001XX N OAK ST,0486,BATTERY,"SIMPLE, ""DOMESTIC""",STREET,true,false,0111,001,2,3,08B,1,2,2015,03/19/2015 01:00:00 AM,41.1,-87.1,"(41.1, -87.1)"'
    rows = [
        ("f.csv", 1, header),
        ("f.csv", 2, good),
        ("f.csv", 3, good + "\r"),
        ("f.csv", 4, good[:40]),
        ("f.csv", 5, good + ",extra"),
        ("f.csv", 6, ""),
        ("f.csv", 7, header),
        ("f.csv", 8, good.replace('"SIMPLE', 'SIMPLE')),
    ]
    lines = spark.createDataFrame(
        [(i, f, n, t) for i, (f, n, t) in enumerate(rows)], tables.EXPORT_LINES_SCHEMA
    )
    classified = extracts.classify_lines(lines)
    kinds = {r.line_no: r.kind for r in classified.collect()}
    assert kinds == {1: "first", 2: "record", 3: "record", 4: "malformed", 5: "malformed", 6: "empty", 7: "header", 8: "malformed"}
    typed = extracts.typed_records(classified).orderBy("line_no").collect()
    assert [r.description for r in typed] == ['SIMPLE, "DOMESTIC"'] * 2
    assert typed[1].location == "(41.1, -87.1)" and typed[1].district_num == 1 and typed[1].arrested


def test_ingest_writes_tables_and_refuses_existing_target(spark, sf0001, scratch):
    import os

    import pytest

    target = os.path.join(scratch, "ingest")
    counts = ingest.ingest(tables.export_lines(spark, sf0001), target)
    total = counts.agg(F.sum("n_kept"), F.sum("n_rejected")).first()
    assert total[0] == ingest.incidents_ingest(spark, sf0001).count()
    assert total[1] == ingest.incidents_rejects(spark, sf0001).count()
    with pytest.raises(Exception):
        ingest.ingest(tables.export_lines(spark, sf0001), target)
