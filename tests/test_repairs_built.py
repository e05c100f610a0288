"""Edge cases of ingest, hour windows, restarts and components, on rows made up for the tests."""

import datetime
import os

from pyspark.sql import functions as F

from blotter.functions.calendar import hour_start, week_start
from blotter.operators.graph import connected_components
from blotter.sources import extracts, sinks, tables
from blotter.sources.tables import EXPORT_LINES_SCHEMA, EXTRACT_HEADER, INCIDENT_COLUMNS, INCIDENT_SCHEMA, SCHOOL_COLUMNS
from blotter.streaming.extracts import ExtractBatch, ingested
from blotter.streaming.incidents import IncidentMerge, current_table, view

HEADER = ",".join(EXTRACT_HEADER)


def _line(**values):
    return ",".join(values.get(c, "x") for c in INCIDENT_COLUMNS)


def test_empty_first_middle_and_last_fields_parse(spark):
    texts = [HEADER, _line(id="7", location="p"), _line(id="", location="q"), _line(id="8", beat=""), _line(id="9", location="")]
    lines = spark.createDataFrame([(n, "f", n, t) for n, t in enumerate(texts, 1)], EXPORT_LINES_SCHEMA)
    found = {r.line_no: r for r in extracts.typed_records(extracts.classify_lines(lines)).collect()}
    assert [found[n].id for n in (2, 3, 4, 5)] == [7, None, 8, 9]
    assert found[3].location == "q" and found[4].beat is None and found[5].location is None


def test_hours_and_weeks_ignore_the_session_time_zone(spark):
    # The clocks of the test session's zone skip from 2:00 to 3:00 on this day.
    rows = spark.createDataFrame([("2015-03-08 02:10:00",), ("2015-03-08 03:10:00",)], "t string")
    found = rows.select(F.col("t").cast("timestamp_ntz").alias("ts")).select(hour_start("ts").alias("h"), week_start("ts").alias("w"))
    assert dict(found.dtypes)["h"] == "timestamp_ntz"
    hours = {r.h for r in found.collect()}
    assert hours == {datetime.datetime(2015, 3, 8, 2), datetime.datetime(2015, 3, 8, 3)}
    assert {r.w for r in found.collect()} == {datetime.date(2015, 3, 2)}


def _incident(spark, **values):
    text = {c: None for c in INCIDENT_COLUMNS} | {"date": "03/08/2015 02:10:00 AM", "updated_on": "03/09/2015 01:00:00 AM"} | values
    return spark.createDataFrame([tuple(text[c] for c in INCIDENT_COLUMNS)], INCIDENT_SCHEMA)


def test_incident_stream_goes_on_after_a_first_write_that_left_nothing(spark, scratch):
    os.makedirs(os.path.join(scratch, "changelog"))
    merge = IncidentMerge(scratch)
    merge(_incident(spark, id=1, block="B"), 0)
    merge(_incident(spark, id=1, block="C", updated_on="03/10/2015 01:00:00 AM"), 1)
    assert [(r.id, r.block) for r in current_table(spark, scratch).collect()] == [(1, "C")]
    assert [(r.block, r.n) for r in view(spark, scratch, "block_hours", ["block", "window_start"]).collect()] == [("C", 1)]


def test_lines_before_their_files_first_line_wait_for_it(spark, scratch):
    step = ExtractBatch(scratch)
    early = [(3, "f", 3, HEADER), (2, "f", 2, _line(id="5"))]
    step(spark.createDataFrame(early, EXPORT_LINES_SCHEMA), 0)
    assert ingested(spark, scratch).count() == 0
    for _ in range(2):  # a batch that is run again has one effect
        step(spark.createDataFrame([(1, "f", 1, HEADER), (4, "f", 4, _line(id="6"))], EXPORT_LINES_SCHEMA), 1)
    assert sorted(r.id for r in ingested(spark, scratch).collect()) == [5, 6]
    assert [(r.line_no, r.reason) for r in ingested(spark, scratch, "quarantine").collect()] == [(3, "header")]


def test_long_chain_is_one_component(spark):
    n = 200
    nodes = spark.range(n + 1).withColumnRenamed("id", "node")
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    groups = {r.node: r.group_id for r in connected_components(nodes, edges).collect()}
    assert groups == {k: 0 for k in range(n)} | {n: n}


def test_csv_keeps_outer_white_space_and_schools_are_named_by_position(spark, scratch):
    sinks.write_headerless_csv(spark.createDataFrame([(" 0111 ", 1)], "beat string, district int"), f"{scratch}/beats")
    assert spark.read.text(f"{scratch}/beats").first()[0].strip('"').startswith(" 0111 ")
    row = ["17", *(f"v{i}" for i in range(1, 80))]
    with open(os.path.join(scratch, "schools.csv"), "w") as out:
        out.write(",".join(f"Column {i}" for i in range(80)) + "\n" + ",".join(row) + "\n")
    school = tables.read_schools_csv(spark, os.path.join(scratch, "schools.csv")).first()
    assert len(SCHOOL_COLUMNS) == 80 and school.school_id == 17 and school.police_district == "v77"
