"""Successive deliveries and extract files, with stopped and repeated runs. All records are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from blotter.operators import incident_table
from blotter.operators.incident_table import IncidentTable
from blotter.plans import ingest
from blotter.sources import extracts
from blotter.sources.tables import EXPORT_LINES_SCHEMA, EXTRACT_HEADER, INCIDENT_COLUMNS, INCIDENT_SCHEMA


def _records(spark, *rows):
    """Records given as (id, day of March 2015 of the update or None, block)."""
    made = []
    for key, day, block in rows:
        values = {"id": key, "block": block, "updated_on": f"03/{day:02}/2015 01:00:00 AM" if day else "unknown"}
        made.append(tuple(values.get(c) for c in INCIDENT_COLUMNS))
    return spark.createDataFrame(made, INCIDENT_SCHEMA)


def _state(table):
    return {r.id: (r.block, r.first, r.last) for r in table.current().collect()}


def test_later_versions_replace_and_repeats_change_nothing(spark, scratch):
    table = IncidentTable(spark, f"{scratch}/table")
    assert _state(table) == {}
    far = 60_000 * incident_table.PARTS  # in another part of the table
    first = _records(spark, (1, 5, "a"), (1, 4, "old"), (2, 5, "b"), (3, None, "c"), (4, None, "d"), (far, 5, "f"), (None, 9, "no id"))
    report = table.load("monday", first)
    assert (report.added, report.replaced, report.unchanged, report.without_id) == (5, 0, 0, 1)
    second = _records(spark, (1, 5, "z"), (2, 6, "B"), (2, 6, "BB"), (3, 1, "C"), (4, None, "zz"), (5, 1, "e"))
    for _ in range(2):  # loaded twice, it counts once
        report = table.load("tuesday", second)
        assert (report.number, report.added, report.replaced, report.unchanged) == (1, 1, 2, 2)
    want = {1: ("a", 0, 0), 2: ("BB", 0, 1), 3: ("C", 0, 1), 4: ("d", 0, 0), 5: ("e", 1, 1), far: ("f", 0, 0)}
    assert _state(table) == want and table.deliveries().count() == 2
    table.compact()
    assert _state(table) == want
    table.load("wednesday", _records(spark, (1, 7, "A")))
    assert _state(table) == want | {1: ("A", 0, 2)}


def test_a_stopped_load_leaves_nothing_and_completes_next_time(spark, scratch, monkeypatch):
    table = IncidentTable(spark, f"{scratch}/table")
    table.load("monday", _records(spark, (1, 5, "a")))
    with monkeypatch.context() as stopped:
        stopped.setattr(table.log, "finish", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.load("tuesday", _records(spark, (1, 6, "b"), (2, 6, "c")))
    assert _state(table) == {1: ("a", 0, 0)}
    table.load("tuesday", _records(spark, (1, 6, "b"), (2, 6, "c")))
    assert _state(table) == {1: ("b", 0, 1), 2: ("c", 1, 1)}


def _line(**values):
    return ",".join(values.get(c, "x") for c in INCIDENT_COLUMNS)


def test_extract_files_are_taken_once_even_after_a_stop(spark, scratch, monkeypatch):
    header = ",".join(EXTRACT_HEADER)
    files = {"a": [header, _line(id="1"), "cut off"], "b": [header, _line(id="2"), _line(id="3")]}
    rows = [(10 * k + n, name, n, text) for k, (name, texts) in enumerate(files.items()) for n, text in enumerate(texts, 1)]
    lines = spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)
    root = f"{scratch}/extracts"
    log = ingest.extract_files(spark, root)

    def ids():
        return sorted(r.id for r in log.read("incidents", "file_name string, id long").collect())

    ingest.ingest_new_files(lines.where("file_name = 'a'"), root)
    with monkeypatch.context() as stopped:
        stopped.setattr(extracts, "line_counts", lambda classified: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.ingest_new_files(lines, root)
    assert ids() == [1]
    for _ in range(2):
        record = ingest.ingest_new_files(lines, root)
        assert ids() == [1, 2, 3]
        assert {(r.name, r.n_kept, r.n_rejected) for r in record.collect()} == {("a", 1, 1), ("b", 2, 0)}
    assert log.read("quarantine", "line string, reason string").collect()[0].reason == "malformed"


def test_fields_with_very_many_quotes_parse(spark):
    quotes = '""' * 50_000
    texts = [",".join(EXTRACT_HEADER), _line(id="1", description=f'"{quotes}"'), _line(id="2", description=f'"{quotes}')]
    lines = spark.createDataFrame([(n, "f", n, t) for n, t in enumerate(texts, 1)], EXPORT_LINES_SCHEMA)
    found = extracts.typed_records(extracts.classify_lines(lines)).select("id", F.length("description").alias("n")).collect()
    assert [(r.id, r.n) for r in found] == [(1, 50_000)]
