"""Streams checked against their batch results: split input into several
files, process them over several batches, stop and resume, replay a batch."""

import itertools
import os
from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import sql_check
from blotter.functions.parsing import incident_time
from blotter.plans import cleaning, ingest, streams
from blotter.sources.tables import INCIDENT_SCHEMA
from blotter.streaming import extracts as extract_stream
from blotter.streaming import incidents as incident_stream
from blotter.streaming import lateness


def _split(src_file, folder, parts):
    """Write the table as ``parts`` parquet files, in row order."""
    os.makedirs(folder)
    table = pq.read_table(src_file)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_replaying_a_batch_changes_nothing(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "incidents.parquet"))
    first, second = raw.randomSplit([0.5, 0.5], seed=5)
    root = os.path.join(scratch, "state")
    merge = incident_stream.IncidentMerge(root)
    merge(first, 0)
    merge(second, 1)
    before = sql_check.spark_rows(incident_stream.current_table(spark, root))
    merge(second, 1)
    assert sql_check.spark_rows(incident_stream.current_table(spark, root)) == before
    want = cleaning.incidents_current(spark, sf0001).select(raw.columns)
    assert before == sql_check.spark_rows(want)


def test_extract_stream_matches_batch_ingest(spark, odd, scratch):
    src = _split(os.path.join(odd, "export_lines.parquet"), os.path.join(scratch, "lines"), 4)
    root = os.path.join(scratch, "ingest")
    extract_stream.run_extract_stream(spark, src, root, max_files_per_trigger=1)
    extract_stream.run_extract_stream(spark, src, root, max_files_per_trigger=1)
    got = extract_stream.ingested(spark, root)
    want = ingest.incidents_ingest(spark, odd)
    assert sql_check.spark_rows(got.select(want.columns)) == sql_check.spark_rows(want)
    rejects = extract_stream.ingested(spark, root, "quarantine")
    assert sql_check.spark_rows(rejects) == sql_check.spark_rows(ingest.incidents_rejects(spark, odd))


def _late_by_scan(spark, data_dir):
    """Late incidents by one pass over the arrivals in order of time."""
    current = cleaning.incidents_current(spark, data_dir).select("id", incident_time("date").alias("ts"))
    arrivals = spark.read.parquet(os.path.join(data_dir, "incident_arrivals.parquet"))
    rows = current.where("ts IS NOT NULL").join(arrivals, "id").collect()
    late, latest = set(), None
    for arrived_at, group in itertools.groupby(sorted(rows, key=lambda r: r.arrived_at), key=lambda r: r.arrived_at):
        group = list(group)
        late |= {(r.id, r.ts, arrived_at, latest) for r in group if latest and latest - r.ts > timedelta(days=30)}
        latest = max([r.ts for r in group] + [latest] * (latest is not None))
    return late


def test_late_incidents_follow_arrival_times(spark, odd):
    found = streams.streaming_late_incidents(spark, odd)
    assert found.columns == ["id", "ts", "arrived_at", "event_time"]
    rows = [tuple(r) for r in found.collect()]
    assert rows and len(rows) == len(set(rows)) and set(rows) == _late_by_scan(spark, odd)


def test_late_incidents_do_not_depend_on_batches(spark, sf0001, scratch):
    src = _split(os.path.join(sf0001, "incident_arrivals.parquet"), os.path.join(scratch, "in"), 5)
    for n in range(5):  # the last arrivals are read first
        os.utime(os.path.join(src, f"part-{n:03d}.parquet"), (10**9 - n, 10**9 - n))
    root = os.path.join(scratch, "late")
    for _ in range(2):
        lateness.run_arrival_stream(spark, src, root, max_files_per_trigger=2)
    raw = spark.read.parquet(os.path.join(sf0001, "incidents.parquet"))
    rows = [tuple(r) for r in lateness.late_records(spark, root, raw).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _late_by_scan(spark, sf0001)


def _made_up_incidents(spark, ids):
    """Incidents made up for the test, two blocks and one clock hour, each with an older version."""
    rows = ids.crossJoin(spark.range(2).select(F.col("id").alias("version")))
    given = {
        "id": F.col("id"), "block": F.concat(F.lit("block "), F.col("id") % 2), "beat": F.lit("0111"), "year": F.lit("2015"),
        "date": F.lit("03/18/2015 07:44:00 PM"), "updated_on": F.format_string("04/0%d/2015 01:00:00 AM", F.col("version") + 1),
    }
    fields = spark.createDataFrame([], INCIDENT_SCHEMA).schema
    return rows.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])


def test_first_batch_is_only_shuffled_if_its_ids_are_scattered(spark, scratch, monkeypatch):
    ordered = spark.range(0, 600_000, 1, 12)
    scattered = ordered.select((F.col("id") * 7919 % 600_000).alias("id"))
    assert incident_stream.in_id_order(ordered) and not incident_stream.in_id_order(scattered)
    few = _made_up_incidents(spark, spark.range(0, 600_000, 10_000, 2))
    for most in (incident_stream.MOST_TASKS, -1):
        monkeypatch.setattr(incident_stream, "MOST_TASKS", most)
        root = os.path.join(scratch, str(most))
        incident_stream.IncidentMerge(root)(few, 0)
        hours = incident_stream.view(spark, root, "block_hours", ["block", "window_start"])
        assert sorted((r.block, r.n) for r in hours.collect()) == [("block 0", 60)]
