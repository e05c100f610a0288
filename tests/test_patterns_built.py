"""Near repeats, late reports, school files and models on rows made up for the tests, with results worked out by hand."""

import datetime
import math

from pyspark.sql import functions as F

from blotter.operators import nearby
from blotter.operators.nearby import earlier_neighbours
from blotter.operators.versions import table_differences
from blotter.plans import arrest_model, command, patterns, reporting_delay, school_scores, weekly_model
from blotter.sources import schools
from blotter.sources.tables import BEAT_OVERRIDES_SCHEMA, INCIDENT_COLUMNS, INCIDENT_SCHEMA, SCHOOL_COLUMNS


def test_neighbours_at_the_limits_count_and_crowds_are_shared_out(spark):
    rows = [
        (1, "a", 0, 0, 0), (2, "a", 600, 800, 100), (3, "a", 601, 800, 100), (4, "b", 0, 0, 50), (5, "a", 0, 0, 101),
        (6, "a", -1, 0, 100), (7, "a", 5000, 0, 100), *[(100 + n, "c", n % 7, n % 5, n) for n in range(60)],
    ]
    points = spark.createDataFrame(rows, "id long, kind string, x long, y long, at long")
    want = {}
    for i, kind, x, y, at in rows:
        times = [t for _, k, a, b, t in rows if k == kind and (a - x) ** 2 + (b - y) ** 2 <= 10**6 and 0 < at - t <= 100]
        if times:
            want[i] = (len(times), max(times))
    assert want[2] == (1, 0) and 3 not in want and want[5] == (2, 100)
    for share in (7, 2000):
        assert {r.id: (r.n_earlier, r.last_earlier) for r in earlier_neighbours(points, 1000, 100, share).collect()} == want


def test_expected_reports_follow_the_growth_of_older_weeks(spark):
    monday = datetime.datetime(2015, 5, 11)

    def report(age, delay):
        return monday - datetime.timedelta(weeks=age), monday + datetime.timedelta(weeks=delay - age, days=2)

    # Of the weeks of age 2 and 3, 4 reports came at once and 2 a week later; none came later than that.
    times = [report(2, 0)] * 3 + [report(2, 1)] + [report(3, 0)] + [report(3, 1)] + [report(0, 0)] * 10 + [report(1, 0)] * 2 + [report(0, 3)]
    times += [(monday + datetime.timedelta(days=1), monday), (None, monday)]  # booked before it occurred; no time
    found = reporting_delay.nowcast_of(spark.createDataFrame(times, "ts timestamp_ntz, arrived_at timestamp_ntz")).collect()
    assert len(found) == 52
    by_age = {(monday.date() - r.week_start).days // 7: (r.n_arrived, r.n_expected) for r in found}
    growth = (3 + 1 + 1 + 1 + 2) / (3 + 1 + 2)
    assert by_age[0][0] == 11 and math.isclose(by_age[0][1], 11 * growth)
    assert by_age[1] == (2, 2.0) and by_age[2] == (4, 4.0) and by_age[50] == (0, 0.0)


def test_school_files_with_quotes_and_line_breaks_are_read_by_position(spark, tmp_path):
    names = ["plain", ' "quoted", with comma ', "two\nlines\r\nand three", "", None, '""', "\\", "  "]
    rows = []
    for n, name in enumerate(names):
        row = [str(n), name, name, *("x",) * 6, *("NDA",) * 68, "016", "1", "007"]
        row[9:14] = ["12.5", "-3", "4.", "", None]
        rows.append(tuple(row))
    schema = ", ".join(f"`any {i}, name` string" for i in range(80))
    schools.write_card(spark.createDataFrame(rows, schema).coalesce(1), f"{tmp_path}/card")
    found = schools.ingest(spark, f"{tmp_path}/card", f"{tmp_path}/schools").orderBy("school_id").collect()
    assert [r.school_name for r in found] == [r.school_type for r in found] == [n or None for n in names]
    assert found[0].scores == [12.5, -3.0] + [None] * 66 and (found[0].police_district, found[0].community_area) == (16, 7)


def test_school_scores_need_two_districts_that_differ(spark):
    def school(district, *scores):
        return tuple(["1", *[""] * 8, *scores, *["NDA"] * (68 - len(scores)), district, "", ""])

    cards = [school("01", "0.1", "5", "1"), school("1", "0.3", "5", "x"), school("2", "0.2", "7", "2"), school("x", "9", "9", "9"), school("3", "8", "6", "")]
    cards = spark.createDataFrame(cards, ", ".join(f"{c} string" for c in SCHOOL_COLUMNS))
    incidents = spark.createDataFrame([(1, 10), (2, 30), (4, 5)], "district int, n long")
    found = {r.metric: (r.n_districts, r.r) for r in school_scores.score_correlations(incidents, cards).collect()}
    assert len(found) == 68 and found["metric_09"] == (2, None)  # equal means
    assert found["metric_10"][0] == 2 and math.isclose(found["metric_10"][1], 1.0)
    assert found["metric_76"] == (0, None)


def _incidents(spark, rows):
    """Incidents given as dictionaries of what differs."""
    base = {"date": "03/08/2015 02:10:00 AM", "updated_on": "03/09/2015 01:00:00 AM", "arrest": "false", "beat": "0111"}
    return spark.createDataFrame([tuple((base | r).get(c) for c in INCIDENT_COLUMNS) for r in rows], INCIDENT_SCHEMA)


def test_every_test_incident_gets_a_chance_of_arrest(spark, tmp_path):
    rows = [{"id": n, "primary_type": "THEFT" if n % 2 else "DRUGS", "arrest": str(n % 2 == 0).lower()} for n in range(400)]
    rows += [{"id": 400 + n, "primary_type": f"NEW {n}", "location_description": "?" if n % 2 else None, "beat": None} for n in range(20)]
    _incidents(spark, rows).write.parquet(f"{tmp_path}/incidents.parquet")
    examples = arrest_model.arrest_examples(arrest_model.current(spark, str(tmp_path)))
    found = arrest_model.fit_and_test(examples, f"{tmp_path}/model").collect()
    assert {r.id for r in found} == {r.id for r in examples.where("NOT is_train").collect()}
    assert all((r.probability > 0.8) == r.arrested for r in found if r.id < 400) and all(0 <= r.probability <= 1 for r in found)
    report = spark.read.parquet(f"{tmp_path}/model/report").first()
    assert report.log_loss < report.guess_log_loss and report.roc_area > 0.9
    never = arrest_model.fit_and_test(examples.where("NOT arrested"), f"{tmp_path}/never")
    assert {r.probability for r in never.collect()} == {0.0}


def test_forecast_covers_four_weeks_of_each_beat_and_ignores_later_incidents(spark, tmp_path):
    rows = [{"id": n, "beat": "0111" if n % 5 else "0222", "date": f"{1 + n % 12:02}/{1 + n % 27:02}/2014 01:00:00 AM"} for n in range(300)]
    later = [{"id": 1000 + n, "beat": "0222", "date": "05/18/2015 12:00:00 AM"} for n in range(500)]
    card = {c: None for c in SCHOOL_COLUMNS} | {"police_district": "1"}
    cards = [tuple((card | {"police_district": d}).values()) for d in ("1", "2", "2")]
    found = []
    for name, incidents in (("known", rows), ("later", rows + later)):
        folder = f"{tmp_path}/{name}"
        _incidents(spark, incidents).write.parquet(f"{folder}/incidents.parquet")
        spark.createDataFrame(cards, ", ".join(f"{c} string" for c in SCHOOL_COLUMNS)).write.parquet(f"{folder}/schools.parquet")
        spark.createDataFrame([], BEAT_OVERRIDES_SCHEMA).write.parquet(f"{folder}/beat_overrides.parquet")
        found.append({(r.beat, str(r.week_start), r.iso_year, r.week): r.prediction for r in weekly_model.upcoming_weeks_forecast(spark, folder).collect()})
    weeks = [("2015-05-18", 2015, 21), ("2015-05-25", 2015, 22), ("2015-06-01", 2015, 23), ("2015-06-08", 2015, 24)]
    assert set(found[0]) == {(beat, *week) for beat in ("0111", "0222") for week in weeks}
    assert found[0].keys() == found[1].keys() and all(math.isclose(found[0][k], found[1][k]) for k in found[0])
    assert all(found[0]["0111", *week] > found[0]["0222", *week] for week in weeks)


def test_table_differences_name_the_changed_columns(spark):
    nan = float("nan")
    old = _incidents(spark, [{"id": 1, "block": "A"}, {"id": 2, "ward": ""}, {"id": 3, "latitude": nan}, {"id": 4, "beat": "0111", "latitude": 1.0}, {"id": 5}])
    new = _incidents(spark, [{"id": 1, "block": "a "}, {"id": 2, "ward": None}, {"id": 3, "latitude": nan}, {"id": 4, "beat": "0112", "latitude": None}, {"id": 6}])
    found = {r.id: (r.change, r.changed_columns) for r in table_differences(old, new).collect()}
    assert found == {1: ("changed", ["block"]), 4: ("changed", ["beat", "latitude"]), 5: ("removed", []), 6: ("added", [])}
    swapped = {r.id: r.change for r in table_differences(new, old).collect()}
    assert swapped == {1: "changed", 4: "changed", 5: "added", 6: "removed"}


def test_hot_areas_by_hand(spark):
    cells = spark.createDataFrame([(0, 0, 6), (1, 1, 2), (5, 5, 1), (9, 9, 3)], "cell_x long, cell_y long, n long")
    found = {r.cell_x: r for r in patterns.hot_areas_of(cells).collect()}
    assert [(found[x].n_cells, found[x].n_around) for x in (0, 1, 5, 9)] == [(2, 8), (2, 8), (1, 1), (1, 3)]
    sd = math.sqrt((9 + 1 + 4 + 0) / 4)  # the mean is 3
    assert math.isclose(found[0].z, (8 - 2 * 3) / (sd * math.sqrt((4 * 2 - 4) / 3))) and found[9].z == 0
    assert {r.z for r in patterns.hot_areas_of(cells.withColumn("n", F.lit(2))).collect()} == {None}


def test_report_compares_the_same_dates_of_the_year_before():
    periods = command.report_periods("2016-03-01")
    assert periods["week"] == (datetime.date(2016, 2, 23), datetime.date(2016, 3, 1))
    assert periods["ytd_before"] == (datetime.date(2015, 1, 1), datetime.date(2015, 3, 1))
    assert command.report_periods("2016-03-07")["week_before"][0] == datetime.date(2015, 3, 1)


def test_crowded_points_are_counted_whole_and_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(nearby, "PAIRS", 1000)
    rows = [(n, "a", n % 3 * 900, 15990, n // 2) for n in range(3000)]  # across the edge of a tile
    points = spark.createDataFrame(rows, "id long, kind string, x long, y long, at long")
    found = {r.id: (r.kind, r.at, r.n_earlier, r.last_earlier) for r in earlier_neighbours(points, 1000, 500).collect()}
    for n in (2, 3, 1000, 1001, 2998, 2999):
        near = [t for i, _, x, _, t in rows if abs(x - n % 3 * 900) <= 1000 and 0 < n // 2 - t <= 500]
        assert found[n] == ("a", n // 2, len(near), max(near))


def test_a_backtest_reads_incidents_once(spark, tmp_path):
    times = [(f"B{n % 3}", datetime.datetime(2013 + n % 2, 1 + n % 12, 5), datetime.datetime(2013 + n % 2, 1 + n % 12, 6)) for n in range(48)]
    spark.createDataFrame(times, "block string, ts timestamp_ntz, arrived_at timestamp_ntz").write.parquet(f"{tmp_path}/times")
    found = patterns.hot_spot_backtest_of(spark.read.parquet(f"{tmp_path}/times"))
    assert found.inputFiles() and not any(f"{tmp_path}/times" in name for name in found.inputFiles())
    assert {r.month_start.year for r in found.collect()} == {2014}
