"""Operators checked against brute-force Python on rows the tests build."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators.joins import merge_repeated
from blotter.operators import graph, panels, stats, versions
from blotter.plans import correlation


def test_zero_fill_keeps_totals_and_grid(spark):
    counts = spark.createDataFrame(
        [("a", 2001, 3), ("a", 2003, 1), ("b", 2002, 5), ("c", 2001, 0)], "beat string, year int, n long"
    )
    filled = panels.zero_fill(counts, "beat", F.col("year"), ["year"], ["n"], span=(2001, 2004), observed_only=False)
    rows = {(r.beat, r.year): r.n for r in filled.collect()}
    assert len(rows) == 3 * 4
    assert sum(rows.values()) == 9 and rows[("a", 2002)] == 0 and rows[("b", 2002)] == 5


def test_zero_fill_observed_only_skips_empty_periods(spark):
    counts = spark.createDataFrame([("a", 1, 2), ("b", 3, 1)], "beat string, p int, n long")
    filled = panels.zero_fill(counts, "beat", F.col("p"), ["p"], ["n"])
    assert sorted((r.beat, r.p, r.n) for r in filled.collect()) == [("a", 1, 2), ("a", 3, 0), ("b", 1, 0), ("b", 3, 1)]


def test_iso_week_ordinal_is_consecutive(spark):
    days = [dt.date(2003, 12, 1) + dt.timedelta(days=7 * i) for i in range(120)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    df = df.select(
        F.extract(F.lit("YEAROFWEEK"), "d").alias("iso_year"), F.weekofyear("d").alias("week")
    ).select(panels.iso_week_ordinal().alias("o"))
    ords = [r.o for r in df.collect()]
    assert ords == list(range(ords[0], ords[0] + 120))


def test_correlation_matches_numpy_and_handles_constant(spark):
    rng = random.Random(7)
    series = {f"b{i}": [rng.randint(0, 9) for _ in range(15)] for i in range(6)}
    series["flat"] = [4] * 15
    series["twin"] = list(series["b0"])
    rows = [(b, 2001 + t, v) for b, vs in series.items() for t, v in enumerate(vs)]
    panel = spark.createDataFrame(rows, "beat string, year int, n long")
    got = {(r.beat_a, r.beat_b): r.r for r in stats.correlation_pairs(panel, "beat", "year").collect()}
    names = sorted(series)
    assert len(got) == len(names) * (len(names) - 1) // 2
    for a, b in itertools.combinations(names, 2):
        if "flat" in (a, b):
            assert got[(a, b)] is None
        else:
            want = np.corrcoef(series[a], series[b])[0, 1]
            assert math.isclose(got[(a, b)], want, abs_tol=1e-12)
    assert got[("b0", "twin")] == 1.0


def test_all_pairs_each_unordered_pair_once(spark):
    items = spark.createDataFrame([(f"k{i:03d}", i) for i in range(40)], "k string, v int")
    pairs = stats.all_pairs(items, "k", ["v"], blocks=5).collect()
    keys = [(r.k_a, r.k_b) for r in pairs]
    assert len(keys) == len(set(keys)) == 40 * 39 // 2
    assert all(a < b for a, b in keys)


def test_paired_test_swap_negates_t(spark):
    diffs = spark.createDataFrame([(1.0,), (3.0,), (-0.5,), (2.0,)], "diff double")
    t1 = stats.paired_test(diffs).first()
    t2 = stats.paired_test(diffs.select((-F.col("diff")).alias("diff"))).first()
    assert math.isclose(t1.t_stat, -t2.t_stat) and math.isclose(t1.mean_diff, 1.375)
    sd = float(np.std([1, 3, -0.5, 2], ddof=1))
    assert math.isclose(t1.sd_diff, sd) and math.isclose(t1.t_stat, 1.375 / sd * 2)
    one = stats.paired_test(diffs.limit(1)).first()
    assert one.n == 1 and one.sd_diff is None and one.t_stat is None
    flat = stats.paired_test(spark.createDataFrame([(2.0,), (2.0,)], "diff double")).first()
    assert flat.sd_diff == 0 and flat.effect_size is None


def test_paired_test_floored_matches_integer_arithmetic(spark):
    values = [7, -3, 4, 10, -8]
    got = stats.paired_test_floored(spark.createDataFrame([(v,) for v in values], "diff long")).first()
    mean = sum(values) // len(values)
    ss = sum((v - mean) ** 2 for v in values)
    sd = math.sqrt(ss // (len(values) - 1))
    assert got.mean_diff == mean and math.isclose(got.sd_diff, sd)
    assert math.isclose(got.t_stat, mean / sd * math.sqrt(len(values)))


def test_histogram_closes_last_bucket(spark):
    values = spark.createDataFrame([(v,) for v in [0, 0, 1, 4, 5, 100, 101, -1, 50]], "n long")
    got = [(r.lo, r.hi, r.n) for r in stats.fixed_histogram(values, "n", [0, 1, 5, 100]).collect()]
    assert got == [(0, 1, 2), (1, 5, 2), (5, 100, 3)]


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "k string, n long")
    got = [(r.rank, r.k) for r in stats.top_k(df, [F.desc("n"), F.asc("k")], 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:02d}" for i in range(30)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(18)] + [("n29", "n28"), ("n28", "n27")]
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.group_id for r in graph.connected_components(node_df, edge_df).collect()}
    assert got == _components(nodes, edges)


def test_current_version_prefers_later_update_then_greater_row(spark):
    cols = "id bigint, date string, arrest string, updated_on string, latitude double"
    rows = [
        (1, "01/01/2015 01:00:00 AM", "false", "01/02/2015 01:00:00 AM", 1.0),
        (1, "01/01/2015 01:00:00 AM", "true", "01/03/2015 01:00:00 AM", 1.0),
        (1, "01/01/2015 01:00:00 AM", "true", "01/03/2015 01:00:00 AM", 1.0),
        (2, "01/01/2015 01:00:00 AM", "false", "junk", 9.5),
        (2, "01/01/2015 01:00:00 AM", "false", "junk", 10.5),
        (3, "01/01/2015 01:00:00 AM", None, "01/02/2015 01:00:00 AM", None),
        (3, "01/01/2015 01:00:00 AM", "false", "01/02/2015 01:00:00 AM", None),
    ]
    raw = spark.createDataFrame(rows, cols)
    got = {r.id: r for r in versions.current_versions(raw, with_counts=True).collect()}
    assert got[1].arrest == "true" and got[1].n_versions == 2 and got[1].n_rows == 3
    assert got[2].latitude == 9.5  # compared as text: "9.5" > "10.5"
    assert got[3].arrest == "false"


def test_beat_groups_follow_links_of_at_least_the_threshold(spark, sf0001, monkeypatch):
    pairs = [("a", "b", 0.9), ("b", "c", 0.95), ("c", "d", 0.8999), ("d", "e", None), ("a", "e", -0.99), ("e", "f", 1.0)]
    matrix = spark.createDataFrame(pairs, "beat_a string, beat_b string, r double")
    panel = spark.createDataFrame([(b, 2001) for b in "abcdefg"] + [("a", 2002)], "beat string, year int")
    monkeypatch.setattr(correlation, "beat_correlation_matrix", lambda *_: matrix)
    monkeypatch.setattr(correlation, "yearly_beat_panel", lambda *_: panel)
    found = {r.beat: (r.group_id, r.group_size) for r in correlation.correlated_beat_groups(spark, sf0001).collect()}
    assert found == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 2), "f": ("e", 2), "g": ("g", 1)}


def test_only_rows_whose_key_repeats_are_merged(spark):
    rows = spark.createDataFrame([(1, 5), (2, 6), (2, 9), (None, 3), (None, 4), (3, 1)], "id long, n long")
    merged = []

    def greatest(repeated):
        merged.extend(r.n for r in repeated.collect())
        return repeated.groupBy("id").agg(F.max("n").alias("n"))

    assert {tuple(r) for r in merge_repeated(rows, greatest).collect()} == {(1, 5), (2, 9), (None, 4), (3, 1)}
    assert sorted(merged) == [3, 4, 6, 9]
