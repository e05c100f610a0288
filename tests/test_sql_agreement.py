"""Every job that carries SQL stating its result must agree with that SQL,
run by DuckDB over the same parquet tables, on a regular table set and on
the small table set full of nulls, repeats and repeated keys."""

import importlib
import pkgutil

import pytest

import blotter.plans
import sql_check


def _pairs():
    pairs = []
    for info in pkgutil.iter_modules(blotter.plans.__path__):
        module = importlib.import_module(f"blotter.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    pairs.append(pytest.param(fn, getattr(module, attr), id=f"{info.name}.{fn.__name__}"))
    return pairs


PAIRS = _pairs()


def test_jobs_with_sql_are_found():
    assert len(PAIRS) >= 50


def _check(spark, data_dir, fn, sql):
    got = sql_check.sort_coarse(sql_check.spark_rows(fn(spark, data_dir)))
    want = sql_check.sort_coarse(sql_check.sql_rows(sql_check.duck(data_dir), sql))
    assert sql_check.same(got, want), sql_check.diff(got, want)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_agrees_with_sql_on_regular_tables(spark, sf001, fn, sql):
    _check(spark, sf001, fn, sql)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_agrees_with_sql_on_odd_tables(spark, odd, fn, sql):
    _check(spark, odd, fn, sql)
