"""Named jobs over the incident tables.

Every job is a function ``job(spark, data_dir) -> DataFrame`` that reads the
parquet tables in ``data_dir`` and returns a lazy result; the caller decides
whether to collect, write or count it. Jobs with SQL that states their
result carry it as a module-level ``*_SQL`` constant (DuckDB dialect over
views named after the tables), used by the tests as an independent check.
"""
