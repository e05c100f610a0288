"""Limits on how many texts Spark reads and hands to Python at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame

RECORDS, BYTES = "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.execution.arrow.maxBytesPerBatch"
READ_ROWS = "spark.sql.parquet.columnarReaderBatchSize"


def in_small_batches(docs: DataFrame, rows: int = 500, size: int = 8 << 20) -> DataFrame:
    """The same rows; from now on the session hands texts to Python in batches of at most ``rows`` rows or ``size`` bytes.

    Spark's own limit of 10,000 rows is meant for numbers; as many texts, held
    by Spark and by Python at once, can take more memory than a task has. For the
    same reason Parquet files are read in batches of ``rows`` rows at most.
    """
    conf = docs.sparkSession.conf
    conf.set(RECORDS, min(rows, int(conf.get(RECORDS)) if int(conf.get(RECORDS)) > 0 else rows))
    conf.set(BYTES, size)
    conf.set(READ_ROWS, min(rows, int(conf.get(READ_ROWS))))
    return docs
