"""Intermediate tables of the jobs, on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from catchlens.session import fresh_work_path


def stored(df: DataFrame, name: str, **options: object) -> DataFrame:
    """Write ``df`` once as Parquet in a new shared folder and read it back.

    What follows starts from files, so a lost executor repeats only its own
    reads, and nothing above is computed twice.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
