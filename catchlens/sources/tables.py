"""Readers for the catch warehouse export.

One Parquet file (or folder) per table under a source folder. Every read is
checked against the declared schema; dimensions are broadcast only after their
rows and bytes have been measured and checked against a bound.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchlens.sources import schemas


class SchemaMismatchError(ValueError):
    """A source file's columns or types differ from the declared schema."""


_count_cache: dict[tuple[str, str], tuple[int, int]] = {}
_checked_paths: set[tuple[str, str]] = set()
_lock = threading.Lock()


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise when ``actual`` does not carry exactly the declared columns and types."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    wrong = sorted(n for n in set(want) & set(have) if have[n] != want[n])
    if missing or extra or wrong:
        details = []
        if missing:
            details.append(f"missing columns {missing}")
        if extra:
            details.append(f"unexpected columns {extra}")
        for n in wrong:
            details.append(f"{n} is {have[n].simpleString()}, expected {want[n].simpleString()}")
        raise SchemaMismatchError(f"{what}: " + "; ".join(details))


def _app_key(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


def read_path(spark: SparkSession, path: str, declared: T.StructType, what: str | None = None) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, rejecting drifted files."""
    key = (_app_key(spark), path)
    if key not in _checked_paths:
        check_schema(spark.read.parquet(path).schema, declared, what or path)
        with _lock:
            _checked_paths.add(key)
    return spark.read.schema(declared).parquet(path)


def check_every_file(spark: SparkSession, path: str, declared: T.StructType, what: str) -> None:
    """Raise when any file at ``path`` differs from the declared schema.

    Spark takes a folder's schema from one of its files, and a column that
    another one lacks is read as NULL. Only the files' footers are read here.
    """
    with ThreadPoolExecutor(16) as pool:
        files = spark.read.schema(declared).parquet(path).inputFiles()
        for file, schema in zip(files, pool.map(lambda file: spark.read.parquet(file).schema, files), strict=True):
            check_schema(schema, declared, f"{what} ({file})")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    return read_path(spark, table_path(source_dir, name), schemas.TABLES[name], name)


def _value_bytes(field: T.StructField) -> F.Column:
    """Bytes a value of the column takes in memory, roughly; text counts its UTF-8 length."""
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + F.lit(8)
    return F.lit(8)


def measured_size(spark: SparkSession, df: DataFrame, key: str) -> tuple[int, int]:
    """``(rows, bytes)`` of a small input, measured once per application and key."""
    cache_key = (_app_key(spark), key)
    if cache_key not in _count_cache:
        per_row = sum((_value_bytes(f) for f in df.schema.fields), F.lit(0))
        row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(per_row).alias("b")).first()
        with _lock:
            _count_cache[cache_key] = (int(row["n"]), int(row["b"] or 0))
    return _count_cache[cache_key]


def row_count(spark: SparkSession, df: DataFrame, key: str) -> int:
    """Row count of a small input, measured once per application and key."""
    return measured_size(spark, df, key)[0]


def checked_broadcast(
    df: DataFrame,
    n_rows: int,
    n_bytes: int = 0,
    max_rows: int = schemas.DIMENSION_BROADCAST_MAX_ROWS,
    max_bytes: int = schemas.DIMENSION_BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Broadcast ``df`` when its measured rows and bytes are within the bounds.

    Above either bound the frame is returned as is, so the planner falls back
    to a shuffled join instead of shipping an oversized table to every task.
    """
    return F.broadcast(df) if n_rows <= max_rows and n_bytes <= max_bytes else df


def measure_dimensions(spark: SparkSession, source_dir: str) -> None:
    """Measure rows and bytes of every dimension of a source in one job, once per application."""
    todo = [
        name
        for name in schemas.DIMENSION_TABLES
        if (_app_key(spark), table_path(source_dir, name)) not in _count_cache
    ]
    if not todo:
        return
    parts = []
    for name in todo:
        df = read_table(spark, source_dir, name)
        per_row = sum((_value_bytes(f) for f in df.schema.fields), F.lit(0))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n"), F.sum(per_row).cast("long").alias("b")).select(
                F.lit(name).alias("name"), "n", "b"
            )
        )
    measured = parts[0]
    for part in parts[1:]:
        measured = measured.unionByName(part)
    with _lock:
        for row in measured.collect():
            _count_cache[(_app_key(spark), table_path(source_dir, row["name"]))] = (int(row["n"]), int(row["b"] or 0))


def dimension(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A dimension table, broadcast-hinted once its size bound is verified."""
    df = read_table(spark, source_dir, name)
    measure_dimensions(spark, source_dir)
    n_rows, n_bytes = measured_size(spark, df, table_path(source_dir, name))
    return checked_broadcast(df, n_rows, n_bytes)


def clean_measure(column: str) -> F.Column:
    """The measure with NaN turned into NULL, so every predicate treats it as missing."""
    return F.nanvl(F.col(column), F.lit(None).cast("double"))


class Warehouse:
    """The tables of one catch warehouse export, read lazily from a folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def fact(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def facts_between(self, name: str, start: int | None, end: int | None) -> DataFrame:
        """The facts that a report on these years needs to read; here all, since the export has no order by year."""
        return self.fact(name)

    def dim(self, name: str) -> DataFrame:
        return dimension(self.spark, self.source_dir, name)

    def small(self, name: str) -> bool:
        """Whether a dimension is within the bounds of a broadcast."""
        df = read_table(self.spark, self.source_dir, name)
        measure_dimensions(self.spark, self.source_dir)
        rows, size = measured_size(self.spark, df, table_path(self.source_dir, name))
        return rows <= schemas.DIMENSION_BROADCAST_MAX_ROWS and size <= schemas.DIMENSION_BROADCAST_MAX_BYTES

    @property
    def catches(self) -> DataFrame:
        return self.fact("catches")

    @property
    def total_catches(self) -> DataFrame:
        return self.fact("total_catches")

    @property
    def grid_catches(self) -> DataFrame:
        return self.fact("grid_catches")
