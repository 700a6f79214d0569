"""Reading warehouse tables straight from a database over JDBC.

The caller supplies the connection (URL, user, password or other driver
properties) and the JDBC driver jar; nothing is stored here. Large fact
tables are read in parallel by splitting a numeric column into ranges, one
per partition, so no single task pulls a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchlens.sources import schemas
from catchlens.sources.tables import check_schema


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A table or ``(SELECT ...) alias`` subquery read over JDBC, optionally range-partitioned.

    Geometry should be selected as WKT text in the subquery (``ST_AsText``),
    since the reports key cells by that text.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", int(lower_bound))
            .option("upperBound", int(upper_bound))
            .option("numPartitions", int(num_partitions))
        )
    return reader.load()


def read_warehouse_table(spark: SparkSession, url: str, name: str, source_table: str, **options) -> DataFrame:
    """A warehouse table over JDBC, checked against its declared schema and cast to it."""
    df = read_jdbc(spark, url, source_table, **options)
    declared = schemas.TABLES[name]
    typed = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields if f.name in df.columns])
    check_schema(typed.schema, declared, f"{name} over JDBC")
    return typed
