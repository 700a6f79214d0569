"""Report tables kept current while facts arrive as a stream.

Facts are read with Spark's file stream source (new files of the export
folder become micro-batches, in file order); the dimensions are static and
broadcast. Running totals live in Spark's state store, and each query's
progress (offsets, state) is kept in a checkpoint folder, so a stop and
restart neither loses nor double counts a row.

Sinks are ``foreachBatch`` writers that are idempotent per batch id: a batch
replayed after a failure rewrites exactly what it wrote before. Totals are
kept without a watermark on purpose: a declaration landing years after its
catch year must still update its year, and the state is bounded by the
number of report groups (countries, cells, days), not by the number of facts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.functions.colour import colour_class
from catchlens.operators import heatmap as heat_ops
from catchlens.operators import records as rec_ops
from catchlens.sources import schemas
from catchlens.sources.tables import Warehouse, clean_measure, table_path


# New files taken per micro-batch: bounds a batch's input when a stream
# catches up on a large backlog, without turning it into thousands of tiny
# batches that each rewrite the result table.
MAX_FILES_PER_TRIGGER = 1000
MAX_FILE_AGE = "100000d"


def stream_table(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """A fact table of the export as a stream, with its declared schema.

    The table may be one Parquet file or a folder of them; each trigger takes
    at most ``max_files_per_trigger`` new files, oldest first.
    """
    # Copied files keep old times; by default those older than a week would be skipped.
    reader = spark.readStream.schema(schemas.TABLES[name]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A pattern that matches this name alone: a plain path to a single file is refused.
    path = table_path(source_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


# Version of the streaming jobs' state layout. Progress and state saved by a
# job are only resumed by the same layout; raising the version starts the
# jobs afresh in new folders instead of failing on incompatible state.
STATE_VERSION = 1


def stream_paths(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """Checkpoint and result-table locations of one streaming job for one source."""
    from catchlens.session import source_tag, work_path

    base = work_path(spark, "streams", f"v{STATE_VERSION}", source_tag(source_dir), name)
    return f"{base}/checkpoint", f"{base}/table"


def run_until_caught_up(
    aggregated: DataFrame,
    mode: str,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
) -> None:
    """Process every file available now, batch by batch, then stop."""
    query = (
        aggregated.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def overwrite_sink(path: str, finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A sink that replaces the table at ``path`` with ``finish`` of the batch's full result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(path)

    return write


def _country_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    facts = stream_table(spark, source_dir, "catches")
    recs = rec_ops.catch_records(wh, facts=facts, gear_key=rec_ops.GEAR_STANDARD, keep=("id_catchunit",))
    return recs.where(rec_ops.report_filter(rec_ops.DEFAULT_START, rec_ops.DEFAULT_END, positive_only=False))


def _strict_total(df: DataFrame) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in ("s", "n", "n_w")],
        F.when(F.col("n") == F.col("n_w"), F.col("s")).alias("catch_weight"),
    )


def streaming_catch_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country catch totals kept current as catch declarations stream in."""
    checkpoint, path = stream_paths(spark, source_dir, "catch_by_country")
    totals = (
        _country_stream(spark, source_dir)
        .where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.sum("catch_weight").alias("s"), F.count(F.lit(1)).alias("n"), F.count("catch_weight").alias("n_w"))
    )
    run_until_caught_up(totals, "complete", overwrite_sink(path, _strict_total), checkpoint, "catch_by_country_stream")
    return spark.read.parquet(path)


def upsert_sink(path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A sink merging each batch's changed groups into a keyed table.

    Every batch writes a complete new version of the table under
    ``batch_id=<n>``: the previous version with the changed keys replaced or
    added. A replayed batch rewrites its own version from the same previous
    one, so the merge is exactly-once; readers take the newest version.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        previous = read_latest_version(spark, path, before=batch_id)
        merged = changed if previous is None else previous.join(changed.select(*keys), keys, "left_anti").unionByName(changed)
        merged.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a versioned table (optionally older than ``before``)."""
    try:
        versions = spark.read.parquet(path)
    except Exception as exc:  # the table does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    latest = versions.select(F.max("batch_id")).first()[0]
    if latest is None:
        return None
    return versions.where(F.col("batch_id") == latest).drop("batch_id")


def streaming_country_year_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-year country totals as a keyed table, merging changed groups as declarations stream in."""
    checkpoint, path = stream_paths(spark, source_dir, "country_year_upsert")
    totals = (
        _country_stream(spark, source_dir)
        .where(F.col("country").isNotNull())
        .groupBy("year", "country")
        .agg(F.sum("catch_weight").alias("s"), F.count(F.lit(1)).alias("n"), F.count("catch_weight").alias("n_w"))
    )
    merge = upsert_sink(path, ["year", "country"])

    def sink(changed: DataFrame, batch_id: int) -> None:
        merge(_strict_total(changed), batch_id)

    run_until_caught_up(totals, "update", sink, checkpoint, "country_year_upsert_stream")
    latest = read_latest_version(spark, path)
    empty = "year int, country string, catch_weight double"
    return spark.createDataFrame([], empty) if latest is None else latest


def streaming_cell_record_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-cell record counts of located catch kept current as declarations stream in."""
    checkpoint, path = stream_paths(spark, source_dir, "cell_record_counts")
    wh = Warehouse(spark, source_dir)
    facts = stream_table(spark, source_dir, "catches")
    recs = rec_ops.catch_records(
        wh, facts=facts, gear_key=rec_ops.GEAR_ATLAS, with_cells=True, keep=("id_catchunit", "id_area")
    )
    kept = recs.where(rec_ops.report_filter())
    per_area = kept.groupBy("id_area").agg(F.count(F.lit(1)).alias("n"))
    geoms = wh.dim("areas_with_geom").select("id_area", F.col("geom").alias("polygon"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.join(geoms, "id_area").groupBy("polygon").agg(F.sum("n").cast("long").alias("freq"))

    run_until_caught_up(per_area, "complete", overwrite_sink(path, finish), checkpoint, "cell_record_counts_stream")
    return spark.read.parquet(path)


def streaming_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """The grid heat map and its per-year colours kept current as grid rows stream in."""
    checkpoint, path = stream_paths(spark, source_dir, "heatmap")
    rows = heat_ops.grid_records(stream_table(spark, source_dir, "grid_catches"))
    cells = (
        rows.where(F.col("polygon").isNotNull())
        .groupBy("year", "polygon")
        .agg(F.sum("catch_weight").alias("catch_weight"))
    )

    def finish(batch: DataFrame) -> DataFrame:
        extent = heat_ops.year_extent(batch)
        return batch.join(extent, "year").select(
            "year",
            "polygon",
            "catch_weight",
            colour_class(F.col("catch_weight"), F.col("lo"), F.col("hi")).alias("color"),
        )

    run_until_caught_up(cells, "complete", overwrite_sink(path, finish), checkpoint, "heatmap_stream")
    return spark.read.parquet(path)


def streaming_load_day_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declarations and tonnes loaded per calendar day, kept current as facts stream in."""
    checkpoint, path = stream_paths(spark, source_dir, "load_day_totals")
    facts = stream_table(spark, source_dir, "catches")
    tonnes = F.when(F.col("id_catchunit").isin(1, 3), clean_measure("v_catch"))
    # The day of the wall-clock time as written, kept zone-free so the
    # session time zone cannot move a row to another day.
    day_start = F.to_date(F.col("loaded_at")).cast("timestamp_ntz")
    per_day = facts.groupBy(day_start.alias("day_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(tonnes).alias("t")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("day_start", "n_rows", F.coalesce(F.col("t"), F.lit(0.0)).alias("tonnes"))

    run_until_caught_up(per_day, "complete", overwrite_sink(path, finish), checkpoint, "load_day_totals_stream")
    return spark.read.parquet(path)
