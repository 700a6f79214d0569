"""Publishes all answers of the web client together, over one state of the tables.

The facts land as one version each and the dimensions are copied, so loads
that arrive meanwhile touch no answer. The documents go to a folder of their
own. The list of contents names it only once all of them are complete; until
then clients that follow the list see the release before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlens.plans import exports, reports
from catchlens.sources import lake
from catchlens.sources.schemas import DIMENSION_TABLES, FACT_TABLES
from catchlens.sources.tables import read_table
from catchlens.sources.versions import VersionedTable

CONTENTS = "document string, entries long, catch_weight double, folder string"


def pinned_tables(spark: SparkSession, source_dir: str, folder: str) -> lake.LandedWarehouse:
    """One state of all tables: facts as landed versions, dimensions copied to ``folder``."""
    for name in DIMENSION_TABLES:
        read_table(spark, source_dir, name).write.parquet(f"{folder}/{name}.parquet")
    for name in FACT_TABLES:
        lake.land_table(spark, source_dir, name)
    return lake.LandedWarehouse(spark, folder, **{name: lake.lake_path(spark, source_dir, name) for name in FACT_TABLES})


def _size(rows: DataFrame, weighed: bool = True) -> tuple[int, float | None]:
    weight = F.sum("catch_weight") if weighed else F.lit(None).cast("double")
    return tuple(rows.agg(F.count(F.lit(1)), weight).first())


def client_documents(spark: SparkSession, tables: lake.LandedWarehouse, folder: str) -> list[tuple]:
    """Write the seven documents under ``folder``; list each one's name, entries, catch and place."""
    found = []

    def once(rows: DataFrame) -> DataFrame:
        return rows.checkpoint(eager=True)

    def listed(document: str, entries: int, weight: float | None) -> None:
        found.append((document, entries, weight, f"{folder}/{document}"))

    countries = once(reports.catch_by_country(spark, tables))
    exports.write_countries(countries, f"{folder}/country_totals")
    listed("country_totals", *_size(countries))

    lists = exports.species_lists_json_export(spark, tables, folder)
    for name, document in (("catch", "species"), ("grid", "grid_species")):
        found.append((document, *_size(lists.where(F.col("list") == name), weighed=False), f"{folder}/{name}"))

    for document, report, coloured in (("located_cells", reports.cell_catch_by_year, False), ("heatmap", reports.catch_heatmap, True)):
        cells = once(report(spark, tables))
        exports.write_cells(cells, f"{folder}/{document}", coloured)
        listed(document, *_size(cells))

    charts = {
        "located_chart": (reports.species_series, reports.cell_record_counts),
        "grid_chart": (reports.grid_species_series, reports.cell_density_classes),
    }
    for document, (series_report, cells_report) in charts.items():
        series, cells = once(series_report(spark, tables)), once(cells_report(spark, tables))
        exports.write_chart(series, cells, f"{folder}/{document}")
        listed(document, series.select("year").distinct().count() + cells.count(), _size(series)[1])
    return found


def publish_client_release(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all documents of the web client as one release and list what it holds.

    Returns ``document``, ``entries`` and ``catch_weight`` (NULL where a
    document has no weights). The table ``contents`` under ``out_dir`` also
    names each document's folder.
    """
    from catchlens.session import source_tag, work_path

    root = out_dir or work_path(spark, "releases", source_tag(source_dir))
    release = f"{root}/documents/{uuid.uuid4().hex}"
    documents = client_documents(spark, pinned_tables(spark, source_dir, f"{release}/tables"), release)
    contents = VersionedTable(spark, f"{root}/contents").write(spark.createDataFrame(documents, CONTENTS))
    return contents.select("document", "entries", "catch_weight")
