"""catchlens: fishery catch statistics on Spark.

Reads a catch warehouse export (a star of catch facts with eight dimensions and
a gridded catch summary) and produces the atlas reports as lazy DataFrames:
country totals, species pickers, zero-filled annual series, top-species
rankings, colour-classed heat maps, region filters over WKT geometries,
data-quality checks, lake snapshots, JSON exports and streaming totals.
"""

__version__ = "0.1.0"
