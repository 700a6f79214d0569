"""A client release: complete documents that agree with the reports, and no half release after a failure."""

from __future__ import annotations

import json

import pytest

from catchlens.plans import exports, release, reports
from catchlens.sources.versions import VersionedTable


def test_a_release_holds_all_documents_and_survives_a_failed_one(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path / "client")
    listed = {r.document: (r.entries, r.catch_weight) for r in release.publish_client_release(spark, sf0001, root).collect()}
    contents = VersionedTable(spark, f"{root}/contents")
    folders = {r.document: r.folder for r in contents.read().collect()}
    text = {name: "".join(r.value for r in spark.read.text(folder).collect()) for name, folder in folders.items() if name != "country_totals"}
    documents = {name: json.loads(x) for name, x in text.items()}
    assert set(listed) == {"country_totals", *documents} and len(listed) == 7

    countries = reports.catch_by_country(spark, sf0001).collect()
    assert listed["country_totals"] == (len(countries), pytest.approx(sum(r.catch_weight or 0 for r in countries)))
    assert spark.read.text(folders["country_totals"]).count() == len(countries)
    for name in ("species", "grid_species"):
        assert listed[name] == (len(documents[name]), None)
    for name in ("located_cells", "heatmap"):
        cells = [cell for year in documents[name].values() for cell in year]
        assert listed[name] == (len(cells), pytest.approx(sum(cell["CatchWeightT"] for cell in cells)))
    for name in ("located_chart", "grid_chart"):
        series, cells = documents[name]
        weight = sum(v for year in series for k, v in year.items() if k != "SeasonYear")
        assert listed[name] == (len(series) + len(cells), pytest.approx(weight))

    def stop(*_):
        raise RuntimeError("stopped before the last document")

    monkeypatch.setattr(exports, "write_chart", stop)
    with pytest.raises(RuntimeError):
        release.publish_client_release(spark, sf0001, root)
    assert {r.document: r.folder for r in contents.read().collect()} == folders
