"""Exporting fixtures to the store's CSV form and reading them back is lossless."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import normalise
from conftest import data_dir

from matchday.operators.typed import type_fixtures
from matchday.plans import jobs
from matchday.plans.store import Store
from matchday.schema import RAW_FIXTURES
from matchday.sources.tables import read_csv_table
from matchday.sources.versions import TableVersions


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_round_trip(spark, folder):
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "fixtures")
    written = jobs.export_fixtures(spark, data_dir(folder), path)
    assert written.columns == [f.name for f in RAW_FIXTURES.fields]
    back = type_fixtures(read_csv_table(spark, path, RAW_FIXTURES))
    assert normalise(back.collect()) == normalise(Store(spark, data_dir(folder)).fixtures.collect())
    kept_spaces = written.filter("home_team LIKE '% ' OR away_team LIKE '% '").count()
    stored_spaces = Store(spark, data_dir(folder)).fixtures.filter(
        "home_team LIKE '% ' OR away_team LIKE '% '"
    ).count()
    assert kept_spaces == stored_spaces


def test_a_new_export_takes_the_place_of_the_last_one(spark, tmp_path):
    exports = str(tmp_path / "exports")
    for i, folder in enumerate(["odd", "sf0.001"], 1):
        written = jobs.export_fixtures(spark, data_dir(folder), exports=exports)
        current = TableVersions(spark, exports).current()
        assert current.number == i
        back = type_fixtures(read_csv_table(spark, current.paths["fixtures"], RAW_FIXTURES))
        assert normalise(back.collect()) == normalise(type_fixtures(written).collect())
