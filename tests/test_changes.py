"""Change operators against sequential application, one request at a time."""

from __future__ import annotations

import pytest

import brute
from cinelake.schema import Catalog
from catalog_checks import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark):
    folder = data_dir(request.param)
    return folder, Catalog.read(spark, folder), spark.read.parquet(f"{folder}/change_requests.parquet")


def test_only_changed_tables_are_written(spark, catalog, tmp_path):
    songs = catalog.songs.filter("song_id > 3")
    after = catalog.with_tables(songs=songs).write_changed(catalog, str(tmp_path / "catalog"))
    assert [p.name for p in (tmp_path / "catalog").iterdir()] == ["songs.parquet"]
    assert after.movies is catalog.movies and after.songs.count() == songs.count()
