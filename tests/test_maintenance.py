"""Scans, validation, deduplication, truncation and round trips against SQL of their results."""

from __future__ import annotations

import pytest

from cinelake import jobs
from cinelake.operators import maintenance
from cinelake.sources import files
from catalog_checks import assert_same, data_dir, duck

CASES = [
    (jobs.scan_yaml_dir, files.SCAN_YAML_DIR_SQL),
    (jobs.scan_yaml_depth, files.SCAN_YAML_DEPTH_SQL),
    (jobs.validate_catalog, maintenance.VALIDATE_CATALOG_SQL),
    (jobs.dedupe_commentaries, maintenance.DEDUPE_COMMENTARIES_SQL),
    (jobs.truncate_catalog, maintenance.TRUNCATE_CATALOG_SQL),
    (jobs.catalog_roundtrip, maintenance.CATALOG_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_expected_sql(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck(scale), sql)


def test_stored_dangling_references_are_found(spark, catalog):
    found = maintenance.validate_catalog(catalog)
    assert found.filter("rule = 'foreign_key'").count() > 0
