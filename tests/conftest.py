"""Shared fixtures: a local Spark session and the test tables.

The tables come from the folder named by TEST_DATA_DIR, which holds the
sf0.001, sf0.01 and sf0.1 folders of Parquet tables.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from catalog_checks import data_dir
from cinelake.schema import Catalog

@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cinelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinelake-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def catalog(spark):
    return Catalog.read(spark, data_dir("sf0.01"))
