"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_path(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    from oncaudit.session import get_session
    conf = {}
    from pyspark.sql import SparkSession
    active = SparkSession.getActiveSession()
    if active is None:
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="oncaudit-test-ckpt-")
    s = get_session("local[4]", app="oncaudit-tests", shuffle_partitions=4, **conf)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def duck_factory():
    import duckdb
    from oncaudit.sources import TABLES

    cache = {}

    def make(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cache[folder] = con
        return cache[folder]
    return make
