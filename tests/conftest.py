"""Shared fixtures: a local Spark session and small hand-built tables."""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from blotter.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="blotter-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("blotter-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(test_data_root) -> str:
    return os.path.join(test_data_root, "sf0.01")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="blotter-scratch-")


_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}


def _arrow_schema(schema) -> pa.Schema:
    return pa.schema([pa.field(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in schema.fields])


@pytest.fixture
def make_tables(scratch):
    """Write small tables (name -> list of row dicts; missing columns NULL) and return their folder.

    Tables not given are written empty, so every query can run on the folder.
    The files are written with pyarrow in the tables' declared schemas.
    """

    def make(**tables) -> str:
        folder = os.path.join(scratch, uuid.uuid4().hex)
        os.makedirs(folder)
        for name, schema in SCHEMAS.items():
            arrow = _arrow_schema(schema)
            rows = [{f.name: row.get(f.name) for f in schema.fields} for row in tables.get(name, [])]
            pq.write_table(pa.Table.from_pylist(rows, schema=arrow), os.path.join(folder, f"{name}.parquet"))
        return folder

    return make
