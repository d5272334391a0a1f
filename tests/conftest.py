"""Shared pytest fixtures: a single Spark session, data directories and tables."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ordermill.session import build_session
from ordermill.sources.table import StoredTable
from ordermill.warehouse import get_or_create_orders_table
from tests.awkward import write_edge_case_data
from tests.support import get_sample_dir, write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> StoredTable:
    """An empty orders table."""
    return get_or_create_orders_table(spark, str(tmp_path / "orders"))


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    """An empty landing directory."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir
