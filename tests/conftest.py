"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from arrearflow.plans.catalog import all_plans
from arrearflow.plans.workspace import Workspace, discarding_workspaces
from arrearflow.session import STARTUP_SETTINGS, settings
from arrearflow.sources.tables import SCHEMAS
from tests.awkward_tables import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, write_tables

# The tests run thousands of tiny jobs, so compilation and class loading dominate the runtime.
SHORT_JOB_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_SETTINGS)
        .config(map=SHORT_JOB_CONF)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def workspace(spark) -> Iterator[Workspace]:
    with discarding_workspaces():
        yield Workspace.create(spark)


@pytest.fixture
def worked(spark, tmp_path) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that runs a plan on the given table rows; omitted tables are empty."""

    def run_plan(plan_name: str, **tables: list) -> DataFrame:
        return all_plans()[plan_name](
            spark, write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)
        )

    with discarding_workspaces():
        yield run_plan


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize over the data directories, using `LARGE_DATA_CONF` for the edge-case data."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
