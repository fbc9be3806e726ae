"""Shared fixtures: the Spark session, sample tables and edge-case tables."""

import os
from contextlib import ExitStack

import pytest

from starcast.session import build_session, override_settings
from starcast.sources.tables import SCHEMAS, create_local_dataframe
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_path(dataset_name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema or table name."""

    def create_df(rows, schema="train_ratings"):
        return create_local_dataframe(spark, list(rows), SCHEMAS.get(schema, schema))

    return create_df


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(override_settings(spark, settings))
