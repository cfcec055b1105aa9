"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests import builders
from touchline.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        # Results must not depend on the session time zone, so run the tests in one that is far from UTC.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    return build_session("local[*]", spark_conf)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return builders.write_folder(
        tmp_path_factory.mktemp("odd"), builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return builders.write_folder(tmp_path_factory.mktemp("empty"), {})
