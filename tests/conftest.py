import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gatesift.session import local_session
from tests.awkward_inputs import generate_edge_case_tables
from tests.builders import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # A half-hour UTC offset and a DST transition in March expose any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
