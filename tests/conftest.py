import os

import pytest

from rxreach.schemas import TABLE_SCHEMAS
from rxreach.session import build_session, changed_settings
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def setting(spark):
    """Return a function that overrides one Spark setting within a ``with`` block."""
    return lambda key, value: changed_settings(spark, {key: value})


@pytest.fixture(params=["small lookups", "large lookups"])
def lookup_size(request, setting):
    """Run a test twice, with automatic broadcast joins enabled and disabled."""
    with setting(
        "spark.sql.autoBroadcastJoinThreshold",
        "10m" if request.param == "small lookups" else "-1",
    ):
        yield


@pytest.fixture(scope="session")
def datasets(data_root, tmp_path_factory):
    """Map dataset names to directories, covering the supplied data and small generated datasets."""
    generated_datasets = {
        "awkward": awkward_data.generate_tables(),
        "empty": dict.fromkeys(TABLE_SCHEMAS, []),
    }
    dataset_dirs = {
        name: awkward_data.write_tables(tmp_path_factory.mktemp(name), tables)
        for name, tables in generated_datasets.items()
    }
    return {"delivered": f"{data_root}/sf0.01", **dataset_dirs}
