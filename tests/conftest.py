import os
from pathlib import Path

import pytest

from riskloom.session import build_session
from riskloom.training import dataset
from tests.awkward_tables import write_edge_case_tables
from tests.learning_rows import make_training_set


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Directory of input tables with 500 applications."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Directory of input tables with 5000 applications, enough to train a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Directory of the small tables with hand-written edge cases added."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_dir), folder)
    return str(folder)


@pytest.fixture(scope="module")
def data(spark):
    """Synthetic training set partitioned like a large table, with several partitions of several blocks each."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataset, "partitions_for", lambda num_rows: 3)
        training_set = make_training_set(session)
    assert training_set.blocks.count() > 3
    with training_set:
        yield training_set
