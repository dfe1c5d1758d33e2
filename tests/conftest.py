import os

import pytest

from classmill.frames import create_local_dataframe
from classmill.models.training import TrainingSet
from classmill.project import FLORA
from classmill.session import build_session
from classmill.tracking.workspace import Workspace
from tests import made_up
from tests.large_data import force_large_data_paths
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so the tests use one with daylight saving.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "4g",
        # On tiny inputs, the JVM's optimising compiler costs far more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "FATAL",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory):
    """Return a directory containing the sf0.001 tables with edge-case rows added."""
    return write_edge_case_tables(data_dir, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def plants(spark, tmp_path_factory):
    """Return a DataFrame of 150 valid specimens (50 per class) and a few invalid ones."""
    path = str(tmp_path_factory.mktemp("plants") / "plants.parquet")
    rows = made_up.specimens([50, 50, 50]) + made_up.INVALID_SPECIMENS
    create_local_dataframe(spark, rows, made_up.SPECIMEN_SCHEMA).coalesce(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def training_set(plants):
    return TrainingSet(plants, FLORA)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"), FLORA)


@pytest.fixture
def large(monkeypatch):
    force_large_data_paths(monkeypatch)


@pytest.fixture(params=["small", "large"])
def any_size(request, monkeypatch):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "large":
        force_large_data_paths(monkeypatch)
