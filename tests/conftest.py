import os

import pytest
from pyspark.sql import SparkSession

from jobglean.cli import SESSION_SETTINGS
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a non-UTC time zone, since results must not depend on the session time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS | settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_tables(tables_dir, odd_tables.make_tables(seed=7))
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    odd_tables.write_tables(tables_dir, {})
    return str(tables_dir)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the realistic sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def written(spark, monkeypatch):
    """Record the DataFrames written during a test so the query plans of a job's earlier stages can be inspected."""
    written_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def record_write(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(record_write))
    return written_dfs
