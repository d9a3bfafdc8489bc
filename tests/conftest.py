import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crivo.runtime import tuning
from tests.odd_warehouse import build_edge_case_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # Use a non-UTC time zone to expose accidental conversions of timezone-naive timestamps.
        .config("spark.sql.session.timeZone", "America/Fortaleza")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(data_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest warehouse with edge-case rows added to every table."""
    folder = tmp_path_factory.mktemp("odd_warehouse")
    build_edge_case_warehouse(data_dir / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def through_hadoop(spark, tmp_path_factory):
    """Return a function that maps a temporary path to a ViewFs URI, which Hadoop can access but Arrow cannot."""
    base_dir = tmp_path_factory.getbasetemp()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.site.link./data", base_dir.as_uri()
    )
    return lambda path: f"viewfs://site/data/{Path(path).relative_to(base_dir)}"


@pytest.fixture
def cramped(spark):
    """Lower the thresholds so small test data exercises the code paths for huge tables, hot keys and large files."""
    settings = {
        tuning.BROADCAST_BYTES.key: 0,
        tuning.ROWS_PER_SLICE.key: 3,
        tuning.WHOLE_FILE_BYTES.key: 0,
        tuning.LINES_PER_BLOCK.key: 2,
        tuning.TABLES_PER_PLAN.key: 2,
        tuning.FILES_PER_PLAN.key: 200,
        tuning.TARGETS_PER_SEARCH.key: 64,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["roomy", "cramped"])
def either_route(request):
    """Run a test with the default thresholds and again with the low thresholds from ``cramped``."""
    if request.param == "cramped":
        request.getfixturevalue("cramped")
