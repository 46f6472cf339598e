import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dockhouse import Database, Stage
from tests import odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A session with a time zone that observes DST and special characters in its checkpoint path."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(
            "spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared") / "a b+c")
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """The path to a copy of the smallest dataset with handwritten edge-case rows added."""
    return odd_rows.write_tables(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    return odd_rows.write_empty_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def database(spark) -> Database:
    return Database.scratch(spark)


@pytest.fixture
def stage(spark, tmp_path) -> Stage:
    """An external stage backed by ``tmp_path``."""
    return Stage(spark, str(tmp_path))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def override_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
