import os

import pytest

from exospark.session import build_session

pytest.register_assert_rewrite("tests.comparison", "tests.brute_force")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Lima",
    }
    session = build_session("exospark-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folder() -> str:
    """Return the path to a small study dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, str(value))

    yield apply
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def scattered(configure):
    """Simulate execution at scale: multiple partitions, small Arrow batches and no automatic broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
