import os
from pathlib import Path

import pytest

from promptmill.scaling.skew import HOT_KEY_ROWS_SETTING, LOOKUP_ROWS_SETTING
from promptmill.session import get_spark_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    session = get_spark_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def split_hot_groups(setting):
    """Force skew handling on small tables: disable broadcasts, and salt and chunk hot keys."""
    setting(HOT_KEY_ROWS_SETTING, 4)
    setting(LOOKUP_ROWS_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["whole groups", "split groups"])
def either_way(request):
    """Run a test both with and without hot-key splitting."""
    if request.param == "split groups":
        request.getfixturevalue("split_hot_groups")


@pytest.fixture(scope="session")
def tables():
    """Return the directory of the sample dataset with 10,000 prompts."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return a directory of small edge-case tables with ties, gaps, duplicates and hot keys."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), prompts=600)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a directory of empty tables."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), prompts=0)
