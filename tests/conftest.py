import os
from itertools import count
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import clear_scratch
from tests.messy import generate_messy_tables
from tests.support import write_extract

pytest.register_assert_rewrite("tests.brute_force")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tallyhouse tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # On tables this small, most time goes into describing and compiling plans.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            # Use a zone far from UTC and with daylight saving to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_scratch()


@pytest.fixture
def settings(spark):
    """Override Spark settings for the duration of one test."""
    original_values = {}

    def apply_overrides(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def spread_out(settings):
    """Disable partition coalescing so that small tables span several partitions like large ones."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def extract(tmp_path_factory):
    """Write an extract from rows keyed by table name; all other tables are empty."""
    return lambda **tables: write_extract(tmp_path_factory.mktemp("extract"), **tables)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def crash(monkeypatch):
    """Make the n-th subsequent commit fail once, just before or just after it takes effect."""
    original_publish = Folder.publish_text

    def inject_failure(nth, published=False):
        call_counter = count(1)

        def failing_publish(folder, name, text):
            should_fail = next(call_counter) == nth
            if published or not should_fail:
                original_publish(folder, name, text)
            if should_fail:
                raise OSError("simulated crash")

        monkeypatch.setattr(Folder, "publish_text", failing_publish)

    return inject_failure
