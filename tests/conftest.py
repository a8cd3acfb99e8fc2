from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from starmill.config import DEFAULTS, Config, Spark
from starmill.session import build_session
from tests import odd_tables
from tests.support import limits, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.master": "local[*]",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session(
        Spark(
            shuffle_partitions=8, driver_memory="4g", log_level="ERROR", options=options
        )
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def config(out) -> Config:
    """Return the default config with ``out`` as the output directory."""
    return DEFAULTS.override(paths={"output_dir": str(out)})


@pytest.fixture
def set_limits(spark):
    """Yield a function that overrides size limits until the test ends."""
    with ExitStack() as stack:
        yield lambda **overrides: stack.enter_context(limits(spark, **overrides))
