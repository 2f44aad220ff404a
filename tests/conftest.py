from __future__ import annotations

from contextlib import contextmanager

import pytest

from starsift.session import get_session
from starsift.sources.filesystem import Location
from tests.tables import generate_edge_case_tables, get_env_folder, write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # By default, Spark retains the last 1,000 query plans on the heap.
            "spark.sql.ui.retainedExecutions": "20",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the sample data folder, with several thousand realistic reviews in every table."""
    return f"{get_env_folder('TEST_DATA_DIR')}/sf0.01"


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopping_mid_swap(monkeypatch):
    """Return a context manager that fails a job between backing up and replacing its output."""
    original_move_to = Location.move_to

    def move_unless_new(source: Location, target: Location) -> None:
        if source.qualified().endswith(".new"):
            raise InterruptedError
        original_move_to(source, target)

    @contextmanager
    def interrupt_swap():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Location, "move_to", move_unless_new)
            yield

    return interrupt_swap
