import os

import pytest

from oddhours.plans.common import load_events, load_scores
from oddhours.session import create_session_builder
from oddhours.sources import files
from oddhours.sources.scratch import materialize
from tests.awkward_inputs import generate_edge_case_tables
from tests.support import Stopped, write_inputs


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = (
        create_session_builder("oddhours-tests")
        .master("local[4]")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_events(spark, sample_dir):
    return load_events(spark, sample_dir)


@pytest.fixture(scope="session")
def sample_scores(spark, sample_dir):
    return materialize(load_scores(spark, sample_dir))


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def stop_before(monkeypatch):
    """Inject a failure: `stop_before(name)` fails that table's next commit after its data files are written."""
    original_write_text = files.write_text
    pending_failures = []

    def write_or_fail(spark, path, text):
        if pending_failures and (
            f"/{pending_failures[0]}/_manifests/" in path
            or f"/_editions/{pending_failures[0]}-" in path
        ):
            raise Stopped(pending_failures.pop(0))
        original_write_text(spark, path, text)

    monkeypatch.setattr(files, "write_text", write_or_fail)
    yield lambda *table_names: pending_failures.extend(table_names)
    assert not pending_failures, f"never stopped before {pending_failures}"
