"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from dishledger.session import build_session
from dishledger.sources.staging import Staging
from dishledger.sources.warehouse import Snapshot, Warehouse
from tests.builders import write_inputs
from tests.messy import generate_messy_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Jobs on small inputs finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a time zone with daylight saving time; results must not depend on the session zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample inputs")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("messy"), generate_messy_rows(seed=1))


@pytest.fixture
def opened(monkeypatch):
    """Return a list that records every warehouse folder read during the test."""
    recorded_folders = []
    original_read = Snapshot._read_folders

    def spy(snapshot, table, folders):
        recorded_folders.extend(folders)
        return original_read(snapshot, table, folders)

    monkeypatch.setattr(Snapshot, "_read_folders", spy)
    return recorded_folders


@pytest.fixture
def calls_of(monkeypatch):
    """Provide a helper that spies on a function and returns a list of each call's positional args."""

    def spy_on(target, name):
        calls, original_func = [], getattr(target, name)

        def spy(*args, **kwargs):
            calls.append(args)
            return original_func(*args, **kwargs)

        monkeypatch.setattr(target, name, spy)
        return calls

    return spy_on


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def stage(spark, tmp_path_factory):
    """Return a factory that builds a staging area from `tests.builders` rows."""
    return lambda *rows: Staging.in_folder(
        spark, write_inputs(tmp_path_factory.mktemp("in"), rows)
    )
