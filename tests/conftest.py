from __future__ import annotations

import pytest

from tallyhouse.operators import pairs, skew
from tallyhouse.runtime.session import build_session
from tallyhouse.sources.tables import Warehouse
from tests import awkward_rows, random_rows
from tests.support import sample_dir, write_raw_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The optimising JIT compiler costs more time than it saves on small inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Use a time zone far from UTC, with daylight saving, to catch time zone dependencies.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows.TABLES)


@pytest.fixture(scope="session")
def scrambled(spark, tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("scrambled"), **random_rows.generate_tables(seed=3)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def tiny_tasks():
    """Lower the hot-key thresholds so that small inputs exercise the skew-handling paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_SALT", 9)
        patch.setattr(skew, "MAX_BROADCAST_KEYS", 30)
        patch.setattr(pairs, "BLOCK_SIZE", 2)
        yield
