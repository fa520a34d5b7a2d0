import os
from itertools import count

import pytest

from millrace.operators import reach
from millrace.session import build_session, overridden
from millrace.sources.versioned import VersionedTable
from tests import odd_tables
from tests.support import LOCAL_CHECKPOINT_CONF, FORCE_SHUFFLE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = build_session(
        "millrace tests", "local[*,2]", conf | LOCAL_CHECKPOINT_CONF
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def inputs(spark, tmp_path):
    """Factory that writes input tables from lists of dicts and returns their directory. Missing columns are null."""
    counter = count()
    return lambda **tables: odd_tables.write(
        tmp_path / f"inputs-{next(counter)}", tables
    )


@pytest.fixture
def new_table(spark, tmp_path):
    """Factory that takes partition columns and table options and returns a table in a new directory."""
    counter = count()
    return lambda *columns, **options: VersionedTable(
        spark, f"{tmp_path}/table-{next(counter)}", columns, **options
    )


@pytest.fixture
def spread_out(spark):
    with overridden(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture(
    params=["whole partitions", "segments, broadcast keys", "segments, shuffled keys"]
)
def strategy(request, monkeypatch):
    """Override size thresholds so that small tables exercise each merge matching strategy."""
    if request.param != "whole partitions":
        monkeypatch.setattr(reach, "UNSEARCHED_BYTES", 0)
    if request.param == "segments, shuffled keys":
        monkeypatch.setattr(reach, "BROADCAST_LIMIT_BYTES", 0)
