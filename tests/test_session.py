import time
from pathlib import Path

import pytest

from millrace.session import (
    PREFERRED_SETTINGS,
    checkpoint_dataframe,
    run_concurrently,
    configure,
    materialized,
    overridden,
    scratch,
)
from millrace.sources.inputs import read_input
from millrace.sources.storage import Storage


def test_checkpoints_and_materialized_data_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpoint_dataframe(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > checkpoints_before
    assert all(
        checkpoint_dir in path for path in materialized(spark.range(3)).inputFiles()
    )


def test_scratch_deletes_only_its_own_files_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialized(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(KeyError), scratch(spark) as materialize_temp:
        assert (
            materialize_temp(materialized_df).count() == 3
            and set(checkpoint_dir.iterdir()) > paths_before
        )
        raise KeyError
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_read_input_does_not_modify_session_config(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    read_input(session, odd_dir, "instruments")
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_configure_overrides_required_but_not_preferred_settings(spark):
    session = spark.newSession()
    preferred_key = next(iter(PREFERRED_SETTINGS))
    session.conf.set(preferred_key, "0")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    configure(session)
    assert (
        session.conf.get(preferred_key),
        session.conf.get("spark.sql.session.timeZone"),
    ) == ("0", "UTC")


def test_overridden_settings_are_restored_after_exception(spark):
    with pytest.raises(KeyError), overridden(
        spark, {"spark.sql.shuffle.partitions": "1", "some.setting": "x"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("some.setting", None),
    ) == ("8", None)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished


def test_storage_deletes_only_paths_it_created(spark, tmp_path):
    (tmp_path / "foreign").write_text("not ours")
    storage = Storage(spark, str(tmp_path))
    assert storage.publish_text("own", "first") and not storage.publish_text(
        "own", "second"
    )
    assert storage.read_text("own") == "first"
    assert [
        storage.delete_own(path) for path in ("", "foreign", "own/../foreign", "own")
    ] == [False] * 3 + [True]
    assert storage.names("") == ["foreign"]
