"""Tests for the Spark session configuration and scratch directory helpers."""

from types import SimpleNamespace

import pytest

from stationbook.session import (
    BROADCAST_THRESHOLD_CONF,
    CHECKPOINT_DIR_CONF,
    get_broadcast_threshold,
    temporary_conf_defaults,
    new_scratch_path,
    get_scratch_dir,
)


def make_stub_cluster_session(conf):
    """Return a stub cluster session with only what is needed to resolve a scratch directory."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_under_checkpoint_dir():
    session = make_stub_cluster_session({CHECKPOINT_DIR_CONF: "hdfs:///scratch/"})
    first = new_scratch_path(session, "store")
    second = new_scratch_path(session, "store")
    assert first != second and first.startswith("hdfs:///scratch/stationbook/store-")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_scratch_dir(make_stub_cluster_session({}))


@pytest.mark.parametrize(
    ("setting", "size"), [("-1", -1), ("77b", 77), ("3MB", 3 << 20)]
)
def test_broadcast_threshold_is_read_from_session_conf(spark, setting, size):
    with temporary_conf_defaults(spark, {BROADCAST_THRESHOLD_CONF: setting}):
        assert get_broadcast_threshold(spark) == size
    assert get_broadcast_threshold(spark) == 10 << 20


def test_conf_defaults_do_not_override_explicit_settings(spark):
    with temporary_conf_defaults(spark, {"spark.sql.shuffle.partitions": "99"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
