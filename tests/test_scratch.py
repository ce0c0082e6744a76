"""Tests that intermediate results use the checkpoint directory, which must be shared on a cluster."""

from types import SimpleNamespace

import pytest

from dailylake.scratch import materialize, get_checkpoint_dir


def make_fake_session(master: str, **settings: str) -> SimpleNamespace:
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=sc, conf=settings)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(10))
    checkpoint_dir = (
        get_checkpoint_dir(spark).removeprefix("file://").removeprefix("file:")
    )
    assert materialized_df.count() == 10
    assert all(
        f"{checkpoint_dir}/dailylake-" in path for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_read_from_session_config():
    cluster_session = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(cluster_session) == "hdfs:///shared"


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert get_checkpoint_dir(make_fake_session("local[2]")).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn"))
