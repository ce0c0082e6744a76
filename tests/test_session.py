"""Tests that context managers restore session state, even after an exception."""

import pytest

from dailylake.scratch import cached
from dailylake.session import job_label, scoped_settings


def test_settings_job_label_and_cache_are_reset_after_exception(spark):
    original_conf = dict(spark.conf.getAll)
    sc = spark.sparkContext
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionNum": "2",
    }
    with (
        pytest.raises(KeyError),
        scoped_settings(spark, overrides),
        job_label(spark, "trial"),
        cached(spark.range(5)) as df,
    ):
        assert overrides.items() <= dict(spark.conf.getAll).items()
        assert sc.getLocalProperty("spark.job.description") == "trial"
        assert df.storageLevel.useDisk
        raise KeyError
    assert dict(spark.conf.getAll) == original_conf
    assert sc.getLocalProperty("spark.job.description") is None
    assert "trial" not in sc.getJobTags()
    assert not df.storageLevel.useDisk
