"""Tests for the shared checkpoint directory, materialized intermediates and concurrent jobs."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from panelrates.runtime import (
    CHECKPOINT_SETTING,
    run_concurrently,
    frugally,
    materialize,
    shared_folder,
    short_lived_scratch,
    write_scratch,
)
from panelrates.sources.files import list_names


def _mock_cluster_session(settings):
    sc = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(conf=settings, sparkContext=sc)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session = _mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(_mock_cluster_session({}))


def test_materialize_truncates_lineage_with_reliable_checkpoint(spark):
    lineage = materialize(spark.range(100).distinct()).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert "Shuffled" not in lineage


def test_concurrent_jobs_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    job_groups = run_concurrently(
        spark, [lambda: sc.getLocalProperty("spark.jobGroup.id")] * 3
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"] * 3


def test_config_overrides_persist_until_last_overlapping_context_exits(spark):
    original_conf = spark.conf.getAll
    first_context = frugally(spark)
    first_context.__enter__()
    with frugally(spark):
        overridden_conf = spark.conf.getAll
        first_context.__exit__(None, None, None)
        assert spark.conf.getAll == overridden_conf != original_conf
    assert spark.conf.getAll == original_conf


def test_scratch_context_deletes_only_its_own_tables(spark):
    existing_df = write_scratch(spark.range(2), "earlier")
    original_conf = spark.conf.getAll
    with short_lived_scratch(spark):
        materialized_df = materialize(write_scratch(spark.range(3), "short-lived"))
    assert not any(
        name.startswith("short-lived")
        for name in list_names(spark, shared_folder(spark))
    )
    assert (existing_df.count(), materialized_df.count(), spark.conf.getAll) == (
        2,
        3,
        original_conf,
    )
