from unittest import mock

import pytest

from billsentry.session import (
    SHUFFLE_PARTITIONS_KEY,
    lend_settings,
    get_shared_dir,
    get_shuffle_partitions,
    new_work_dir,
)


def build_session(master: str, checkpoint_dir: str | None):
    spark = mock.Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(build_session(master, None))


def test_uses_configured_checkpoint_dir():
    spark = build_session("yarn", "hdfs:///shared")
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = new_work_dir(spark, "feed")
    second_dir = new_work_dir(spark, "feed")
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


def test_local_shuffle_partitions_fall_back_to_default_parallelism(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "200")
    assert get_shuffle_partitions(session) == 200
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    assert get_shuffle_partitions(session) == spark.sparkContext.defaultParallelism


def test_temporary_settings_last_until_final_context_exits_and_keep_existing_conf(
    spark,
):
    settings = {"spark.sql.files.minPartitionNum": "3", SHUFFLE_PARTITIONS_KEY: "99"}
    original_conf = spark.conf.getAll
    first_context = lend_settings(spark, settings)
    second_context = lend_settings(spark, settings)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.getAll == settings | original_conf
    assert spark.conf.getAll == original_conf
