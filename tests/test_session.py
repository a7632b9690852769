from pathlib import Path
from unittest.mock import Mock

import pytest

from gridmarket.session import resolve_output_dir, get_shared_dir


def session(master, configured_dir=None, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = configured_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = checkpoint_dir
    return spark


def test_uses_configured_dir_without_resetting_checkpoint_dir():
    spark = session("yarn", "hdfs://cluster/scratch/", "hdfs://cluster/scratch/1234")
    assert resolve_output_dir(spark, None, "job").startswith(
        "hdfs://cluster/scratch/gridmarket/job-"
    )
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_sets_checkpoint_dir_when_configured_after_startup():
    spark = session("yarn", "hdfs://cluster/scratch")
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://cluster/scratch"
    )


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(get_shared_dir(session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session("k8s://cluster"))
