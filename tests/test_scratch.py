from unittest.mock import Mock

import pytest

from feedtide.scratch import materialize, get_scratch_root


def make_session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_under_scratch_root(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_scratch_root(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_root_uses_configured_directory():
    session = make_session_without_checkpoint_dir("yarn")
    session.conf.get.return_value = "hdfs:///shared/"
    assert get_scratch_root(session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://one.example:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session_without_checkpoint_dir(master))
