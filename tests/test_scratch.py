from types import SimpleNamespace

import pytest

from ordermart.sources.files import Location
from ordermart.sources.scratch import shared_dir, staged


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_staged_writes_to_shared_dir_and_cleans_up_on_exit(spark):
    with staged(spark.range(3).coalesce(1)) as df:
        (path,) = df.inputFiles()
        assert shared_dir(spark).removeprefix("file:") in path and df.count() == 3
    assert not Location(spark, path).exists()


def test_new_folder_raises_if_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, tmp_path).new_folder()
