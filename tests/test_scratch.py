import tempfile
from pathlib import Path
from unittest import mock

import pytest

from offerlake.frames import map_concurrently
from offerlake.sources.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    get_checkpoint_dir,
)


def session(master, checkpoint_dir=None):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_configured_checkpoint_dir_is_used_for_any_master():
    for master in ("yarn", "local[2]"):
        assert (
            get_checkpoint_dir(session(master, "hdfs:///checkpoints/"))
            == "hdfs:///checkpoints"
        )


def test_only_local_mode_falls_back_to_temp_dir():
    assert get_checkpoint_dir(session("local[*]")) == tempfile.gettempdir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(session(master))


def test_materialize_uses_unique_path_under_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert sorted(row.id for row in df.collect()) == [0, 1, 2]
    assert all(
        f"{get_checkpoint_dir(spark)}/offerlake-" in path for path in df.inputFiles()
    )
    assert scratch_path(spark, "step") != scratch_path(spark, "step")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_file(num_rows):
        return Path(
            materialize(spark.range(num_rows)).inputFiles()[0].removeprefix("file:")
        )

    unscoped_path = write_scratch_file(1)
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(1),
            *map_concurrently(spark, write_scratch_file, [2]),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
