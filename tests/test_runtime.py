from pathlib import Path
from unittest.mock import Mock

import pytest

from tripmart import runtime
from tripmart.storage import Storage


def make_session_without_checkpoint_dir(master):
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_session_without_checkpoint_dir(master))


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = make_session_without_checkpoint_dir("yarn")
    spark.conf.get.return_value = "hdfs:///shared"
    assert runtime.shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_shared_folder_falls_back_to_temp_dir_in_local_mode():
    spark = make_session_without_checkpoint_dir("local[2]")
    runtime.shared_folder(spark)
    (checkpoint_dir,) = spark.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).is_dir()


def test_scratch_folders_are_unique_empty_and_under_shared_folder(spark):
    first_dir, second_dir = (runtime.scratch_folder(spark, "test") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        runtime.shared_folder(spark)
    )
    assert Storage(spark).names_in(first_dir) == []


def test_run_in_parallel_preserves_order_and_inherits_local_properties(spark):
    def run_job(num_rows):
        return spark.range(num_rows).count(), spark.sparkContext.getLocalProperty(
            "team"
        )

    spark.sparkContext.setLocalProperty("team", "fares")
    try:
        assert runtime.run_in_parallel(spark, run_job, range(9)) == [
            (n, "fares") for n in range(9)
        ]
    finally:
        spark.sparkContext.setLocalProperty("team", None)


def test_run_in_parallel_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(spark, lambda n: 1 / n, [1, 0, 2])


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        Storage(spark).move(str(tmp_path / "a"), str(tmp_path / "b"))
    assert (tmp_path / "b").read_text() == "b"
