"""Work folders."""

from types import SimpleNamespace

from listing_risk.session import checkpoint_root, new_work_dir


def test_work_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second and first.startswith(root) and second.startswith(root)


def test_a_plain_checkpoint_folder_is_named_with_its_file_system():
    context = SimpleNamespace(
        getConf=lambda: {"spark.checkpoint.dir": "/shared/work/"},
        getCheckpointDir=lambda: "hdfs://store:8020/shared/work/2b1c",
    )
    assert checkpoint_root(SimpleNamespace(sparkContext=context)) == "hdfs://store:8020/shared/work"
