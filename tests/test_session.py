"""Working folders come from the session's shared checkpoint setting."""

from shoplake.session import checkpoint_root, fresh_work_dir


def test_work_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert root.rstrip("/").endswith(configured.rstrip("/")) or configured in root
    a, b = fresh_work_dir(spark, "job"), fresh_work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
