"""Working folders come from the session's checkpoint setting, fresh per call."""

from tillroll.session import checkpoint_root, work_dir


def test_work_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = work_dir(spark, "scores"), work_dir(spark, "scores")
    assert a != b
    assert a.startswith(root + "/tillroll-scores-") and b.startswith(root + "/tillroll-scores-")
