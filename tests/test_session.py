"""Jobs keep checkpoints and written tables under the session's shared folder."""

import os

from eventlens.session import checkpoint_root, job_folder


def test_checkpoint_root_follows_the_session_setting(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    root = checkpoint_root(spark)
    assert os.path.abspath(root).startswith(os.path.abspath(configured.replace("file:", "")))


def test_job_folders_are_new_for_every_run(spark):
    a, b = job_folder(spark, "job"), job_folder(spark, "job")
    assert a != b
    assert os.path.dirname(a) == os.path.dirname(b) == checkpoint_root(spark)
    assert not os.path.exists(a)
