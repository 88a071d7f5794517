"""The work folder follows the session's checkpoint setting."""

from tarmac.session import fresh_dir, stable_dir, work_dir


def test_work_dir_follows_the_checkpoint_setting(spark):
    base = work_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured and configured.rstrip("/").endswith(base.split(":", 1)[-1].rstrip("/"))
    assert stable_dir(spark, "reports/x") == f"{base}/reports/x"
    a, b = fresh_dir(spark, "streams/y"), fresh_dir(spark, "streams/y")
    assert a != b and a.startswith(f"{base}/streams/y-")
