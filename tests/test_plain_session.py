"""Checkpoints and scratch folders in a session that names no folder for them."""

import os
import subprocess
import sys

JOB = """
from tidemart.session import build_session, checkpoint_root, checkpointed, scratch_dir
spark = build_session("local[1]", 1)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert checkpointed(spark.range(3)).count() == 3
assert checkpoint_root(spark) == checkpoint_root(spark)
spark.range(2).write.parquet(scratch_dir(spark, "made") + "/rows")
"""


def test_a_local_session_gets_its_own_folder(tmp_path):
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", JOB], env=env, check=True, timeout=300)
