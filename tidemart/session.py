"""Session construction and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI casts are replaced by try_* functions,
# wall-clock texts are rendered in UTC unless a zone is passed explicitly,
# and adaptive execution re-plans joins and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Generated methods above the JIT limit run interpreted; such stages fall back to per-operator code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemart",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory) as
    the cluster names it. Only a local session without one gets a fresh
    scratch folder, so tests run unattended; a cluster session without the
    setting is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    context = spark.sparkContext
    present = context._jsc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or (present.get() if present.isPresent() else None)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tidemart-ckpt-")
    if not present.isPresent():
        context.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from its files."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        import uuid
        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    local = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(local, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=local)
