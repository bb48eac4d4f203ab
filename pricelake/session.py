"""Session helpers: recommended settings and the shared work folder.

Jobs that write (sinks, snapshots, checkpoints) need a folder every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; the
helpers here read that setting and only invent a folder when the session is
local and the setting is unset (tests, notebooks on one machine).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE turns small join sides into
# broadcasts after measuring them, splits skewed partitions and coalesces
# small ones; the session time zone is pinned so timestamps print the same
# everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "pricelake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session without the setting, a fresh folder is created and
    registered as the checkpoint directory.  On a cluster the setting is
    required, because a machine-local folder would not be seen by executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir() returns a per-application subfolder; its parent
        # is the configured shared folder.
        return configured or current.rsplit("/", 1)[0]
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder")
    folder = tempfile.mkdtemp(prefix="pricelake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one job run."""
    base = shared_dir(spark).rstrip("/")
    path = f"{base}/pricelake-{name}-{uuid.uuid4().hex[:12]}"
    # Asked of the folder's own file system, which need not be this machine's.
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (see :func:`shared_dir`)."""
    shared_dir(spark)
