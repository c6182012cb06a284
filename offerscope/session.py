"""Session construction and shared work folders.

Jobs that write (layers, exports, stream sinks and checkpoints) put their
files under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be shared storage on a cluster. Only a local-mode session gets a
private scratch folder when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Scratch folders of local sessions started without the setting, by application.
_LOCAL_SCRATCH: dict[str, str] = {}


def build_session(app_name: str = "offerscope", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Timestamps in the tables carry no zone, so the session zone is pinned to
    UTC. AQE stays on so that join strategies, shuffle partition counts and
    skewed partitions are re-planned from runtime sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs
    in local mode, a private scratch folder is created once per application
    and used as the checkpoint folder. On a cluster the setting is required.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if value:
        value = value.rstrip("/")
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            # Set after start-up, the setting has not reached the context yet.
            sc.setCheckpointDir(value + "/rdd")
        return value
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} must name a shared folder for checkpoints and written tables")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_SCRATCH:
        scratch = tempfile.mkdtemp(prefix="offerscope-")
        spark.sparkContext.setCheckpointDir(scratch + "/rdd")
        _LOCAL_SCRATCH[app] = scratch
    return _LOCAL_SCRATCH[app]


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
