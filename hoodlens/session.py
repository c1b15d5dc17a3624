"""Session helpers: building a session for command-line use and tests, and
locating the shared folders that jobs write to.

Jobs never choose machine-local temporary folders.  Checkpoints go to the folder
the cluster names in ``spark.checkpoint.dir``; published tables go to the folder
named by ``spark.hoodlens.publish.dir``.  Only when those are unset (a laptop or a
test) do they fall back to folders inside the session's warehouse directory.
"""

from __future__ import annotations

import posixpath
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

PUBLISH_DIR_CONF = "spark.hoodlens.publish.dir"
JDBC_URL_CONF = "spark.hoodlens.publish.jdbc.url"


def build_session(master: str | None = None, app_name: str = "hoodlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for.

    ``master`` is set only when given, so a job launched by ``spark-submit`` runs
    on the cluster it was submitted to.  Adaptive execution re-plans joins from
    measured sizes (so a side is broadcast only when its actual size is under the
    threshold), coalesces small shuffle partitions and splits skewed ones.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Remove reliable checkpoints (written before each publish) once unreferenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def separate_session(spark: SparkSession) -> SparkSession:
    """A session on the same cluster with the same settings but views of its own."""
    other = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            other.conf.set(key, value)
    return other


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _own_checkpoints(spark: SparkSession) -> str:
    """Checkpoint folder inside the warehouse, for sessions that name none.

    Refuses a warehouse on the machine's own disk when executors run elsewhere: each would
    write to its own disk, and later reads would miss those files.
    """
    folder = posixpath.join(_warehouse(spark), "_checkpoints")
    if not spark.sparkContext.master.startswith("local") and urlsplit(folder).scheme in ("", "file"):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines share; {folder} is local")
    return folder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads the folder the cluster set (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  If none is set, registers a folder inside
    the warehouse so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = _own_checkpoints(spark)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def state_root(spark: SparkSession) -> str:
    """Folder for streaming-query checkpoints and job ledgers (shared storage)."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    base = configured.rstrip("/") if configured else _own_checkpoints(spark)
    return posixpath.join(base, "hoodlens_state")


def publish_root(spark: SparkSession) -> str:
    """Folder holding published Parquet tables."""
    configured = spark.conf.get(PUBLISH_DIR_CONF, None)
    return (configured or posixpath.join(_warehouse(spark), "published")).rstrip("/")
