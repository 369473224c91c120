"""Session settings and shared working folders.

Every job runs on whatever ``SparkSession`` it is given.  ``configure`` applies the
settings the jobs are designed around (adaptive execution, skew-join splitting,
UTC time), and ``work_dir``
hands out fresh folders under the cluster's shared checkpoint folder for jobs that
write intermediate or final tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Broadcast thresholds stay as the cluster has them: small sides are
# broadcast, larger ones take a sort-merge join whose skewed partitions adaptive execution splits.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Most megabytes of compressed rows that a task reads.  Rating lines compress to a few bytes each, and a task
# that groups them needs about sixteen times as much memory.  Smaller settings of the cluster stay.
MOST_READ_MB = {"spark.sql.files.maxPartitionBytes": 32, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16}


def configure(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Apply the runtime SQL settings the jobs are designed for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    to_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, most in MOST_READ_MB.items():
        if to_bytes(spark.conf.get(key)) > most << 20:
            spark.conf.set(key, f"{most}m")
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark


def build_session(
    master: str | None = None,
    app_name: str = "reelyard",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is only applied when the cluster has not named one already.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only where none is named."""
    current = _configured_checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output."""
    current = _configured_checkpoint_dir(spark)
    if not current:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    return current.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/reelyard/{purpose}/{uuid.uuid4().hex}"
