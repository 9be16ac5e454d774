"""Session settings and the shared working folder.

Jobs that must cut lineage or keep restartable state (checkpoints, streaming
state, incremental tables) write below the folder the cluster names in
``spark.checkpoint.dir``.  A local session that has none gets a fresh folder
under the system temporary directory, which is only suitable for
single-machine runs and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every session used with this library should carry.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "clientela",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only when unset.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; a missing
    setting is an error there, because a machine-local folder would be lost
    with its executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="clientela-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one job run.

    Nothing exists there yet; the first write creates it.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` computed once into the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize(df, name: str):
    """Write ``df`` as a Parquet table below the checkpoint root and read it back.

    Used for tables that several later steps read (such as the customer
    table of a report): it is computed once, and its lineage is cut so a lost
    executor re-reads files instead of recomputing the upstream shuffles.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.parquet(path)
