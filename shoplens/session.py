"""Session settings and working folders shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Days and hours in this library are UTC. The operators compute them with
    zone-free arithmetic, but timestamps are displayed and written in the
    session zone, so jobs pin it the way the source log is defined.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so every
    executor sees them and they survive the loss of any one machine. On a
    local master with no folder configured, a fresh temporary folder is
    registered instead; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="shoplens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def table_root(spark: SparkSession) -> str:
    """The fixed folder, the same in every session, below which jobs keep their output tables.

    It lies in the folder that ``spark.checkpoint.dir`` names; where that is not
    set (on a local master), it lasts as long as the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return f"{(configured or shared_root(spark)).rstrip('/')}/tables"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`shared_root` for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives executor loss, unlike a local one, and
    keeps a long iterative plan (for example K-Means sweeps) from being
    recomputed from the raw log.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
