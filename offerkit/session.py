"""Session helpers: the shared work folder and a local session for tests.

Jobs that cut lineage, save model factors or publish snapshots write under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a private temporary folder, since there the driver
and the executors share one disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "offerkit") -> SparkSession:
    """A local session with the settings the jobs expect (AQE on, UI off, UTC)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would
    not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a folder shared by the "
                "driver and all executors for checkpoints, factors and snapshots"
            )
        configured = tempfile.mkdtemp(prefix="offerkit-ckpt-")
    sc.setCheckpointDir(configured)
    current = sc.getCheckpointDir() or configured
    return current.rstrip("/")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of an action when that ends, not when the driver collects its garbage.

    For jobs of many steps that checkpoint what they use again: whatever else is run twice is shuffled twice.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/offerkit/{purpose}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
