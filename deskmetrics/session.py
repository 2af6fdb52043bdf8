"""Session settings and the shared work folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; apply them when building a session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "deskmetrics", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A SparkSession with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs write their outputs below it.

    On a cluster the setting is required, since only a shared folder
    survives the loss of an executor. A local-mode session without it gets a
    fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="deskmetrics-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`work_root`."""
    return f"{work_root(spark)}/deskmetrics/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per SparkContext).

    Functions over Arrow batches run in Python workers, which import them
    by module name. The package folder is zipped and added with
    ``addPyFile`` so executors receive it from the driver.
    """
    sc = spark.sparkContext
    if getattr(sc, "_deskmetrics_shipped", False):
        return
    package_dir = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="deskmetrics-pkg-")) / "deskmetrics.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in package_dir.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, Path("deskmetrics") / path.relative_to(package_dir))
    sc.addPyFile(str(archive))
    sc._deskmetrics_shipped = True


class state_partitions:
    """Start streaming queries with a chosen number of state partitions.

    A stateful streaming query takes its partition count from
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it in its
    checkpoint. Each partition commits its own state-store files every
    micro-batch, so the count should follow the cluster's cores, not the
    batch default of 200. Use as ``with state_partitions(spark, n): query.start()``.
    """

    def __init__(self, spark: SparkSession, partitions: int | None = None):
        self.spark = spark
        self.partitions = partitions or spark.sparkContext.defaultParallelism
        self.previous = None

    def __enter__(self):
        self.previous = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(self.partitions))
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.shuffle.partitions", self.previous)
        return False
