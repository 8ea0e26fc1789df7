"""A SparkSession configured for the analysis (local runs and tests).

On a cluster, pass an existing session instead; these settings are what the
jobs assume: adaptive execution with skew-join splitting, UTC session time,
Arrow batches for the Python geometry kernels.
"""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_SHIPPED: dict[str, str] = {}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    b = SparkSession.builder.master(f"local[{cores}]").appName("gapatlas")
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config("spark.driver.memory", driver_memory)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    The archive is built on the disk of the machine that runs the driver, and Spark
    itself hands it to the executors, so the shared folder may be of any file system.
    Done once for each Spark application.
    """
    sc = spark.sparkContext
    if _SHIPPED.get("application") == sc.applicationId:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="gapatlas-package-")) / "gapatlas.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(package.rglob("*")):
            if f.suffix in (".py", ".sql"):
                zf.write(f, Path(package.name) / f.relative_to(package))
    sc.addPyFile(str(archive))
    _SHIPPED["application"] = sc.applicationId


def python_tasks_ready(spark: SparkSession) -> None:
    """Ensure executors can import this package before a Python task runs."""
    ship_package(spark)
