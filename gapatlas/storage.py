"""Where stage tables live, and how their completeness is tracked.

Stage tables go under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read them after a lost task or
a restarted job.  A table counts as complete only when Spark's output
committer has written its ``_SUCCESS`` marker, which happens after every task
of the write has committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, the same in every session that names it.

    Where that is unset, a folder in the warehouse serves, which executors share as well.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_gapatlas_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared work folder for one run's outputs."""
    return f"{shared_dir(spark)}/gapatlas/{label}/{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def file_versions(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time of the files at ``path``, by name."""
    fs, p = _fs_path(spark, path)
    found = fs.listStatus(p)
    return sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in found)


def input_bytes(df: DataFrame) -> int:
    """Size of all files that ``df`` is read from."""
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for f in df.inputFiles()]
    return sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)


def split_bytes(spark: SparkSession) -> int:
    """Most bytes of a file that one task reads, if the file can be split."""
    return spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes"))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` was written to the end (its commit marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a stage table, replacing whatever an earlier, unfinished attempt left there."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared one and read it back.

    Later steps then start from files that outlive any executor, and nothing before them
    is computed twice.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RewrittenTable:
    """A table that each round of an iterative job writes anew.

    A round reads the state that the one before it wrote, so that state is deleted as soon as
    the new one is complete. Only folders made by this object are deleted.
    """

    def __init__(self, label: str) -> None:
        self._label = label
        self._path: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        spark, before = df.sparkSession, self._path
        path = fresh_dir(spark, self._label)
        df.write.parquet(path)
        self._path = path
        if before:
            fs, old = _fs_path(spark, before)
            fs.delete(old, True)
        return spark.read.schema(df.schema).parquet(path)
