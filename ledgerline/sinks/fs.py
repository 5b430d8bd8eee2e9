"""File-system checks through the cluster's Hadoop file system (HDFS, S3A, local, ...)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists. Errors other than absence propagate."""
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when ``path`` does not exist."""
    fs, hadoop_path = _fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hadoop_path) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the plain files directly inside ``path``."""
    fs, hadoop_path = _fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(hadoop_path) if s.isFile())


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a path this job wrote (e.g. a single CSV part to its export name)."""
    fs, source_path = _fs_and_path(spark, source)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(source_path, jvm.org.apache.hadoop.fs.Path(target)))


def committed_dirs(spark: SparkSession, path: str) -> set[str]:
    """Names of the sub-folders of ``path`` that hold a ``_SUCCESS`` marker, in one listing call."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    if found is None:
        return set()
    return {str(status.getPath().getParent().getName()) for status in found}


def total_bytes(spark: SparkSession, files: list[str]) -> int:
    """The size of some files in all, by one listing for each folder that holds them."""
    names, total = {file.rsplit("/", 1)[-1] for file in files}, 0
    for folder in sorted({file.rsplit("/", 1)[0] for file in files}):
        fs, hadoop_path = _fs_and_path(spark, folder)
        total += sum(s.getLen() for s in fs.listStatus(hadoop_path) if s.getPath().getName() in names)
    return total


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself in this run."""
    fs, hadoop_path = _fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
