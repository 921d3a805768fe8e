"""Folders in shared storage, through Hadoop's file system interface."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return fs.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return fs.getFileStatus(where).isDirectory()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    fs, where = _file_system(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(where)) if fs.exists(where) else []


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    fs, where = _file_system(spark, path)
    return fs.getContentSummary(where).getLength()


def delete(spark: SparkSession, folder: str) -> None:
    """Deletes a folder with all it holds; callers pass only folders that they wrote themselves."""
    fs, where = _file_system(spark, folder)
    fs.delete(where, True)


def write_once(df: DataFrame, folder: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> bool:
    """Writes ``df`` as ``folder``, which appears complete or not at all; False if it exists already.

    The files are written next to the folder's parent and moved in one rename, which must be
    atomic, as it is on HDFS and local disks.  Readers never see part of a folder, and a
    repeated write leaves what is there as it is.
    """
    spark = df.sparkSession
    if exists(spark, folder):
        return False
    parent = folder.rstrip("/").rpartition("/")[0]
    attempt = f"{parent}.attempts/{uuid.uuid4().hex}"
    df.write.format(fmt).partitionBy(*partition_by).save(attempt)
    fs, target = _file_system(spark, folder)
    fs.mkdirs(target.getParent())
    if not fs.rename(_file_system(spark, attempt)[1], target):
        raise OSError(f"could not move {attempt} to {folder}")
    return True
