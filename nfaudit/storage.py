"""Checkpoints and files in whatever store the cluster uses."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder, which the whole cluster shares.

    ``spark.checkpoint.dir`` names it.  A session without it gets a temporary
    one, but only in local mode, where every task sees it.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that the cluster shares")
            folder = tempfile.mkdtemp(prefix="nfaudit-checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Rows computed once and kept in the shared checkpoint folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def _located(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reaches."""
    files, place = _located(spark, path)
    return files.exists(place)


def names(spark: SparkSession, path: str) -> list[str]:
    """What lies directly in a folder; nothing if there is no such folder."""
    files, place = _located(spark, path)
    return [status.getPath().getName() for status in files.listStatus(place)] if files.exists(place) else []


def touch(spark: SparkSession, path: str) -> None:
    """Make an empty file, and its folders if need be."""
    files, place = _located(spark, path)
    files.create(place, True).close()


def at_once(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs side by side, so that the last tasks of one don't leave the cluster idle."""
    in_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(in_session(job)) for job in jobs]]
