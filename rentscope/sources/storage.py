"""Where jobs put the tables they write when the caller names no location.

Intermediate and output tables go under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``, read from the session; every run takes a
fresh sub-folder so concurrent or repeated runs never overwrite each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for table ``name``."""
    return f"{shared_root(spark)}/rentscope/{name}-{uuid.uuid4().hex[:12]}"


def delete_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder that ``fresh_location`` named and this session filled."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(location)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the shared root that is deleted when the block ends.

    For tables that only the steps inside the block read: whatever the block
    returns must be stored elsewhere.
    """
    location = fresh_location(spark, name)
    try:
        yield location
    finally:
        delete_folder(spark, location)
