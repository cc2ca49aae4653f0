"""Publishing whole folders of files in one step."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def publish(frame: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``frame`` as the folder ``name`` below ``root``, which appears at once and
    complete. A folder that is there already stays as it is.

    The files are written aside and their folder is then renamed, which is one step on
    HDFS and local disks; object stores need a committer that makes it one. A failure
    leaves only files aside, which no reader looks at."""
    spark = frame.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(f"{root}/{name}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    staged = f"{root}/_staged/{uuid.uuid4().hex}"
    frame.write.partitionBy(*partition_by).parquet(staged)
    files.mkdirs(target.getParent())
    if not files.rename(hadoop.Path(staged), target):
        raise OSError(f"could not publish {target}")
