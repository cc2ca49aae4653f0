"""Loading stored tables by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files).

    Event times, hours and days in every job are UTC, so the session's time
    zone is pinned to UTC here as well as in :func:`eventide.session.build_session`."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
