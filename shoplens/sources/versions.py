"""Tables that are replaced as a whole without touching what readers still use.

Every write goes to a folder of its own; a small log beside the folders then names
it as the current version. Readers look the newest entry up, so they see the old
table until the new one is complete, and never a mixture. A run that stops part-way
leaves the log, and thus the table, as it was. Several tables written as one version
change together.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.files import parquet_sink, partitioned_sink

LOG_SCHEMA = "version long, folder string"


def publish(
    tables: Mapping[str, DataFrame], base: str, partition_by: Mapping[str, Sequence[str]] | None = None, arranged: Collection[str] = ()
) -> str:
    """Write ``tables`` as the new version of the release at ``base``; return its folder.

    ``partition_by`` names the partition columns of tables that have them, ``arranged``
    the tables whose rows already lie together by those columns.
    """
    spark = next(iter(tables.values())).sparkSession
    base = base.rstrip("/")
    folder = f"version-{uuid.uuid4().hex}"
    for name, df in tables.items():
        columns = (partition_by or {}).get(name)
        if columns:
            partitioned_sink(df, f"{base}/{folder}/{name}", columns, name in arranged)
        else:
            parquet_sink(df, f"{base}/{folder}/{name}")
    entry = spark.range(1).select(F.lit(time.time_ns()).alias("version"), F.lit(folder).alias("folder"))
    entry.write.mode("append").json(f"{base}/log")
    return f"{base}/{folder}"


def current_folder(spark: SparkSession, base: str) -> str | None:
    """The folder of the newest complete version at ``base``, or None before the first."""
    base = base.rstrip("/")
    try:
        newest = spark.read.schema(LOG_SCHEMA).json(f"{base}/log").orderBy(F.desc("version"), F.desc("folder")).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return f"{base}/{newest['folder']}" if newest else None


def read_current(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` of the newest version at ``base``."""
    folder = current_folder(spark, base)
    if folder is None:
        raise FileNotFoundError(f"no version has been published at {base}")
    return spark.read.parquet(f"{folder}/{name}")
