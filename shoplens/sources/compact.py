"""Rewriting single partitions of a table: merging many small files, erasing rows.

Streams and daily loads leave many small files per day. Compaction rewrites only
partitions with more files than their size calls for; erasure only those that hold
such rows. Replacing files of a table is not one step, so the new files are first
written beside it and noted in a log. A run that was stopped between the two is
finished from that copy by the next one, which should come before other loads of the
same days. Copies are emptied once they are no longer needed.
"""

from __future__ import annotations

import datetime as _dt
import functools
import time
import urllib.parse
import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import cut_lineage
from shoplens.sources.files import parquet_sink

FILE_BYTES = 128 << 20
#: So many users to erase are sent to every task, so that the rows of tables stay where they are.
FEW_USERS = 1_000_000
#: So many partitions are merged by one job.
AT_ONCE = 200
LOG_SCHEMA = "at long, folder string, done boolean"


def partition_files(table: DataFrame, by: str = "dt") -> DataFrame:
    """``by, row_count, files, bytes`` of each partition of a table read from files."""
    files = table.groupBy(by, "_metadata.file_path").agg(F.count("*").alias("n"), F.first("_metadata.file_size").alias("size"))
    return files.groupBy(by).agg(F.sum("n").alias("row_count"), F.count("*").cast("int").alias("files"), F.sum("size").alias("bytes"))


def _replace(rows: DataFrame, path: str, by: str) -> None:
    """Replace the partitions of ``rows``; each task writes a file for every partition it has rows of.

    Files are of one row group, unless they are far too large, so that one task reads all of a file again.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("parquet.block.size", 2 * FILE_BYTES)
    writer.partitionBy(by).parquet(path)


def _merge(table: DataFrame, path: str, by: str, most: dict[_dt.date | None, int]) -> None:
    """Replace the partitions ``most`` names by those of a stored ``table``, with at most so many files each.

    The files of a partition are read by the tasks that write it, so no row is exchanged.
    """
    conf, key = table.sparkSession.conf, "spark.sql.unionOutputPartitioning"
    before = conf.get(key)
    conf.set(key, "false")  # or else partitions of one task each would all meet in one task
    try:
        for first in range(0, len(most), AT_ONCE):
            some = list(most.items())[first : first + AT_ONCE]
            _replace(functools.reduce(DataFrame.union, [table.where(_in_partitions(by, [value])).coalesce(n) for value, n in some]), path, by)
    finally:
        conf.set(key, before)


def _write(rows: DataFrame, path: str, by: str, most: dict[_dt.date | None, int], stored: bool = False) -> None:
    """Replace the partitions ``most`` names, with at most so many files each.

    ``stored`` says that ``rows`` are a table as read from its files.
    """
    if stored:
        return _merge(rows, path, by, most)
    limits = F.broadcast(rows.sparkSession.createDataFrame(list(most.items()), f"day {rows.schema[by].dataType.simpleString()}, most int"))
    spread = F.pmod(F.xxhash64(*[c for c in rows.columns if c != by]), F.col("most"))
    dealt = rows.join(limits, F.col(by).eqNullSafe(F.col("day"))).select(*rows.columns, spread.alias("file_no"))
    _replace(dealt.repartition(sum(most.values()), by, "file_no").select(*rows.columns), path, by)


def _note(spark: SparkSession, path: str, folder: str, done: bool) -> None:
    entry = spark.range(1).select(F.lit(time.time_ns()).alias("at"), F.lit(folder).alias("folder"), F.lit(done).alias("done"))
    entry.write.mode("append").json(f"{path}/_compaction/log")


def _finish(spark: SparkSession, path: str, folder: str, by: str) -> None:
    """Move a complete copy into the table; doing so twice gives the same table.

    No partition gets more files than it has in the copy.
    """
    copy = spark.read.parquet(f"{path}/_compaction/{folder}")
    _merge(copy, path, by, {r[by]: r["files"] for r in partition_files(copy, by).collect()})
    _note(spark, path, folder, done=True)
    _empty(copy, f"{path}/_compaction/{folder}")


def _empty(rows: DataFrame, folder: str) -> None:
    """Replace what ``folder`` holds by a file without rows."""
    parquet_sink(rows.sparkSession.createDataFrame([], rows.schema), folder)


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    """``folder, done, at`` of every copy made for the table at ``path``, or None before the first."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(f"{path}/_compaction/log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.groupBy("folder").agg(F.max("done").alias("done"), F.min("at").alias("at"))


def finish_stopped(spark: SparkSession, path: str, by: str = "dt") -> None:
    """Complete compactions of the table at ``path`` that were stopped while replacing files."""
    log = _log(spark, path)
    for entry in log.where("NOT done").orderBy("at").collect() if log else ():
        _finish(spark, path, entry["folder"], by)


def _in_partitions(by: str, values: Collection) -> Column:
    known = [v for v in values if v is not None]
    return F.col(by).isin(known) | (F.col(by).isNull() if None in values else F.lit(False))


def compact_table(spark: SparkSession, path: str, by: str = "dt", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge files until no partition has more than one per started ``file_bytes``.

    Returns ``by, row_count, files_before, files_after`` for every partition, NULL
    included. Rows, columns and types stay as they are; partitions within the
    limit keep their files, so a second run rewrites nothing.
    """
    path = path.rstrip("/")
    finish_stopped(spark, path, by)
    layout = lambda: {r[by]: r for r in partition_files(spark.read.parquet(path), by).collect()}  # a row for each partition
    before = now = layout()
    while True:
        most = {day: -(-r["bytes"] // file_bytes) for day, r in now.items()}
        most = {day: n for day, n in most.items() if now[day]["files"] > n}
        if not most:
            break
        folder = f"copy-{uuid.uuid4().hex}"
        _write(spark.read.parquet(path), f"{path}/_compaction/{folder}", by, most, True)
        copied = {r[by]: r["row_count"] for r in partition_files(spark.read.parquet(f"{path}/_compaction/{folder}"), by).collect()}
        if copied != {day: now[day]["row_count"] for day in most}:
            raise RuntimeError(f"{path} changed while its files were being merged; nothing was replaced")
        _note(spark, path, folder, done=False)
        _finish(spark, path, folder, by)
        spark.catalog.refreshByPath(path)
        now = layout()
    rows = [(day, r["row_count"], r["files"], now[day]["files"]) for day, r in before.items()]
    kind = spark.read.parquet(path).schema[by].dataType.simpleString()
    return spark.createDataFrame(rows, f"`{by}` {kind}, row_count long, files_before int, files_after int")


def erase_rows(users: DataFrame, path: str, by: str = "dt") -> DataFrame:
    """Remove all rows of ``users`` from the table at ``path``; return ``user_id, removed``.

    Partitions without such rows keep their files. Copies that a stopped run left
    behind are emptied too, so no file below ``path`` holds an erased row.
    """
    spark, path = users.sparkSession, path.rstrip("/")
    few = users.count() <= FEW_USERS
    users = F.broadcast(users) if few else users
    finish_stopped(spark, path, by)
    spark.catalog.refreshByPath(path)
    table = spark.read.parquet(path)
    removed = cut_lineage(table.join(users, "user_id").groupBy("user_id").agg(F.count("*").alias("removed")))
    held = {r[by] for r in table.join(users, "user_id", "left_semi").select(by).distinct().collect()}
    if held:
        affected = table.where(_in_partitions(by, held))
        sizes = {} if few else {r[by]: r["bytes"] for r in partition_files(affected, by).collect()}
        kept = affected.join(users, "user_id", "left_anti").select(*table.columns)
        remaining = {r[by] for r in kept.select(by).distinct().collect()}
        # A partition of nothing but erased rows has no copy to be replaced from; its folder gets an empty file.
        folder_of = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
        bare = affected.where(_in_partitions(by, held - remaining)).select(folder_of).distinct().collect()
        for file in bare:
            _empty(table.drop(by), urllib.parse.unquote(file["folder"]))
        if remaining:
            folder = f"copy-{uuid.uuid4().hex}"
            rest = kept.where(_in_partitions(by, remaining))
            if few:
                _replace(rest, f"{path}/_compaction/{folder}", by)
            else:
                _write(rest, f"{path}/_compaction/{folder}", by, {v: -(-sizes[v] // FILE_BYTES) for v in remaining})
            _note(spark, path, folder, done=False)
            _finish(spark, path, folder, by)
        spark.catalog.refreshByPath(path)
    log = _log(spark, path)
    for entry in log.where("done").collect() if log else ():
        copy = spark.read.parquet(f"{path}/_compaction/{entry['folder']}")
        if not copy.isEmpty():
            _empty(copy, f"{path}/_compaction/{entry['folder']}")
    if not spark.read.parquet(path).join(users, "user_id", "left_semi").isEmpty():
        raise RuntimeError(f"{path} still holds rows of users to erase; it changed during the run")
    return removed
