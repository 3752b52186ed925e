"""Reading and writing the raw log and derived tables.

Raw files are headed CSV with a fixed nine-column schema; every later layer
is Parquet. Writers replace their target; day-partitioned writers can
replace only the days being loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.clean import filter_month
from shoplens.sources.schema import RAW_COLUMNS, RAW_SCHEMA


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as one Parquet dataset under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def parquet_scan(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read a flat or day-partitioned Parquet table.

    Partition discovery recovers ``dt`` from ``dt=yyyy-MM-dd`` folder names as
    a date, so a filter on ``dt`` prunes folders before any file is opened.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def csv_scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read headed raw-event CSV files with the fixed schema.

    Columns bind by position and are never inferred; a field that does not
    parse as its column's type becomes NULL while the rest of the row is
    kept. ``paths`` may be files, folders or globs such as a set of monthly
    exports.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (
        spark.read.schema(RAW_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(paths)
    )


def write_raw_csv(raw: DataFrame, path: str) -> None:
    """Write raw rows as headed UTF-8 CSV, NULL as an empty field, replacing ``path``.

    Doubles are written in round-trip form, NaN as ``NaN``, and text keeps
    its leading and trailing blanks (Spark trims them by default), so
    reading back with :func:`csv_scan` returns the same values.
    """
    (
        raw.select(*RAW_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def parquet_sink(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def partitioned_sink(df: DataFrame, path: str, by: Sequence[str] = ("dt",), arranged: bool = False) -> None:
    """Replace a whole table, one folder per value of ``by``.

    A rebalance on the partition columns lets adaptive execution cut each day
    into right-sized files instead of every task writing a small file for
    every day, and splits an oversized day across tasks. Rows that already lie
    together by those columns (``arranged``) are written where they are.
    """
    by = list(by)
    (df if arranged else df.hint("rebalance", *by)).write.mode("overwrite").partitionBy(*by).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: Sequence[str] = ("dt",)) -> None:
    """Replace only the partitions that ``df`` has rows for; leave the rest untouched.

    Uses dynamic partition overwrite for this write only, so rerunning the
    same load, also after a stop part-way, leaves the same table.
    """
    by = list(by)
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def month_extract(spark: SparkSession, src: str | Sequence[str], dst: str, month: str) -> DataFrame:
    """Convert one month of raw CSV to a Parquet extract and return the extract.

    Keeps rows whose time text starts with ``month`` (``YYYY-MM``); nothing
    is parsed or cleaned. A scan, a filter and a write: no shuffle.
    """
    parquet_sink(filter_month(csv_scan(spark, src), month), dst)
    return spark.read.schema(RAW_SCHEMA).parquet(dst)


def count_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``row_count``: data lines in a headed CSV folder."""
    return spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("row_count"))
