"""Inputs shared by the jobs, and the matching SQL building blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.clean import clean_events, parse_and_flag
from shoplens.operators.rfm import rfm_metrics, score_and_segment
from shoplens.session import cut_lineage, table_root, use_utc
from shoplens.sources.files import read_table
from shoplens.sources.schema import RAW_COLUMNS
from shoplens.sources.versions import publish, read_current


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw log, nine columns, as delivered (copies and junk included)."""
    use_utc(spark)
    return read_table(spark, root, "shop_events").select(*RAW_COLUMNS)


def detail_events(spark: SparkSession, root: str) -> DataFrame:
    """The detail table computed from the raw log (see ``clean_events``)."""
    return clean_events(raw_events(spark, root))


def parsed_events(spark: SparkSession, root: str) -> DataFrame:
    """Detail columns over every raw row, copies kept.

    For results built only from distinct values (distinct users, sessions,
    days, first and last days), exact copies cannot change the answer, so
    those jobs read this and avoid shuffling whole rows to deduplicate.
    """
    return parse_and_flag(raw_events(spark, root))


def buyer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-buyer recency, frequency and money, materialised once.

    The table has one row per buyer, far smaller than the log, and the exact
    cut points read it several times; a checkpoint in the shared folder
    keeps each read from repeating the deduplication of the raw log.
    """
    return cut_lineage(rfm_metrics(detail_events(spark, root)))


def rfm_table(spark: SparkSession, root: str) -> DataFrame:
    """The RFM mart rows (metrics, scores, segment) over materialised metrics."""
    return score_and_segment(buyer_metrics(spark, root))


def write_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the output table ``name`` and return it as read back.

    The table is kept in versions below the fixed :func:`table_root`, so readers of
    the one before are not disturbed; ``current_table`` finds the newest.
    """
    spark = df.sparkSession
    folder = publish({name: df}, f"{table_root(spark)}/{name}", {name: partition_by})
    return spark.read.parquet(f"{folder}/{name}").select(*df.columns)


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """The output table ``name`` as the last complete run wrote it."""
    return read_current(spark, f"{table_root(spark)}/{name}", name)


# SQL (DuckDB dialect) reading event time text as a UTC instant in its two
# accepted spellings; anything else gives NULL.
EVENT_TIMESTAMP_SQL = r"""CASE
        WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}} UTC')
          THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S UTC')
        WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}}Z')
          THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S.%gZ')
      END"""


def event_timestamp_sql(text: str) -> str:
    """The DuckDB expression parsing the time text column ``text``."""
    return EVENT_TIMESTAMP_SQL.format(t=text)


# SQL (DuckDB dialect) for the detail table: one row per distinct raw row,
# the time text read as UTC in its two accepted spellings, the day, and the
# illegal-price flag. Used as the first common table expression of the
# check queries of the jobs.
DETAIL_ROWS_SQL = r"""
detail AS (
  SELECT d.*,
         CAST(d.event_timestamp AS DATE) AS dt,
         CASE WHEN d.price <= 0 THEN 1 ELSE 0 END AS price_is_illegal
  FROM (
    SELECT u.*, """ + event_timestamp_sql("u.event_time") + r""" AS event_timestamp
    FROM (
      SELECT DISTINCT event_time, event_type, product_id, category_id, category_code,
                      brand, price, user_id, user_session
      FROM shop_events
    ) u
  ) d
)"""


def with_detail(body: str) -> str:
    """A DuckDB query over the detail table: ``WITH detail AS (...) <body>``."""
    return "WITH " + DETAIL_ROWS_SQL.strip() + "\n" + body.strip()
