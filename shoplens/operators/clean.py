"""Cleaning the raw log into the detail table, and row-level enrichments.

The detail table keeps one row per distinct logged event, with the nine raw
columns unchanged, the parsed instant ``event_timestamp``, its UTC day ``dt``
and the flag ``price_is_illegal``. NULLs are never filled and nothing is
dropped apart from exact copies.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    iso_week_label,
    month_label,
    parse_event_time,
    utc_date,
    utc_hour,
)
from shoplens.sources.schema import DETAIL_COLUMNS, RAW_COLUMNS


def filter_month(raw: DataFrame, month: str) -> DataFrame:
    """Raw rows whose time text starts with ``YYYY-MM``; nothing is parsed.

    Both time spellings start with the date, so a text prefix selects the
    month; NULL, empty and other layouts do not match.
    """
    return raw.where(F.col("event_time").startswith(month))


def day_text_range(start: str | _dt.date, end: str | _dt.date) -> Column:
    """Time texts that can belong to days ``start..end``: a pushable string range.

    Every readable time text begins with its UTC date, so a row whose day
    lies in the range has ``'start' <= event_time < 'end + 1 day'``. The test
    keeps more rows than it should (junk that sorts in between), so it only
    pre-filters; its value is that Parquet can skip row groups with it.
    """
    lo = _dt.date.fromisoformat(str(start)).isoformat()
    hi = (_dt.date.fromisoformat(str(end)) + _dt.timedelta(days=1)).isoformat()
    t = F.col("event_time")
    return (t >= F.lit(lo)) & (t < F.lit(hi))


def filter_days(
    ev: DataFrame, start: str | _dt.date, end: str | _dt.date | None = None, text_range: bool = False
) -> DataFrame:
    """Detail rows with ``start <= dt <= end`` (both inclusive).

    On a day-partitioned table the predicate on ``dt`` prunes whole folders.
    For detail rows computed from raw files, pass ``text_range=True`` to add
    the time-text range of :func:`day_text_range`, which Parquet can use to
    skip row groups (on a stored table it would only force reading the time
    column).
    """
    end = start if end is None else end
    days = F.col("dt").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    if text_range:
        days = days & day_text_range(start, end)
    return ev.where(days)


def filter_day_text(raw: DataFrame, day: str) -> DataFrame:
    """Raw rows whose time text starts with ``yyyy-MM-dd``; nothing is parsed.

    This is how a day is found in row-oriented raw files; on the detail
    table prefer :func:`filter_days`, which prunes day folders.
    """
    return raw.where(F.col("event_time").startswith(day))


def filter_event_type(ev: DataFrame, types: Iterable[str]) -> DataFrame:
    """Rows whose event type is one of ``types``, compared exactly."""
    return ev.where(F.col("event_type").isin(list(types)))


def with_event_time(raw: DataFrame) -> DataFrame:
    """Add ``event_timestamp`` and its UTC day ``dt``, keeping the time text."""
    ts = parse_event_time("event_time")
    return raw.withColumn("event_timestamp", ts).withColumn("dt", utc_date("event_timestamp"))


def dedup_events(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows equal in every raw column (or in ``subset``).

    NULL equals NULL and NaN equals NaN; text is compared exactly, so two
    spellings of one instant stay apart. Spark plans this as a hash aggregate
    with a map-side partial step, so a row re-sent many times collapses
    before the shuffle.
    """
    return df.dropDuplicates(list(subset) if subset else RAW_COLUMNS)


def flag_illegal_price(df: DataFrame) -> DataFrame:
    """Add ``price_is_illegal``: 1 when price <= 0, else 0 (NULL and NaN give 0)."""
    p = F.col("price")
    return df.withColumn(
        "price_is_illegal",
        F.when(p.isNotNull() & ~F.isnan(p) & (p <= 0), 1).otherwise(0).cast("int"),
    )


def parse_and_flag(raw: DataFrame) -> DataFrame:
    """Detail columns for every raw row, copies included.

    Aggregates that only count distinct values give the same answer with or
    without exact copies, so they can start here and skip the deduplicating
    shuffle of whole rows.
    """
    return flag_illegal_price(with_event_time(raw.select(*RAW_COLUMNS))).select(*DETAIL_COLUMNS)


def clean_events(raw: DataFrame) -> DataFrame:
    """Build the detail table from raw rows: deduplicate, parse time, flag prices.

    Deduplication runs on the nine raw columns first, so the shuffle carries
    only raw bytes; parsing and flagging are per-row projections after it.
    Rows whose time does not parse stay, with NULL ``event_timestamp`` and
    ``dt``.
    """
    return parse_and_flag(dedup_events(raw.select(*RAW_COLUMNS)))


def with_day(raw: DataFrame) -> DataFrame:
    """Raw rows with the UTC day ``dt`` of their time text."""
    return raw.select(*RAW_COLUMNS, utc_date(parse_event_time("event_time")).alias("dt"))


def _deal_by_day(rows: DataFrame) -> DataFrame:
    """Rows dealt to tasks by day and session, so that copies meet.

    The rows of a session stay neighbours, which makes them smaller when they are
    exchanged. Time and product split sessions that are too large for a task.
    """
    return rows.repartitionByRange("dt", "user_session", "event_time", "product_id")


def parse_distinct(rows: DataFrame, *more: str) -> DataFrame:
    """Detail rows of distinct raw rows that carry their ``dt``, with the columns ``more``."""
    return flag_illegal_price(rows.withColumn("event_timestamp", parse_event_time("event_time"))).select(*DETAIL_COLUMNS, *more)


def clean_events_by_day(raw: DataFrame) -> DataFrame:
    """The rows of :func:`clean_events`, lying together by day, to be written one folder per day.

    Whole rows are exchanged once instead of once to find copies and once to gather days.
    """
    rows = _deal_by_day(with_day(raw))
    return parse_distinct(rows.dropDuplicates(rows.columns))


def new_events_by_day(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of :func:`clean_events_by_day` that the detail rows ``stored`` lack.

    Stored rows take part in the one exchange, so no join is needed to find copies of them.
    """
    known = stored.select(*RAW_COLUMNS, "dt", F.lit(True).alias("known"))
    rows = _deal_by_day(with_day(raw).withColumn("known", F.lit(False)).unionByName(known))
    return parse_distinct(rows.groupBy(*RAW_COLUMNS, "dt").agg(F.max("known").alias("known")).where("NOT known"))


def clean_events_by(raw: DataFrame, *keys: str) -> DataFrame:
    """The rows of :func:`clean_events`, those that agree in ``keys`` (``dt`` or raw columns) in one task.

    Grouping them by these keys needs no further exchange.
    """
    rows = with_day(raw).repartition(*keys)
    return parse_distinct(rows.dropDuplicates(rows.columns))


def distinct_event_prices(raw: DataFrame) -> DataFrame:
    """``price`` of each distinct raw row, for figures that need nothing else of it.

    Rows are told apart by a digest of 128 bits, a small part of what whole rows take
    in an exchange. It covers which columns are NULL, since hashes skip those.
    """
    content = [*RAW_COLUMNS, *[F.isnull(c) for c in RAW_COLUMNS]]
    digests = [F.xxhash64(*content).alias("digest"), F.xxhash64(F.lit("second"), *content).alias("digest_2")]
    return raw.select("price", *digests).distinct().select("price")


def dedup_by_instant(ev: DataFrame) -> DataFrame:
    """Remove re-sent events that differ only in how their time is spelled.

    Rows agreeing on the instant and the eight other raw columns are copies;
    one of them is kept. Rows with NULL ``event_timestamp`` are never copies
    of each other and all stay, so they bypass the aggregation entirely.
    """
    keys = ["event_timestamp"] + [c for c in RAW_COLUMNS if c != "event_time"]
    timed = ev.where(F.col("event_timestamp").isNotNull())
    untimed = ev.where(F.col("event_timestamp").isNull())
    kept = timed.groupBy(*keys).agg(
        F.min("event_time").alias("event_time"),
    )
    kept = flag_illegal_price(kept.withColumn("dt", utc_date("event_timestamp")))
    return kept.select(*ev.columns).unionByName(untimed)


def fill_for_display(df: DataFrame, cols: Sequence[str] = ("brand", "category_code"), label: str = "unknown") -> DataFrame:
    """Add ``<c>_display`` (label for NULL) and ``<c>_is_null`` for each column.

    Only NULL is filled; empty or blank strings are shown as they are. Meant
    for reporting layers above the detail table, which itself keeps NULLs.
    """
    out = df
    for c in cols:
        out = out.withColumn(f"{c}_display", F.coalesce(F.col(c), F.lit(label))).withColumn(
            f"{c}_is_null", F.col(c).isNull().cast("int")
        )
    return out


def brand_spelling_audit(ev: DataFrame, directory: DataFrame) -> DataFrame:
    """Logged brand spellings that match a directory brand only after trimming and lower-casing.

    ``logged_brand, brand, rows``: each such spelling, the directory brand
    it stands for, and its rows. These rows get no tier from exact-match
    enrichment. Rows are counted per spelling first (a grouped aggregate),
    so the comparison with the directory runs over distinct spellings only.
    """
    spellings = ev.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("rows"))
    known = directory.select(F.col("brand").alias("listed")).where(F.col("listed").isNotNull())
    norm = F.lower(F.trim(F.col("logged_brand")))
    candidates = spellings.select(F.col("brand").alias("logged_brand"), "rows").join(known, norm == F.col("listed"), "inner")
    return candidates.where(F.col("logged_brand") != F.col("listed")).select(
        "logged_brand", F.col("listed").alias("brand"), F.col("rows").cast("long")
    )


def calendar_columns(ev: DataFrame) -> DataFrame:
    """Add ``week`` (ISO ``YYYY-Www``), ``month`` (``yyyy-MM``) and UTC ``hour``."""
    return (
        ev.withColumn("week", iso_week_label("dt"))
        .withColumn("month", month_label("dt"))
        .withColumn("hour", utc_hour("event_timestamp"))
    )


def enrich_with_dimension(
    ev: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join dimension attributes onto every row, without multiplying rows.

    The dimension key must be unique. Keys are compared exactly. Spark
    broadcasts the dimension if its size in bytes allows; otherwise the join is
    shuffled, and adaptive execution can split skewed keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    cols = list(columns) if columns is not None else [c for c in dim.columns if c not in keys]
    return ev.join(dim.select(*keys, *cols), keys, "left")
