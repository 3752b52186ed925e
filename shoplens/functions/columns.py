"""Column expressions built only from Spark SQL built-ins.

Everything here returns a ``Column``, so it stays inside whole-stage code
generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted spellings of an event time, as Spark datetime patterns.
SPACE_UTC_PATTERN = "yyyy-MM-dd HH:mm:ss z"  # 2020-12-05 10:15:00 UTC
ISO_Z_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"  # 2020-12-05T10:15:00.000Z


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Read event time text as a UTC instant, or NULL.

    Accepts exactly ``yyyy-MM-dd HH:mm:ss UTC`` and ``yyyy-MM-ddTHH:mm:ss.SSSZ``
    with a valid calendar date and time. The suffix test pins the zone to UTC,
    and the zone-aware patterns make the result independent of the session
    time zone. ``try_to_timestamp`` rejects impossible dates, hours and any
    leftover text, so junk becomes NULL instead of failing the job.
    """
    t = col_or_name(text)
    # Both spellings have a fixed width; the width test also rejects
    # fractions of other than three digits, which the parser would accept.
    spaced = F.when(
        (F.length(t) == 23) & t.endswith(" UTC"), F.try_to_timestamp(t, F.lit(SPACE_UTC_PATTERN))
    )
    iso = F.when((F.length(t) == 24) & t.endswith("Z"), F.try_to_timestamp(t, F.lit(ISO_Z_PATTERN)))
    return F.coalesce(spaced, iso)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(col_or_name(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day, 0 to 23, of an instant."""
    secs = F.unix_seconds(col_or_name(ts))
    return F.pmod(F.floor(secs / F.lit(3600)), F.lit(24)).cast("int")


def iso_week_label(d: Column | str) -> Column:
    """ISO week of a date as ``YYYY-Www``, using the ISO week-based year."""
    d = col_or_name(d)
    year = F.extract(F.lit("YEAROFWEEK"), d)
    return F.when(
        d.isNotNull(),
        F.format_string("%04d-W%02d", year, F.weekofyear(d)),
    )


def month_label(d: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(col_or_name(d), "yyyy-MM")


def known_number(x: Column | str) -> Column:
    """True when a double is neither NULL nor NaN."""
    x = col_or_name(x)
    return x.isNotNull() & ~F.isnan(x)


def number_or_null(x: Column | str) -> Column:
    """The value, with NaN turned into NULL so aggregates skip it."""
    x = col_or_name(x)
    return F.when(~F.isnan(x), x)


def is_missing(c: Column | str, is_float: bool = False) -> Column:
    """NULL, and for floating-point columns also NaN."""
    c = col_or_name(c)
    return (c.isNull() | F.isnan(c)) if is_float else c.isNull()


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_or_name(num).cast("double"), col_or_name(den).cast("double"))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, 0.0 when the denominator is 0."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def money_sum(price: Column | str) -> Column:
    """Sum of prices in exact cents arithmetic, NULL and NaN skipped.

    Prices carry cents, so summing them as decimals keeps the total free of
    floating-point drift, whatever order partitions are combined in.
    """
    return F.sum(number_or_null(price).cast("decimal(28,2)")).cast("double")
