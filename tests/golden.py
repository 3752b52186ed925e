"""A twelve-row event log with hand-worked answers.

The rows are made up for the tests. They cover a duplicate, both time
spellings, a session across midnight, an ISO year boundary, an underscore in
a brand, a purchase without a cart, a cart before a view, a NULL session and
zero, negative, NULL and NaN prices.
"""

from __future__ import annotations

from shoplens.sources.schema import RAW_SCHEMA

NAN = float("nan")

GOLDEN_ROWS = [
    ("2019-12-29 10:00:00 UTC", "view", 1, 10, "home.lamp", "acme", 10.00, 1, "s1"),
    ("2019-12-29 10:01:00 UTC", "cart", 1, 10, "home.lamp", "acme", 10.00, 1, "s1"),
    ("2019-12-29 10:02:00 UTC", "purchase", 1, 10, "home.lamp", "acme", 10.00, 1, "s1"),
    ("2019-12-29 10:02:00 UTC", "purchase", 1, 10, "home.lamp", "acme", 10.00, 1, "s1"),
    ("2019-12-29 23:59:59 UTC", "view", 2, 20, None, "acme_pro", 25.50, 2, "s2"),
    ("2019-12-30T00:00:01.000Z", "purchase", 2, 20, None, "acme_pro", 25.50, 2, "s2"),
    ("2019-12-30 09:00:00 UTC", "purchase", 3, 10, "home.lamp", None, 0.00, 1, None),
    ("2019-12-30 12:00:00 UTC", "cart", 1, 10, "home.lamp", "acme", 10.00, 3, "s3"),
    ("2019-12-30 12:05:00 UTC", "view", 1, 10, "home.lamp", "acme", None, 3, "s3"),
    ("2020-01-01 08:00:00 UTC", "purchase", 4, 30, "toys.kite", "zed", -5.00, 3, "s4"),
    ("2020-01-01 08:30:00 UTC", "remove_from_cart", 1, 10, "home.lamp", "acme", NAN, 1, "s5"),
    ("2020-01-05 07:00:00 UTC", "view", 4, 30, "toys.kite", "zed", 7.25, 2, "s6"),
]


def golden_raw(spark):
    return spark.createDataFrame(GOLDEN_ROWS, RAW_SCHEMA)
