"""shoplens: Spark-native analytics for e-commerce behaviour logs.

The library turns a raw click log (view, cart, purchase and removal events) into a
clean, day-partitioned detail table and computes profiles, quality audits,
conversion funnels, cohort retention, RFM segments, K-Means clusters and
business metrics from it. Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL built-ins and MLlib, so Catalyst plans and
distributes the work; ``shoplens.plans`` composes them into jobs that read a
folder of Parquet tables and ``shoplens.streaming`` keeps selected results
up to date from a stream of raw files.
"""

__version__ = "0.2.0"
