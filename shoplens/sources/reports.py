"""Report files for people: spreadsheet-ready CSV and JSON with run metadata.

Reports are small aggregates (a few dozen rows), so each is written as one
file; the computation behind them stays distributed.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyspark
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of the long-form profile and audit reports.
LONG_FORM_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType(), True),
        T.StructField("item", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
    ]
)

BOM = "\ufeff"


def report_csv_export(df: DataFrame, path: str, decimals: int = 6) -> None:
    """Write a headed CSV that spreadsheets open correctly, replacing ``path``.

    Floating-point columns are written with exactly ``decimals`` places; the
    first header name carries a UTF-8 byte-order mark, and quotes inside
    values are doubled.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            c = F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", c.cast("double")))
        cols.append(c.alias(f.name))
    out = df.select(*cols)
    first = out.columns[0]
    out = out.withColumnRenamed(first, BOM + first)
    (
        out.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def report_json_export(df: DataFrame, path: str, meta: Mapping[str, str]) -> None:
    """Write one JSON document: ``generated_at``, ``script``, ``input``, ``env``, ``results``.

    ``results`` holds the rows of ``df`` as objects.
    """
    env = f"spark {pyspark.__version__}"
    doc = df.agg(F.collect_list(F.struct(*df.columns)).alias("results")).select(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("generated_at"),
        F.lit(meta.get("script", "")).alias("script"),
        F.lit(meta.get("input", "")).alias("input"),
        F.lit(meta.get("env", env)).alias("env"),
        "results",
    )
    doc.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_report_results(spark: SparkSession, path: str, row_schema: T.StructType) -> DataFrame:
    """The ``results`` rows of a JSON report, typed by ``row_schema``."""
    schema = T.StructType(
        [
            T.StructField("generated_at", T.StringType(), True),
            T.StructField("script", T.StringType(), True),
            T.StructField("input", T.StringType(), True),
            T.StructField("env", T.StringType(), True),
            T.StructField("results", T.ArrayType(row_schema), True),
        ]
    )
    return spark.read.schema(schema).json(path).select(F.inline("results")).select(*row_schema.fieldNames())
