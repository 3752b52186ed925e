"""Prepare a corpus for training: five stages from raw documents to packed sequences.

Each stage takes ``(spark, docs, root)`` and returns a table that is written and
read again before the next stage begins, so a run can resume after any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import jaccard_join, language_id, packing, quality, suffix_dedup, tables

STAGES = [
    ("language", language_id.keep_identified),
    ("quality", quality.keep_good),
    ("near_duplicates", jaccard_join.keep_one_per_group),
    ("repeated_passages", suffix_dedup.drop_repeated_passages),
    ("packing", packing.pack_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder ``root``."""
    docs = tables.read(spark, root, "documents")
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, root), name)
    return docs
