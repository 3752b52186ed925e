"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node of ``links (a, b)``.

    ``root`` is the smallest node of the component. Alternates the large-star
    and small-star steps: each node passes its smallest neighbour on to the
    others, first to larger ones and then to smaller ones, until the links form
    one star per component. A node of high degree only takes part in grouped
    minima and in joins that can be split, never in a list of its neighbours.
    """
    a, b = F.col("a"), F.col("b")
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links, before = store(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("m"))
        large = both.where(b > a).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        links = store(small.union(least.select("a", F.col("m").alias("b"))).where(a != b).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(b.alias("node"), b.alias("root")).distinct()
    )
