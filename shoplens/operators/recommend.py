"""Products bought together, counted by common buyers.

Every buyer adds one to each pair of their products, so a buyer's share of the
work grows with the square of their basket. Two things keep it bearable:

- The few buyers of very many products never form pairs. Each product notes in
  the bits of one number which of them bought it. Only as many different notes
  exist as there are subsets of these buyers, so the best partners are found once
  per note, not once per product.
- The baskets of all others are cut into blocks, and pairs form between blocks,
  so that no basket fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio
from shoplens.session import cut_lineage

BLOCK_PRODUCTS = 200


def _rank(common: str | Column, buyers: str, product: str) -> list[Column]:
    """Most common buyers first, then the less popular product, then the lower id."""
    return [F.desc(common), F.col(buyers).asc(), F.col(product).asc()]


def _basket_pairs(owned: DataFrame) -> DataFrame:
    """``(product_id, other_product_id, common)`` in both directions, for pairs that share a buyer."""
    sizes = owned.groupBy("user_id").agg(F.ceil(F.count("*") / BLOCK_PRODUCTS).cast("int").alias("blocks"))
    dealt = owned.join(sizes.where("blocks > 1"), "user_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    blocks = dealt.groupBy("user_id", block.alias("block")).agg(F.collect_list("product_id").alias("others"))
    each = dealt.select("user_id", "product_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = each.join(blocks, ["user_id", "block"]).select("product_id", F.explode("others").alias("other_product_id"))
    pairs = pairs.where("product_id < other_product_id").groupBy("product_id", "other_product_id").agg(F.count("*").alias("common"))
    return pairs.select(F.explode(F.array(
        F.struct("product_id", "other_product_id", "common"),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"), "common"),
    )).alias("p")).select("p.*")


def _note_partners(products: DataFrame, top_n: int) -> DataFrame:
    """For each note in use, the ``top_n + 1`` products that share most of its buyers.

    One more than asked for, since a product is not its own partner. There are at
    most as many notes as subsets of the wide buyers.
    """
    within = Window.partitionBy("note").orderBy("buyers", "product_id")
    best = products.where("note > 0").withColumn("r", F.row_number().over(within)).where(F.col("r") <= top_n + 1)
    notes = products.where("note > 0").select(F.col("note").alias("own")).distinct()
    shared = F.bit_count(F.col("own").bitwiseAND(F.col("note")))
    partners = notes.join(best, F.col("own").bitwiseAND(F.col("note")) > 0).withColumn("shared", shared)
    order = Window.partitionBy("own").orderBy(*_rank("shared", "buyers", "product_id"))
    return partners.withColumn("r", F.row_number().over(order)).where(F.col("r") <= top_n + 1).select(F.col("own").alias("note"), F.col("product_id").alias("other_product_id"))


def also_bought(ev: DataFrame, top_n: int = 10, wide_buyers: int = 8, wide_products: int = 1000) -> DataFrame:
    """For each product, the ``top_n`` others that most of its buyers also bought.

    ``product_id, rank, other_product_id, common_buyers, share, lift``. Buyers are
    the distinct known users of a product's purchase rows. ``share`` is the part
    of the product's buyers who bought the other; ``lift`` compares it with the
    part of all buyers who did. Ties go to the product with fewer buyers, then to
    the lower id. Up to ``wide_buyers`` users (at most 16) with ``wide_products``
    products or more are counted without forming pairs; the result is the same.
    """
    if not 0 <= wide_buyers <= 16:
        raise ValueError("wide_buyers must be 0 to 16: each doubles the number of possible notes")
    known = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("event_type") == "purchase")
    owned = cut_lineage(ev.where(known).select("user_id", "product_id").distinct())
    baskets = owned.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") >= wide_products)
    wide = [r["user_id"] for r in baskets.orderBy(F.desc("n"), "user_id").limit(wide_buyers).collect()]
    bit = F.lit(0)
    for k, user in enumerate(wide):
        bit = F.when(F.col("user_id") == user, F.lit(1 << k)).otherwise(bit)
    products = cut_lineage(owned.groupBy("product_id").agg(F.count("*").alias("buyers"), F.sum(bit).cast("long").alias("note")))

    pairs = _basket_pairs(owned.where(~F.col("user_id").isin(wide)) if wide else owned)
    if wide:
        noted = products.join(_note_partners(products, top_n), "note").where("product_id != other_product_id")
        pairs = pairs.unionByName(noted.select("product_id", "other_product_id", F.lit(0).cast("long").alias("common")))
        pairs = pairs.groupBy("product_id", "other_product_id").agg(F.sum("common").alias("common"))
    other = products.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"), F.col("note").alias("other_note"))
    pairs = pairs.join(other, "other_product_id").join(products, "product_id")
    pairs = pairs.withColumn("common_buyers", F.col("common") + F.bit_count(F.col("note").bitwiseAND(F.col("other_note"))))
    order = Window.partitionBy("product_id").orderBy(*_rank("common_buyers", "other_buyers", "other_product_id"))
    top = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    everyone = owned.agg(F.count_distinct("user_id")).scalar()
    share = ratio("common_buyers", "buyers")
    return top.select("product_id", "rank", "other_product_id", "common_buyers", share.alias("share"), ratio(share, ratio("other_buyers", everyone)).alias("lift"))
