"""Hard negatives for contrastive training, by exact integer inner products.

Components become integers. To score many candidates cheaply, the components of
several candidates are biased to be non-negative and packed into separated fields
of one 64-bit integer (a Kronecker substitution). One multiplication by an
anchor's component then serves them all, and the sum over the components holds
every candidate's product in its own field, from which the exact score is read.

Anchors are held against all rows in blocks of bounded size, twice: first for the
positives, then for the negatives whose scores lie just below each positive's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import tables

PART_ROWS = 10_000
BLOCK_ANCHORS = 20_000
LONGEST = 2.0**55  # largest sum of squares: 100 times any score still fits in 64 bits


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products of two int64 matrices, one row for each anchor.

    As many rows share an integer as there are fields wide enough for the
    largest biased sum. Without room for two, the arithmetic modulo 2**64 is
    exact for every product that fits in 64 bits.
    """
    if not (anchors.size and rows.size):
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = int(anchors.min()), int(rows.min())
    a, r = (anchors - low_a).astype(np.uint64), (rows - low_r).astype(np.uint64)
    largest = int(r.max()) * int(max(map(sum, a.tolist())))
    width = max(1, largest.bit_length())
    fields = max(1, 64 // width)
    each = -(-len(r) // fields)
    padded = np.zeros((fields * each, r.shape[1]), np.uint64)
    padded[: len(r)] = r
    wide = np.zeros((each, r.shape[1]), np.uint64)
    for k in range(fields):
        wide |= padded[k * each : (k + 1) * each] << np.uint64(k * width)
    sums = np.einsum("rd,ad->ar", wide, a)
    mask = np.uint64((1 << width) - 1 if fields > 1 else (1 << 64) - 1)
    products = np.concatenate([(sums >> np.uint64(k * width)) & mask for k in range(fields)], 1)[:, : len(r)].view(np.int64)
    # (a + low_a) * (r + low_r), summed over the components
    return products + low_r * a.sum(1).view(np.int64)[:, None] + low_a * r.sum(1).view(np.int64) + a.shape[1] * low_a * low_r


def _matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Integer lists as matrices of one width; missing components are zero."""
    lists = [c.combine_chunks() for c in columns]
    sizes = [np.diff(x.offsets.to_numpy()) for x in lists]
    width, made = max([1, *(int(s.max()) for s in sizes if len(s))]), []
    for x, size in zip(lists, sizes, strict=True):
        matrix = np.zeros((len(x), width), np.int64)
        matrix[np.arange(width) < size[:, None]] = x.flatten().to_numpy()
        made.append(matrix)
    return made


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, highest first and equal ones in order."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        some = np.arange(len(scores))
    return some[np.argsort(-scores[some], kind="stable")[:k]]


def _find_positives(k: int):
    """Each anchor's best other rows of its own label in one part."""

    def run(anchors: pa.Table, part: pa.Table) -> pa.Table:
        found = [np.zeros((0, 3), np.int64)]
        if anchors.num_rows and part.num_rows:
            part = part.sort_by("id")
            a, r = _matrices(anchors["v"], part["v"])
            names, kinds = anchors["id"].to_numpy(), anchors["kind"].to_numpy()
            ids, labels = part["id"].to_numpy(), part["kind"].to_numpy()
            for kind in np.unique(kinds):
                same, rows = np.flatnonzero(kinds == kind), np.flatnonzero(labels == kind)
                for start in range(0, len(same), 200):
                    some = same[start : start + 200]
                    for name, scores in zip(names[some], packed_products(a[some], r[rows]), strict=True):
                        others = np.flatnonzero(ids[rows] != name)
                        best = others[_best(scores[others], k)]
                        found.append(np.stack([np.full(len(best), name), ids[rows[best]], scores[best]], 1))
        return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score"], np.concatenate(found).T, strict=True)))

    return run


def _find_negatives(k: int, percent: int):
    """For each anchor and positive, the best rows of other labels in one part that score close below it."""

    def run(anchors: pa.Table, part: pa.Table) -> pa.Table:
        found = [np.zeros((0, 5), np.int64)]
        if anchors.num_rows and part.num_rows:
            part = part.sort_by("id")
            a, r = _matrices(anchors["v"], part["v"])
            names, kinds, positives = anchors["id"].to_numpy(), anchors["kind"].to_numpy(), anchors["positives"].to_pylist()
            ids, labels = part["id"].to_numpy(), part["kind"].to_numpy()
            for start in range(0, len(a), 200):
                for i, scores in enumerate(packed_products(a[start : start + 200], r), start):
                    limits = [p["positive_score"] for p in positives[i]]
                    near = np.flatnonzero((labels != kinds[i]) & (scores <= max(limits)) & (100 * scores >= percent * min(limits)))
                    near = near[np.argsort(-scores[near], kind="stable")]
                    falling = -scores[near]
                    for p in positives[i]:
                        score = p["positive_score"]
                        begin = np.searchsorted(falling, -score)
                        best = near[begin : begin + k]
                        best = best[100 * scores[best] >= percent * score]
                        fixed = np.full((len(best), 3), [names[i], p["positive_id"], score])
                        found.append(np.concatenate([fixed, np.stack([ids[best], scores[best]], 1)], 1))
        return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], np.concatenate(found).T, strict=True)))

    return run


def _first(found: DataFrame, keys: list[str], what: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{what}_score"), f"{what}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: float = 256,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """For each row where ``anchors`` holds, find rows of other labels that are almost as near as its own.

    Scores are inner products of the components times ``scale``, rounded down.
    An anchor's positives are the ``positives`` best other rows of its label. For
    each, up to ``negatives`` rows of other labels are returned that score at
    most as high and at least ``percent`` per cent of it, best first, ties to the
    smaller id: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector, a null or non-finite component, or a
    sum of squares (after scaling) of 2**55 or more take no part. Of rows that
    share an id, the least by label and vector counts. Shorter vectors count as
    filled up with zeros. Other columns are ignored.
    """
    tables.small_batches(vectors.sparkSession)
    scaled = F.transform(F.col(vector_column).cast("array<double>"), lambda x: x * scale)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), scaled.alias("v"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    length = F.aggregate("v", F.lit(0.0), lambda n, x: n + x * x)  # null, NaN or infinite with any such component
    rows = rows.where("id is not null and label is not null").where(length < LONGEST)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row"))
    rows = rows.select("id", F.xxhash64("row.label").alias("kind"), F.transform("row.v", lambda x: F.floor(x)).alias("v"), "row.asks")
    rows = tables.store(rows, "rows")

    counts = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors")).first()
    parts, blocks = (max(1, -(-n // most)) for n, most in ((counts["rows"], PART_ROWS), (counts["anchors"], BLOCK_ANCHORS)))
    deal = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    pool = rows.select("id", "kind", "v", deal("id", parts).alias("part"), each(blocks).alias("block")).groupBy("part", "block")
    own = [F.col(c).alias(c) for c in ("id", "kind", "v")]  # other columns than the pool's, for Spark
    asks = rows.where("asks").select(*own, deal("id", blocks).alias("block"))

    near = asks.withColumn("part", each(parts)).groupBy("part", "block").cogroup(pool)
    near = near.applyInArrow(_find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id"))
    near = tables.store(near.agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")

    asks = asks.join(near, "id").select(*own, "positives", "block", each(parts).alias("part")).groupBy("part", "block").cogroup(pool)
    kinds = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = asks.applyInArrow(_find_negatives(negatives, percent), kinds)
    return _first(found, ["anchor_id", "positive_id"], "negative", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
