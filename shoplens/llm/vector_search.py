"""Nearest neighbours by inner product with an adaptive scan of dimensions.

Vectors are dealt into lists around centres. A query scans the lists whose
centres are nearest. Within a list, vectors are randomly rotated and scanned in
blocks of dimensions: the part of a distance seen so far estimates the whole,
and a hypothesis test drops a candidate as soon as it is unlikely to beat the
query's threshold. What remains is scored exactly on the original vectors.

A largest inner product is a smallest distance once every vector gets one more
dimension that brings it to a common length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import tables

BLOCKS = (0.25, 0.5, 0.75, 1.0)
LIST_ROWS = 20_000
QUERY_ROWS = 20_000


@dataclass
class Index:
    """What a bounded sample teaches: a rotation, list centres, and example vectors."""

    longest: float
    rotation: np.ndarray
    centres: np.ndarray
    sample: np.ndarray
    sample_ids: np.ndarray

    def rotate(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Extend vectors to the common length and rotate them; queries extend by zero."""
        extra = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(1)))
        return (np.concatenate([vectors, extra[:, None]], 1) @ self.rotation).astype(np.float32)


def usable(vector: Column) -> Column:
    """Not null or empty, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column]) if len(column) else np.zeros((0, 0))


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * (x @ y.T)


def fit(vectors: DataFrame, most: int = 10_000, seed: int = 11) -> Index:
    """Fit on a tenth of the vectors, ``most`` at most: those with the smallest id hashes.

    All vectors are indexed later. The number of lists follows the square root
    of the number of vectors, up to a tenth of the sample.
    """
    known = vectors.agg(F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("longest")).first()
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(min(most, -(-known.n // 10))).toPandas()
    sample, random = _matrix(rows["v"]), np.random.default_rng(seed)
    size = sample.shape[1] + 1
    index = Index(float(np.sqrt(known.longest or 0)), np.linalg.qr(random.normal(size=(size, size)))[0], None, sample, rows["id"].to_numpy())
    turned = index.rotate(sample) if len(sample) else np.zeros((1, size), np.float32)
    lists = max(1, min(int(known.n**0.5 / 4), len(turned) // 10))
    centres = turned[random.choice(len(turned), lists, replace=False)]
    for _ in range(8):
        nearest = _distances(turned, centres).argmin(1)
        for k in np.unique(nearest):
            centres[k] = turned[nearest == k].mean(0)
    index.centres = centres
    return index


def scan(query: np.ndarray, vectors: np.ndarray, limits: np.ndarray, doubt: float) -> np.ndarray:
    """Which rotated vectors may lie within each query's squared distance limit.

    After ``d`` of ``D`` dimensions, a candidate goes if its distance so far,
    times ``D / d``, exceeds the limit by a factor of ``(1 + doubt / sqrt(d)) ** 2``.
    """
    size, start = query.shape[1], 0
    alive, seen = np.ones((len(query), len(vectors)), bool), np.zeros((len(query), len(vectors)), np.float32)
    for share in BLOCKS:
        end = max(start + 1, round(size * share))
        if alive.mean() > 0.1:
            seen += _distances(query[:, start:end], vectors[:, start:end])
        else:  # few are left: no need to touch the rest
            i, j = np.nonzero(alive)
            for k in range(0, len(i), 200_000):
                a, b = i[k : k + 200_000], j[k : k + 200_000]
                seen[a, b] += ((query[a, start:end] - vectors[b, start:end]) ** 2).sum(1)
        slack = (1 + doubt / end**0.5) ** 2 if end < size else 1.0001
        alive &= seen * (size / end) <= limits[:, None] * slack + 1e-4
        start = end
        if end == size:
            break
    return alive


def nearest(vectors: DataFrame, queries: Column, k: int = 20, probes: float = 0.8, doubt: float = 2.1, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each row where ``queries`` holds, find the ``k`` others of largest inner product.

    ``probes`` is the share of lists that a query scans. Vectors without any
    structure need most of them; clustered ones far fewer. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller id. Rows
    with a null id, or a vector that is null, zero, not finite, or of another
    length than most vectors, take no part. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.where(F.col(id_column).isNotNull() & usable(vector)).select(F.col(id_column).cast("long").alias("id"), vector.alias("v"), queries.alias("asks"))
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("v") == (usual["size"] if usual else 0))
    # Of equal vectors, only the first k + 1 can be among anyone's nearest.
    copies = Window.partitionBy("v").orderBy("id")
    members = rows.select("id", "v").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "v")
    members = tables.store(members, "vectors")
    index = spark.sparkContext.broadcast(fit(members))
    lists = len(index.value.centres)
    probed = max(1, min(lists, round(lists * probes)))

    def place(parts):
        own = index.value
        for part in parts:
            if len(part):
                part["list"] = _distances(own.rotate(_matrix(part["v"])), own.centres).argmin(1).astype("int32")
                yield part[["id", "v", "list"]]

    placed = tables.store(members.mapInPandas(place, "id long, v array<double>, list int"), "lists")
    sizes = {r["list"]: -(-r["count"] // LIST_ROWS) for r in placed.groupBy("list").count().collect()}
    asked = -(-rows.where("asks").count() // QUERY_ROWS) or 1

    def best_of_sample(some: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The queries, their scores with the sample, and the order of its best ``k`` (fewer, if it is small)."""
        own, q = index.value, _matrix(some["v"])
        scores = (q @ own.sample.T) if len(own.sample) else np.zeros((len(q), 0))
        scores[some["id"].to_numpy()[:, None] == own.sample_ids] = -np.inf
        return q, scores, np.argsort(-scores, 1, kind="stable")[:, :k]

    def seeds(parts):
        """Each query's nearest in the sample."""
        own = index.value
        for part in parts:
            for k0 in range(0, len(part), 200):
                some = part.iloc[k0 : k0 + 200]
                q, scores, best = best_of_sample(some)
                exact = (own.sample[best] * q[:, None]).sum(2)
                found = pd.DataFrame({"query_id": np.repeat(some["id"].to_numpy(), best.shape[1]), "vec_id": own.sample_ids[best].ravel(), "score": exact.ravel()})
                yield found[np.isfinite(np.take_along_axis(scores, best, 1).ravel())]

    def probe(parts):
        """Queries with a limit from the sample, one row for each list to scan."""
        own = index.value
        for part in parts:
            for k0 in range(0, len(part), 200):
                some = part.iloc[k0 : k0 + 200]
                q, scores, best = best_of_sample(some)
                kth = scores[np.arange(len(q)), best[:, -1]] if best.shape[1] == k else np.full(len(q), -np.inf)
                near = np.argsort(_distances(own.rotate(q, query=True), own.centres), 1)[:, :probed]
                found = [(i, v, floor, c, s) for i, v, floor, cs in zip(some["id"], some["v"], kth, near, strict=True) for c in cs.tolist() for s in range(sizes.get(c, 0))]
                yield pd.DataFrame(found, columns=["id", "v", "floor", "list", "part"])

    def search(query: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        own, found = index.value, []
        if len(query) and len(part):
            part = part.sort_values("id")
            ids, x = part["id"].to_numpy(), _matrix(part["v"])
            turned = own.rotate(x)
            for k0 in range(0, len(query), 200):
                some = query.iloc[k0 : k0 + 200]
                q, floor = _matrix(some["v"]), some["floor"].to_numpy()
                limits = np.where(np.isfinite(floor), own.longest**2 + (q**2).sum(1) - 2 * np.where(np.isfinite(floor), floor, 0), np.inf)
                alive = scan(own.rotate(q, query=True), turned, limits, doubt)
                for i, (name, row) in enumerate(zip(some["id"], alive, strict=True)):
                    left = np.flatnonzero(row & (ids != name))
                    scores = (x[left] * q[i]).sum(1)
                    best = np.argsort(-scores, kind="stable")[:k]
                    found.append(pd.DataFrame({"query_id": name, "vec_id": ids[left[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})

    tables.small_batches(spark)
    count = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("list")] if sizes else F.lit(1)
    block = F.pmod(F.xxhash64("id"), F.lit(asked)).cast("int")
    asks = rows.where("asks").select("id", "v").mapInPandas(probe, "id long, v array<double>, floor double, list int, part int").withColumn("block", block)
    parts = placed.withColumn("part", F.pmod(F.xxhash64("id"), count).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(asked - 1))))
    keys = ["list", "part", "block"]
    found = asks.groupBy(*keys).cogroup(parts.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    found = tables.store(found, "found")
    # A query whose lists hold fewer than k takes the rest from the sample.
    full = found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= k)
    short = rows.where("asks").select("id", "v").join(full, "id", "left_anti")
    found = found.union(short.mapInPandas(seeds, "query_id long, vec_id long, score double"))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth id."""
    return nearest(tables.read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
