"""Quality grades by ordinal regression on hashed text features.

One weight per hashed feature gives a text a single score. Ordered thresholds
cut the score line into grades: the chance of a grade of at most ``k`` is
``sigmoid(threshold[k] - score)`` (the cumulative-link, or proportional-odds,
model). All grades share the weights, so a rare grade learns from the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables
from shoplens.llm.words import text_features

CELLS = 1 << 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class OrdinalModel:
    """Weights for the hashed features and ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Per text, the chances that its grade is over 0, over 1, and so on."""
        return 1 - _sigmoid(self.thresholds - scores[:, None])


PSEUDO_COUNT = 10.0


def telling(features: list[np.ndarray], grades: np.ndarray, levels: int) -> np.ndarray:
    """How much each feature tells: the log ratio of its shares below and above a threshold, at the best one.

    A few pseudo-documents with the feature, dealt to both sides by their size,
    keep rare features near 0.
    """
    value = np.zeros(CELLS)
    for k in range(levels):
        logs = []
        for side in (grades <= k, grades > k):
            cells = [f for f, mine in zip(features, side, strict=True) if mine]
            count = np.bincount(np.concatenate(cells), minlength=CELLS) if cells else np.zeros(CELLS)
            size = max(len(cells), 1)
            logs.append(np.log((count + PSEUDO_COUNT * size / max(len(features), 1)) / size))
        value = np.maximum(value, np.abs(logs[0] - logs[1]))
    return value


def fit(features: list[np.ndarray], grades: np.ndarray, epochs: int = 12, rate: float = 0.15, decay: float = 2e-4, seed: int = 5) -> OrdinalModel:
    """Fit by adaptive gradient steps on small batches.

    ``grades`` are 0, 1, ... without gaps. A threshold's distance to the one
    below is kept positive, so the grades stay in order.
    """
    levels = max(1, int(grades.max(initial=0)))
    weights, thresholds = np.zeros(CELLS), np.linspace(-1, 1, levels) if levels > 1 else np.zeros(1)
    seen, seen_thresholds = np.full(CELLS, 1e-3), np.full(levels, 1e-3)
    sizes, value = np.array([len(f) for f in features]), telling(features, grades, levels)
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(features)), max(1, len(features) // 64)):
            if len(batch) == 0:
                continue
            cells = np.concatenate([features[k] for k in batch])
            row = np.repeat(np.arange(len(batch)), sizes[batch])
            scores = np.bincount(row, weights[cells] * value[cells], len(batch))
            edges = np.concatenate([np.full((len(batch), 1), -np.inf), thresholds - scores[:, None], np.full((len(batch), 1), np.inf)], 1)
            below = _sigmoid(edges)
            slope = below * (1 - below)
            k, at = grades[batch], np.arange(len(batch))
            chance = np.maximum(below[at, k + 1] - below[at, k], 1e-9)
            slant = (slope[at, k + 1] - slope[at, k]) / chance  # of the loss, by the score
            step, inverse = np.unique(cells, return_inverse=True)
            gradient = value[step] * np.bincount(inverse, slant[row], len(step)) / len(batch) + decay * weights[step]
            seen[step] += gradient**2
            weights[step] -= rate * gradient / np.sqrt(seen[step])
            move = np.zeros(levels + 2)
            np.add.at(move, k + 1, -slope[at, k + 1] / chance)
            np.add.at(move, k, slope[at, k] / chance)
            move = move[1:-1] / len(batch)
            seen_thresholds += move**2
            thresholds = np.maximum.accumulate(thresholds - rate * move / np.sqrt(seen_thresholds) + 0) + np.arange(levels) * 1e-6
    return OrdinalModel((weights * value).astype(np.float32), thresholds)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [f.tobytes() for _, f in text_features(batch.column(1), CELLS)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["grade", "features"])


def fit_on_sample(docs: DataFrame, ratings: DataFrame, most: int = 10_000) -> OrdinalModel:
    """Fit on at most ``most`` rated documents.

    ``docs`` has ``doc_id`` and ``text``, ``ratings`` has ``doc_id`` and
    ``grade``. The sample is that of the smallest id hashes; its features, a few
    kilobytes a document, are gathered for the fit.
    """
    tables.small_batches(docs.sparkSession)
    chosen = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most)
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
    rows = rated.mapInArrow(_features, "grade int, features binary").limit(most).toArrow()
    features = [np.frombuffer(x.as_buffer(), np.int32) for x in rows.column("features")]
    order = sorted(range(len(features)), key=lambda k: features[k].tobytes()[:64])
    grades = rows.column("grade").to_numpy().astype(int)
    return fit([features[k] for k in order], grades[order])


def grader(spark: SparkSession, model: OrdinalModel) -> Callable[[Column], Column]:
    """A function from a text column to a struct of ``expected_grade`` and ``top_chance``."""
    shared = spark.sparkContext.broadcast(model)

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in parts:
            scores = np.array([model.weights[f].sum(dtype=np.float64) for _, f in text_features(texts, CELLS)])
            above = model.above(scores)
            yield pa.StructArray.from_arrays([pa.array(above.sum(1)), pa.array(above[:, -1])], ["expected_grade", "top_chance"])

    tables.small_batches(spark)
    return F.arrow_udf(run, "expected_grade double, top_chance double")


def grade(docs: DataFrame, model: OrdinalModel, least_chance: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Grade every whole text.

    Returns the id column, ``expected_grade``, ``top_chance`` (of the highest
    grade) and ``selected`` (``top_chance >= least_chance``). A null text is
    graded as an empty one; repeated rows are each graded. Other columns are
    ignored, whatever their names.
    """
    found = docs.select(F.col(id_column).cast("long").alias(id_column), grader(docs.sparkSession, model)(F.col(text_column)).alias("found"))
    return found.select(id_column, "found.*", (F.col("found.top_chance") >= least_chance).alias("selected"))


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 toxic, 1 harmless but poor, 2 good."""
    good = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, 1 + F.col("quality"))
    return labels.select("doc_id", good.alias("grade"))


def _model(spark: SparkSession, docs: DataFrame, root: str) -> OrdinalModel:
    return fit_on_sample(docs, label_grades(tables.read(spark, root, "labels")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Grades of all ``documents``, learned from ``labels``."""
    docs = tables.read(spark, root, "documents")
    return grade(docs, _model(spark, docs, root))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are likelier than not of the top grade, each judged by its own text."""
    return docs.where(grader(spark, _model(spark, docs, root))(F.col("text"))["top_chance"] >= 0.5)
