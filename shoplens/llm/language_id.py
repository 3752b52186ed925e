"""Language identification by compression.

Each language is a zstandard dictionary of plain text. A text is compressed
with every dictionary, and the language that makes it smallest wins. If the
runner-up comes close for a text of that size, the prediction is rejected. Text is taken in lower case
and compressed in short blocks, so that a long text keeps leaning on the
dictionary and not on itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import tables

UNKNOWN = "und"
LEVEL = 5
BLOCK = 4000
#: Margin, as a share of the compressed size, that a clear language exceeds. Of
#: labelled documents outside the dictionaries and the held-out fold, one in 200
#: of those predicted right stays below it, and so do most random strings and
#: texts whose language has no dictionary.
MIN_SHARE = 0.03


def fit_dictionaries(labelled: DataFrame, most_bytes: int = 120_000, documents: int = 400) -> dict[str, bytes]:
    """One dictionary per language from rows of ``(id, text, lang)``.

    The fit is bounded: each language gives whole texts in the order of their
    ids' hashes, as far as they fit into ``most_bytes`` and ``documents``. Texts
    above a tenth of that size are passed over, unless a language has no others;
    then its first one is the dictionary.
    """
    labelled = labelled.where("text is not null and lang is not null").select("id", "lang", "text", (F.octet_length("text") > most_bytes // 10).alias("long"))
    order = Window.partitionBy("lang").orderBy("long", F.xxhash64("id"), "id")
    taken = (F.col("n") <= documents) & (~F.col("long") | (F.col("n") == 1))
    chosen = labelled.drop("text").withColumn("n", F.row_number().over(order)).where(taken).select("id", "lang").distinct()
    rows = labelled.join(F.broadcast(chosen), ["id", "lang"]).withColumn("n", F.row_number().over(order.orderBy("long", F.xxhash64("id"), "id", "text"))).where(taken)
    found: dict[str, bytes] = {}
    for row in sorted(rows.select("lang", "n", "text").collect()):
        text = row.text.lower().encode() + b"\n"
        if row.lang not in found or len(found[row.lang]) + len(text) <= most_bytes:
            found[row.lang] = found.get(row.lang, b"") + text
    return found


class Classifier:
    """Compares a text's compressed sizes under all dictionaries."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.compressors = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            how = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=BLOCK, dict_size=len(content), write_content_size=False, write_dict_id=False
            )
            content.precompute_compress(compression_params=how)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=content, compression_params=how))

    def predict(self, text: bytes) -> tuple[str, int, float]:
        """The language, its margin in bytes and as a share of the compressed size; ties go to the first by name."""
        if not self.languages:
            return UNKNOWN, 0, 0.0
        blocks = [text[k : k + BLOCK] for k in range(0, len(text), BLOCK)]
        sizes = [sum(len(c.compress(block)) for block in blocks) for c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        margin = min((s for k, s in enumerate(sizes) if k != best), default=2 * sizes[best] + 64) - sizes[best]
        return self.languages[best], margin, margin / max(1, sizes[best])


def predictor(spark: SparkSession, dictionaries: dict[str, bytes], min_share: float = MIN_SHARE) -> Callable[[Column], Column]:
    """A function from a text column to a struct of ``lang_pred``, ``score`` and ``rejected``."""
    shared = spark.sparkContext.broadcast(dictionaries)

    def run(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        classifier = Classifier(shared.value)
        for texts, letters in parts:
            found = [
                classifier.predict(text.as_buffer().to_pybytes()) if letter else (UNKNOWN, 0, 0.0)
                for text, letter in zip(texts, letters.to_pylist(), strict=True)
            ]
            langs, scores, rejected = [x[0] for x in found], [1 - 2 ** (-x[1] / 2) for x in found], [x[1] == 0 or x[2] < min_share for x in found]
            columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    tables.small_batches(spark)
    predict = F.arrow_udf(run, "lang_pred string, score double, rejected boolean")
    return lambda text: predict(F.lower(text), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_share: float = MIN_SHARE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns the id column, ``lang_pred``, ``score`` and ``rejected``. The score
    is 0 at a tie, and every two bytes of margin halve what it lacks to 1. Ties
    are rejected, and margins under ``min_share`` of the compressed size.
    Texts that are null or have no letter are ``und`` with score 0, and
    rejected. Repeated rows are each predicted; other columns are ignored,
    whatever their names.
    """
    predict = predictor(docs.sparkSession, dictionaries, min_share)
    found = docs.select(F.col(id_column).cast("long").alias(id_column), predict(F.col(text_column)).alias("found"))
    return found.select(id_column, "found.*")


def in_held_out_fold(id_column: str) -> Column:
    """True for the third of all ids that no dictionary may learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all ``documents``, learned from two thirds of their labels."""
    docs = tables.read(spark, root, "documents")
    known = docs.where(~in_held_out_fold("doc_id")).select(F.col("doc_id").alias("id"), "text", "lang")
    found = identify(docs, fit_dictionaries(known))
    return found.select("doc_id", in_held_out_fold("doc_id").alias("held_out"), "lang_pred", "score", "rejected")


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language stays unclear: null texts, those without a letter, and narrow margins.

    Each row is judged by its own text, whatever its id.
    """
    predict = predictor(spark, fit_dictionaries(docs.select(F.col("doc_id").alias("id"), "text", "lang")))
    return docs.where(~predict(F.col("text"))["rejected"])
