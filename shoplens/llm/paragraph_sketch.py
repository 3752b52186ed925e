"""Document fingerprints as invertible Bloom lookup tables of paragraph digests.

A sketch has a few rows of cells. Every paragraph digest goes into one cell of
each row; a cell keeps how many digests it holds, their XOR, and the XOR of
their check values. Subtracting the sketches of two texts cancels what they
share. A cell left with a single digest gives it away; taking that digest out of
its other cells uncovers more, until every differing digest is known. If cells
stay stuck, sketches of twice the size follow. All of it is column expressions.

A paragraph is a line. A long line is also cut after a sentence that ends past
its 200th character, so that texts of few lines can be alike in part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import tables

ROWS = 4
FIRST_WIDTH = 4
WIDTH = 7
PART = 8
DOUBLINGS = 12
_PARAGRAPH = r"[^\n]{200,}?[.!?](?=\s)|[^\n]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs."""
    paragraphs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(paragraphs, lambda p: F.xxhash64(p)))


def _belongs(digest: Column, cell: Column, width: int | Column) -> Column:
    """Whether a digest goes into a cell: each row takes other bits of it."""
    return F.pmod(F.call_function("shiftright", digest, cell["bits"]), F.lit(width) if isinstance(width, int) else width) == cell["place"]


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(-1))


def _combine(cell: Column, n: Column, keys: Column, checks: Column) -> Column:
    return F.struct(
        cell["bits"].alias("bits"), cell["place"].alias("place"), n.alias("n"),
        cell["keys"].bitwiseXOR(keys).alias("keys"), cell["checks"].bitwiseXOR(checks).alias("checks"),
    )


def _empty(width: int | Column) -> Column:
    """Cells without digests, row by row."""
    if isinstance(width, int):
        cells = [f"struct({15 * row} as bits, {place}L as place, 0 as n, 0L as keys, 0L as checks)" for row in range(ROWS) for place in range(width)]
        return F.expr(f"array({', '.join(cells)})")
    zero, none = F.lit(0).cast("long"), F.lit(0)
    cell = lambda k: F.struct((F.floor(k / width) * 15).cast("int").alias("bits"), (k % width).alias("place"), none.alias("n"), zero.alias("keys"), zero.alias("checks"))
    return F.transform(F.sequence(zero, ROWS * width - 1), cell)


def sketch(items: Column, width: int | Column) -> Column:
    """The cells of some digests, with ``n`` digests each and the XOR of their ``keys`` and ``checks``."""

    def fill(cell: Column) -> Column:
        own = F.filter(items, lambda x: _belongs(x, cell, width))
        return F.aggregate(own, cell, lambda c, x: _combine(c, c["n"] + 1, x, _check(x)))

    return F.transform(_empty(width), fill)


def subtract(a: Column, b: Column) -> Column:
    """Cells of what is in one sketch only; ``n`` tells in which."""
    return F.zip_with(a, b, lambda x, y: _combine(x, x["n"] - y["n"], y["keys"], y["checks"]))


def peel(cells: Column, width: int | Column, rounds: int = 8) -> Column:
    """The differing digests, or null if cells stay stuck."""

    def step(state: Column, _: Column) -> Column:
        alone = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["checks"] == _check(c["keys"])))
        alone = F.transform(alone, lambda c: F.struct(c["n"].alias("n"), c["keys"].alias("keys"), c["checks"].alias("checks")))

        def take_out(found: Column) -> Column:
            def without(cell: Column) -> Column:
                own = F.filter(found, lambda x: _belongs(x["keys"], cell, width))
                return F.aggregate(own, cell, lambda c, x: _combine(c, c["n"] - x["n"], x["keys"], x["checks"]))

            rest = F.transform(state["cells"], without)
            return F.struct(rest.alias("cells"), F.concat(state["found"], F.transform(found, lambda x: x["keys"])).alias("found"))

        return _let(F.array_distinct(alone), lambda found: F.when(F.size(found) == 0, state).otherwise(take_out(found)))

    start = F.struct(cells.alias("cells"), F.array().cast("array<long>").alias("found"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, step)
    return _let(done, lambda s: F.when(~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["keys"] != 0)), s["found"]))


def _by_parts(a: Column, b: Column) -> Column:
    """The differing digests, from one sketch for every few digests.

    Sorting puts the digests of a part side by side. A part whose cells stay
    stuck gets sketches of twice the size, and again, until they come apart.
    """
    parts = F.greatest(F.lit(1), F.ceil((F.size(a) + F.size(b)) / PART).cast("int"))

    def dealt(items: Column, first: bool) -> Column:
        return F.transform(items, lambda x: F.struct(F.pmod(F.xxhash64(x), parts).alias("part"), F.lit(first).alias("first"), x.alias("x")))

    def of_part(own: Column) -> Column:
        side = lambda first: F.transform(F.filter(own, lambda r: r["first"] == F.lit(first)), lambda r: r["x"])

        def recover(pair: Column) -> Column:
            at = lambda width: peel(subtract(sketch(pair["x"], width), sketch(pair["y"], width)), width)
            widths = F.transform(F.sequence(F.lit(1), F.lit(DOUBLINGS)), lambda k: (F.pow(F.lit(2), k) * WIDTH + 1).cast("long"))
            return F.coalesce(at(WIDTH), F.aggregate(widths, F.lit(None).cast("array<long>"), lambda found, width: F.coalesce(found, at(width))))

        return _let(F.struct(side(True).alias("x"), side(False).alias("y")), recover)

    def split(rows: Column) -> Column:
        begins = F.transform(rows, lambda r, i: F.when(r["part"].eqNullSafe(F.get(rows, i - 1)["part"]), -1).otherwise(i))
        part = lambda begins: F.transform(begins, lambda i, k: of_part(F.slice(rows, i + 1, F.coalesce(F.get(begins, k + 1), F.size(rows)) - i)))
        return F.flatten(_let(F.filter(begins, lambda i: i >= 0), part))

    return _let(F.array_sort(F.concat(dealt(a, True), dealt(b, False))), split)


def differing(a: Column, b: Column, first_a: Column, first_b: Column) -> Column:
    """The digests that only one side has: from the two small sketches, or else from larger ones."""
    return F.coalesce(peel(subtract(first_a, first_b), FIRST_WIDTH), _by_parts(a, b))


def differing_paragraphs(a: Column, b: Column) -> Column:
    """The digests of paragraphs that only one of two texts has, recovered from their sketches."""
    sides = F.struct(digests(a).alias("a"), digests(b).alias("b"))
    return _let(sides, lambda s: differing(s["a"], s["b"], sketch(s["a"], FIRST_WIDTH), sketch(s["b"], FIRST_WIDTH)))


def likeness(a: Column, b: Column, only_one: Column) -> Column:
    """Shared share of all digests of two sides, given those that only one has; two empty sides are alike."""
    total, different = F.size(a) + F.size(b), F.size(only_one)
    return F.when(total == 0, 1.0).otherwise((total - different) / (total + different))


def as_text(cells: Column) -> Column:
    """A sketch as text: the count and the XOR of keys of each cell, in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws("-", F.hex(c["n"].cast("long")), F.hex(c["keys"]))), ".")


def with_next(docs: DataFrame, buckets: int) -> DataFrame:
    """Add to ``(id, text)`` the text of the next id as ``next``; the last id gets the first.

    Ids are cut into ranges of about equal size, and a text's successor is
    sought within its range. Only the first text of each range goes elsewhere.
    """
    cuts = docs.agg(F.percentile_approx("id", [k / buckets for k in range(1, buckets)], 100 * buckets)).first()[0] if buckets > 1 else []
    cuts = sorted(set(cuts or []))
    bucket = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col("id"))) if cuts else F.lit(0)
    order = [F.asc_nulls_first("id"), F.xxhash64("text")]
    docs = docs.withColumn("bucket", F.coalesce(bucket, F.lit(0)))
    firsts = docs.groupBy("bucket").agg(F.min_by("text", F.struct(F.coalesce("id", F.lit(-(1 << 63))), F.xxhash64("text"))).alias("after"))
    filled = sorted(r.bucket for r in docs.select("bucket").distinct().collect())
    before = dict(zip(filled, [*filled[-1:], *filled[:-1]], strict=True)) or {0: 0}
    firsts = firsts.withColumn("bucket", F.create_map(*[F.lit(b) for pair in before.items() for b in pair])[F.col("bucket")])
    docs = docs.withColumn("next", F.lead(F.coalesce("text", F.lit(""))).over(Window.partitionBy("bucket").orderBy(*order)))
    return docs.join(firsts, "bucket", "left").withColumn("next", F.coalesce("next", "after", F.lit(""))).drop("after", "bucket")


def edited_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every whole text, an edited version of it, and compare.

    The edited text has its last half replaced by as much of the start of the
    next document. Returns the id column, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the text to the
    edited one (``near_edited``) and to the next document (``near_next``), and
    ``changed``, the digests of paragraphs that the edit added or removed. Null
    texts are empty. A null id comes first; rows with equal ids are ordered by
    a hash of their text. Other columns are ignored, whatever their names.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    docs = with_next(docs, parts)
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next", F.lit(1), half))
    docs = docs.select("id", size.cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"), digests(F.col("text")).alias("a"), digests(edited).alias("e"), digests(F.col("next")).alias("x"))
    rows = docs.withColumns({f"{c}_sketch": sketch(F.col(c), FIRST_WIDTH) for c in "aex"})
    apart = {name: differing(F.col("a"), F.col(c), F.col("a_sketch"), F.col(f"{c}_sketch")) for name, c in (("changed", "e"), ("other", "x"))}
    return rows.withColumns(apart).select(
        F.col("id").alias(id_column), "n_chars", "edited_sha256", as_text(F.col("a_sketch")).alias("fingerprint"), as_text(F.col("e_sketch")).alias("edited_fingerprint"),
        likeness(F.col("a"), F.col("e"), F.col("changed")).alias("near_edited"), likeness(F.col("a"), F.col("x"), F.col("other")).alias("near_next"), "changed",
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all ``documents``."""
    return edited_fingerprints(tables.read(spark, root, "documents"))
