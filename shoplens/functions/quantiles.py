"""Approximate and exact quantiles that scale with the data.

Quantile q of n values is the smallest value with at least q * n of them at
or below it. The approximate form is Spark's mergeable sketch. The exact form
uses the sketch only to bracket each answer in a narrow band of values, then
counts exactly: rows below each band come from one conditional aggregate and
rows inside it are ranked, so no task ever holds more than the band.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import col_or_name, known_number

# Default sketch accuracy: rank error at most n / 10,000 (a tenth of the
# 0.001 tolerance reports are held to).
APPROX_ACCURACY = 10_000

# Accuracy of the sketch that brackets exact quantiles; bands then hold
# about 6 / BRACKET_ACCURACY of the rows.
BRACKET_ACCURACY = 100_000


def approx_quantiles(x: Column | str, probs: Sequence[float], accuracy: int = APPROX_ACCURACY) -> Column:
    """Array of approximate quantiles of a column, NaN ignored (an aggregate)."""
    v = col_or_name(x)
    return F.percentile_approx(F.when(~F.isnan(v.cast("double")), v.cast("double")), list(probs), accuracy)


def exact_quantiles(df: DataFrame, x: str, probs: Sequence[float], accuracy: int = BRACKET_ACCURACY) -> DataFrame:
    """One row, column ``quantiles``: exact quantiles of ``x`` at ``probs``.

    NULL and NaN are ignored; an empty input gives NULL entries.
    """
    return exact_quantiles_by_column(df, [x], probs, accuracy).select(F.col(x).alias("quantiles"))


def exact_quantiles_by_column(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = BRACKET_ACCURACY, eager: bool = False) -> DataFrame:
    """One row with, per column of ``cols``, the array of its exact quantiles at ``probs``.

    All columns share three passes over ``df``: one sketch aggregate that
    brackets every answer in a narrow band of values, one aggregate that
    counts the rows below each band, and one pass that ranks only the rows
    inside the bands (a window partitioned by column and quantile). The first
    two are scalar subqueries, so everything stays lazy and nothing but the
    final row reaches the driver.
    """
    cols = list(cols)
    probs = [float(q) for q in probs]
    m, k = len(probs), len(cols)
    vals = df.select(
        *[F.when(known_number(F.col(c).cast("double")), F.col(c).cast("double")).alias(f"v{j}") for j, c in enumerate(cols)]
    )

    eps = 3.0 / accuracy
    edges = [max(0.0, q - eps) for q in probs] + [min(1.0, q + eps) for q in probs]
    edge_values = vals.agg(F.array(*[F.percentile_approx(f"v{j}", edges, accuracy) for j in range(k)]))
    if eager:
        known = edge_values.first()[0]
        sketch = [[F.lit(x).cast("double") for x in (values or [None] * len(edges))] for values in known]
    else:
        sketch = edge_values.scalar()

    def lo(j: int, i: int) -> Column:
        return sketch[j][i]

    def hi(j: int, i: int) -> Column:
        return sketch[j][m + i]

    # Rows below each band, per column and quantile, then the known rows per column.
    counted = vals.agg(
        F.array(*[F.count_if(F.col(f"v{j}") < lo(j, i)) for j in range(k) for i in range(m)]).alias("below"),
        F.array(*[F.count(f"v{j}") for j in range(k)]).alias("totals"),
    )
    if eager:
        below, totals = (F.array(*[F.lit(n).cast("long") for n in numbers]) for numbers in counted.first())
    else:
        below, totals = counted.select("below").scalar(), counted.select("totals").scalar()

    # Subqueries cannot appear inside lambdas, so the band edges become
    # columns first; each row then lands in every band that contains it.
    cells = [(j, i) for j in range(k) for i in range(m)]
    bands = vals.select(
        *[F.col(f"v{j}") for j in range(k)],
        F.array(*[F.struct(F.lit(j).alias("j"), F.lit(i).alias("i"), lo(j, i).alias("lo"), hi(j, i).alias("hi")) for j, i in cells]).alias("b"),
    )
    values = F.array(*[F.col(f"v{j}") for j in range(k)])
    in_band = bands.select(values.alias("vs"), F.explode("b").alias("b")).select(
        "b.j", "b.i", F.get(F.col("vs"), F.col("b.j")).alias("v"), "b.lo", "b.hi"
    ).where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
    weights = in_band.groupBy("j", "i", "v").agg(F.count(F.lit(1)).alias("w"))
    w = Window.partitionBy("j", "i").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = weights.withColumn("cum", F.sum("w").over(w) + F.get(below, F.col("j") * m + F.col("i")))

    # cum >= q * n, tested in exact integer arithmetic: cum * den >= num * n.
    fracs = [Fraction(q).limit_denominator(1_000_000) for q in probs]
    num = F.array(*[F.lit(f.numerator) for f in fracs])
    den = F.array(*[F.lit(f.denominator) for f in fracs])
    target = F.get(num, F.col("i")).cast("decimal(38,0)") * F.get(totals, F.col("j"))
    scale = F.get(den, F.col("i"))
    below_band = F.get(below, F.col("j") * m + F.col("i")).cast("decimal(38,0)")
    per_cell = ranked.groupBy("j", "i").agg(
        F.min(F.when(F.col("cum").cast("decimal(38,0)") * scale >= target, F.col("v"))).alias("v"),
        # Exact only if the band holds the answer: fewer than q * n rows below
        # it, and a band row reaching q * n. Every cell with rows has its band
        # here, since the lower edge is itself a value of the data.
        F.max((below_band * scale >= target).cast("int")).alias("low_miss"),
    )
    found = per_cell.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("j") * m + F.col("i"), "v"))).alias("found"),
        F.max((F.col("v").isNull() | (F.col("low_miss") == 1)).cast("int")).alias("missed"),
    )
    guard = F.when(F.col("missed") == 1, F.raise_error(F.lit("exact quantile band missed its target; raise the bracket accuracy")))
    return found.select(
        *[
            F.coalesce(guard, F.array(*[F.try_element_at(F.col("found"), F.lit(j * m + i)) for i in range(m)])).alias(c)
            for j, c in enumerate(cols)
        ]
    )


def count_cuts_at_or_below(value: Column | str, cuts: Column, n: int) -> Column:
    """Number of distinct cut points <= value; NULL for a NULL value.

    ``cuts`` is an array of ``n`` quantiles in ascending order, as the
    quantile functions return them. Equal cut points merge, and a value
    equal to a cut counts it, so equal values always land in the same
    bucket. The count is unrolled into plain comparisons, which stay inside
    generated code (a lambda over the array would be interpreted per row).
    """
    v = col_or_name(value).cast("double")
    total = F.lit(0)
    for k in range(n):
        c = cuts[k]
        new = c.isNotNull() & (c <= v)
        if k > 0:
            new = new & (cuts[k - 1].isNull() | (c != cuts[k - 1]))
        total = total + F.coalesce(new, F.lit(False)).cast("int")
    return F.when(v.isNotNull(), total)
