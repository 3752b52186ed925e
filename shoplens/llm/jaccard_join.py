"""Set-similarity self-join of texts on word n-grams.

Two texts link when the Jaccard similarity of their n-gram sets reaches a
threshold. The join is exact:

1. Every text becomes a set of 64-bit n-gram hashes; equal sets share one set
   id, so copies cost one row from here on. A count sketch over all texts tells
   common n-grams from rare ones.
2. Each set sends its *prefix*, the rarest n-grams in one global order, of which
   two similar sets must share at least one. N-grams that only one set sends are
   dropped.
3. Sets that share a prefix n-gram are compared after length and positional
   filters, each pair once. First every set meets the most typical set of each
   n-gram; only sets that this leaves in different components meet each other.
4. A suffix filter bounds the overlap of a pair by how many n-grams each set has
   in each stretch of the order of hashes. Only texts of the pairs that pass are
   read again to count what they share.

Set ids and n-gram hashes have 64 bits: among n texts, the chance that any two
different sets share an id is below n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables
from shoplens.llm.components import connected_components
from shoplens.llm.words import mix, shingle_sets

SKETCH_CELLS = 1 << 20
SKETCH_SLICES = 32
FILTER_BITS = 1 << 26
SPREAD = 16


def set_id(hashes: np.ndarray) -> int:
    """An order-free 64-bit id of a set of distinct hashes."""
    total = np.add.reduce(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(hashes))], np.uint64)).view(np.int64)[0])


def prefix_length(n: int, percent: int) -> int:
    """So many of a set's first elements that a similar set must share one of them."""
    return n - (n * percent + 99) // 100 + 1


def _describe(size: int):
    """Per text its id and key, set id, set size and stretches; per task the slices of its count sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_CELLS, np.int32)
        for batch in batches:
            rows = list(shingle_sets(batch.column(2), size))
            for _, hashes in rows:
                np.add.at(counts, (hashes % np.uint64(SKETCH_CELLS)).astype(np.int64), 1)
            none = pa.nulls(len(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([set_id(h) for _, h in rows], pa.int64()), pa.array([len(h) for _, h in rows], pa.int32()), none.cast(pa.int32()), pa.array([stretches(h).tobytes() for _, h in rows], pa.binary())],
                ["id", "t", "s", "n", "slice", "counts"],
            )
        parts = [x.tobytes() for x in np.split(counts, SKETCH_SLICES)]
        none = pa.nulls(SKETCH_SLICES)
        yield pa.RecordBatch.from_arrays(
            [*[none.cast(pa.int64())] * 3, none.cast(pa.int32()), pa.array(range(SKETCH_SLICES), pa.int32()), pa.array(parts, pa.binary())],
            ["id", "t", "s", "n", "slice", "counts"],
        )

    return run


def _add_slices(part: pa.Table) -> pa.Table:
    """Sum the counts of a slice; cells that 32 bits cannot hold stay at the largest number."""
    total = np.zeros(SKETCH_CELLS // SKETCH_SLICES, np.int64)
    for counts in part["counts"]:
        total += np.frombuffer(counts.as_buffer(), np.int32)
    total = np.minimum(total, np.iinfo(np.int32).max).astype(np.int32)
    return pa.table([part["slice"][:1], pa.array([0], pa.int32()), pa.array([total.tobytes()])], ["slice", "salt", "counts"])


def _common_rank(described: DataFrame) -> np.ndarray:
    """How common each sketch cell is, as the bit length of its count."""
    parts = described.where("slice is not null")
    salts = int((parts.count() / SKETCH_SLICES) ** 0.5) + 1  # two even steps of sums, whatever the number of tasks
    parts = parts.select("slice", (F.rand(7) * salts).cast("int").alias("salt"), "counts")
    kind = "slice int, salt int, counts binary"
    parts = parts.groupBy("slice", "salt").applyInArrow(_add_slices, kind).groupBy("slice").applyInArrow(_add_slices, kind)
    counts = [np.frombuffer(r.counts, np.int32) for r in sorted(parts.collect())]
    return np.ceil(np.log2(np.concatenate(counts) + 1.0) * 4).astype(np.uint8)


def _prefixes(size: int, percent: int, shared_rank):
    """The prefix n-grams of each distinct set of a task, rarest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, seen = shared_rank.value, set()
        for batch in batches:
            grams, ids, sizes, places = [], [], [], []
            for _, hashes in shingle_sets(batch.column(0), size):
                n = len(hashes)
                if n == 0 or (s := set_id(hashes)) in seen:
                    continue
                seen.add(s)
                common = rank[(hashes % np.uint64(SKETCH_CELLS)).astype(np.int64)]
                first = np.lexsort((hashes, common))[: prefix_length(n, percent)]
                grams.append(hashes[first])
                ids.append(np.full(len(first), s))
                sizes.append(np.full(len(first), n, np.int32))
                places.append(np.arange(len(first), dtype=np.int32))
            if grams:
                columns = [np.concatenate(grams).view(np.int64), *map(np.concatenate, (ids, sizes, places))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["h", "s", "n", "p"])

    return run


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``h`` and ``s``, keep one for each set of an ``h`` that several rows have."""
    held, previous = None, None  # the last row so far, and the h before it
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if batch.num_rows == 0:
            continue
        h, s = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        same = h[1:] == h[:-1]
        keep = np.zeros(len(h), bool)
        keep[1:] |= same
        keep[:-1] |= same
        keep[0] |= previous == h[0]
        keep[:-1] &= ~(same & (s[1:] == s[:-1]))
        yield batch.slice(0, len(h) - 1).filter(pa.array(keep[:-1]))
        held, previous = batch.slice(len(h) - 1), h[-2] if len(h) > 1 else previous
    if held is not None and previous == held.column(0)[0].as_py():
        yield held


def _sets(size: int, shared_bits):
    """The n-gram sets of the texts whose key is in the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared_bits.value
        for batch in batches:
            key = batch.column(0).to_numpy() & (FILTER_BITS - 1)
            batch = batch.filter(pa.array((bits[key >> 6] >> (key & 63).astype(np.uint64)) & np.uint64(1) == 1))
            found = {set_id(h): h.tobytes() for _, h in shingle_sets(batch.column(1), size) if len(h)}
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(found.values(), pa.binary())], ["s", "grams"])

    return run


def stretches(hashes: np.ndarray) -> np.ndarray:
    """How many elements a set has in equal stretches of the hash order, a few in each."""
    bits = max(3, (len(hashes) // 4).bit_length())
    return np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint32)


def most_common(x: np.ndarray, y: np.ndarray) -> int:
    """Most elements that two sets can share: in no stretch more than the smaller count."""
    if len(x) < len(y):
        x, y = y, x
    return int(np.minimum(x.reshape(len(y), -1).sum(1), y).sum())


def _pairs_where(test: Callable[[np.ndarray, np.ndarray], bool], column: str, kind: type):
    """The pairs ``a``, ``b`` whose numbers in ``column`` of either side pass ``test``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column(f"{column}_a"), batch.column(f"{column}_b"), strict=True)
            keep = [bool(test(np.frombuffer(x.as_buffer(), kind), np.frombuffer(y.as_buffer(), kind))) for x, y in both]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return tables.tidy(run)


def _may_share_enough(percent: int):
    return _pairs_where(lambda x, y: (100 + percent) * most_common(x, y) >= percent * int(x.sum() + y.sum()), "marks", np.uint32)


def _linked(percent: int):
    def test(x: np.ndarray, y: np.ndarray) -> bool:
        common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
        return 100 * common >= percent * (len(x) + len(y) - common)

    return _pairs_where(test, "grams", np.uint64)


def _may_link(percent: int):
    """Length and positional filters on two entries ``x`` and ``y`` of one n-gram."""
    n, m = F.col("x.n"), F.col("y.n")
    left = F.least(n - F.col("x.p"), m - F.col("y.p"))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (left * (100 + percent) >= (n + m) * percent)


def _sets_of(docs: DataFrame, pairs: DataFrame, marks: DataFrame, size: int) -> DataFrame:
    """The n-gram sets of all texts in ``pairs``, read again from the texts.

    A bit filter of fixed size on the ids keeps other texts from being sent
    about. It can let a text through that is in no pair, never the reverse.
    """
    wanted = pairs.select(F.col("a").alias("s")).union(pairs.select("b")).distinct()
    key = F.xxhash64("id")
    cells = marks.select("s", "id").join(wanted, "s", "left_semi").select(key.bitwiseAND(F.lit(FILTER_BITS - 1)).alias("cell"))
    words = cells.groupBy(F.shiftright("cell", 6).alias("w")).agg(F.expr("bit_or(shiftleft(1L, int(cell & 63)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[words["w"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    shared_bits = docs.sparkSession.sparkContext.broadcast(bits)
    return docs.select(key.alias("k"), "text").mapInArrow(tables.tidy(_sets(size, shared_bits)), "s long, grams binary").dropDuplicates(["s"])


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``id, t, n, root`` of every row of ``docs (id, text)``: hash of its text, set size and group of similar sets."""
    spark = docs.sparkSession
    tables.small_batches(spark)
    described = tables.store(docs.select("id", F.xxhash64("text"), "text").mapInArrow(tables.tidy(_describe(size)), "id long, t long, s long, n int, slice int, counts binary"), "described")
    members = described.where("slice is null").select("id", "t", "s", "n", "counts")
    rank = spark.sparkContext.broadcast(_common_rank(described))

    grams = docs.select("text").mapInArrow(tables.tidy(_prefixes(size, percent, rank)), "h long, s long, n int, p int")
    shared = grams.repartition("h").sortWithinPartitions("h", "s").mapInArrow(tables.tidy(_shared_only), "h long, s long, n int, p int")
    shared = tables.store(shared, "shared")

    marks = members.where("n > 0").groupBy("s").agg(F.min("id").alias("id"), F.first("counts").alias("marks"))
    marks = tables.store(marks, "marks")

    def links(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = pairs.join(marks.select(F.col("s").alias("a"), F.col("marks").alias("marks_a")), "a")
        pairs = pairs.join(marks.select(F.col("s").alias("b"), F.col("marks").alias("marks_b")), "b")
        pairs = tables.store(pairs.mapInArrow(_may_share_enough(percent), "a long, b long"), "pairs")
        sets = tables.store(_sets_of(docs, pairs, marks, size), "sets")
        pairs = pairs.join(sets.select(F.col("s").alias("a"), F.col("grams").alias("grams_a")), "a")
        pairs = pairs.join(sets.select(F.col("s").alias("b"), F.col("grams").alias("grams_b")), "b")
        return pairs.mapInArrow(_linked(percent), "a long, b long")

    # The set that shares most of its prefix is the likeliest source of the others.
    typical = shared.groupBy("s").agg((F.count("*") / F.first("n")).alias("typical"))
    hubs = shared.join(typical, "s").groupBy("h").agg(F.max(F.struct("typical", "s", "n", "p")).alias("hub")).select("h", "hub.*")
    first = hubs.alias("x").join(shared.alias("y"), "h").where(F.col("x.s") != F.col("y.s")).where(_may_link(percent))
    found = tables.store(links(first.select(F.col("x.s").alias("a"), F.col("y.s").alias("b"))), "links")
    roots = connected_components(found)

    placed = shared.join(roots.withColumnRenamed("node", "s"), "s", "left").withColumn("root", F.coalesce("root", "s"))
    mixed = placed.groupBy("h").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("h")
    placed = tables.store(placed.join(mixed, "h", "left_semi"), "apart")
    rest = placed.alias("x").join(placed.alias("y"), "h").where(F.col("x.root") < F.col("y.root")).where(_may_link(percent))
    more = tables.store(links(rest.select(F.col("x.s").alias("a"), F.col("y.s").alias("b"))), "links")
    roots = tables.store(connected_components(found.union(more)), "roots")

    members = members.select("id", "t", "s", "n").join(roots.withColumnRenamed("node", "s"), "s", "left")
    return members.select("id", "t", "n", F.coalesce("root", "s").alias("root"))


def _with_group(members: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """Join each member with the one row of its group; a group's members are spread over several tasks."""
    part = F.pmod(F.xxhash64("id", "t"), F.lit(SPREAD)).cast("int")
    copies = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return members.withColumn("part", part).join(copies, ["root", "part"], how).drop("part")


def similar_text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked, directly or through others.

    Two texts link when ``100 * common >= percent * all`` for their sets of
    ``size``-word n-grams. Returns one row per input row: the id column,
    ``n_shingles`` (set size) and ``component_id``, the smallest id in the
    group. Texts without words, nulls included, link with nothing. Rows with a
    null or repeated id are kept; a group whose ids are all null has a null
    component. Other columns are ignored, whatever their names.
    """
    members = _grouped(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")), size, percent)
    smallest = members.where("n > 0").groupBy("root").agg(F.min("id").alias("component_id"), F.count("*").alias("size")).where("size > 1")
    return _with_group(members, smallest.select("root", "component_id", F.lit(True).alias("grouped")), "left").select(
        F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("grouped") & (F.col("n") > 0), F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return similar_text_groups(tables.read(spark, root, "documents"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop near duplicates: of each group of similar texts, exactly one row stays.

    It is one with the smallest id, or any if none has an id. Each row is judged by its
    own text, so an id that several rows share decides nothing. Texts without words stay.
    """
    members = _grouped(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), 5, 80).where("n > 0")
    members = tables.store(members.groupBy("root", "id", "t").agg(F.count("*").alias("rows")), "members")
    stays = members.groupBy("root").agg(F.min(F.struct(F.isnull("id").alias("nameless"), "id", "t")).alias("stays"), F.sum("rows").alias("all")).where("all > 1")
    chosen = F.col("id").eqNullSafe(F.col("stays.id")) & (F.col("t") == F.col("stays.t"))
    crowded = tables.store(_with_group(members, stays, "inner").select("id", "t", "rows", chosen.alias("chosen")).where("NOT chosen OR rows > 1"), "crowded")

    def among(rows: DataFrame, how: str) -> DataFrame:
        same = F.col("docs.doc_id").cast("long").eqNullSafe(F.col("rows.id")) & (F.xxhash64("docs.text") == F.col("rows.t"))
        return docs.alias("docs").join(rows.alias("rows"), same, how)

    # A chosen row that was delivered several times stays once.
    return among(crowded, "left_anti").unionByName(among(crowded.where("chosen"), "left_semi").dropDuplicates(["doc_id", "text"]))
