"""Removal of word passages that an earlier document has, by seed and extend.

A word goes when some run of ``length`` words around it also stands in a
document with a smaller id.

1. *Seeds*: each window of ``length`` words picks one of its short word grams by
   content alone, so equal windows pick the same gram. Documents are joined on
   these grams; a seed that only one document has is dropped.
2. *Extension*: a seed grows to the left and to the right into every window that
   picked it. Windows meet by hash and the smallest document keeps its copy, so
   a passage with thousands of copies never forms pairs.
3. Repeated windows that touch or overlap merge into maximal repeats, which are
   cut out.

Every task first compares its own entries and sends each distinct hash once, with
the smallest document that has it. A gram or passage of a third of all documents
thus costs its receiver a few entries a task. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables
from shoplens.llm.words import byte_hashes, mix, span_hashes, text_blocks, word_spans

FLUSH = 1_000_000  # entries that a task compares and sends at once
PART_BYTES = 32 << 20  # text for each receiving part
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PACK = 10  # bits for each of the two window offsets beside a seed's position
_SENT = "p int, h binary, d binary, t binary, a binary, b binary"


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        joined = joined * _BASE + words[k : k + len(joined)]
    return mix(joined)


def seeds(words: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """The seeds of all windows that lie inside one text.

    Returns each seed's hash, its text's index, its position and the largest and
    smallest distance from the start of a window that picked it.
    """
    count = max(0, len(words) - length + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(text[:count] == text[length - 1 : length - 1 + count])
    if len(starts) == 0:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none, none
    hashes = gram_hashes(words, gram)
    least, chosen = hashes[:count].copy(), np.arange(count)
    for k in range(1, length - gram + 1):
        other = hashes[k : k + count]
        less = other < least
        least[less] = other[less]
        chosen[less] = np.flatnonzero(less) + k
    chosen = chosen[starts]
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    at = chosen[first]
    return hashes[at], text[at], at, at - starts[first], at - starts[last]


def compare(h: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries belong to the smallest document of their hash, and which hashes several have."""
    order = np.lexsort((d, h))
    h, d = h[order], d[order]
    new = np.ones(len(h), bool)
    np.not_equal(h[1:], h[:-1], out=new[1:])
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(h)))
    first, several = np.zeros(len(h), bool), np.zeros(len(h), bool)
    first[order] = d == np.repeat(d[begin], size)
    several[order] = np.repeat(d[begin] != d[begin + size - 1], size) if len(h) else False
    return first, several


def merge_spans(d: np.ndarray, t: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join the spans ``a`` to ``b`` of one text wherever they touch or overlap."""
    order = np.lexsort((a, t, d))
    d, t, a, b = d[order], t[order], a[order], b[order]
    if len(d) == 0:
        return d, t, a, b
    same = (d[1:] == d[:-1]) & (t[1:] == t[:-1])
    text = np.concatenate([[0], np.cumsum(~same)])
    room = int(b.max()) + 1
    reach = np.maximum.accumulate(b + text * room) - text * room  # furthest end so far in this text
    begin = np.flatnonzero(np.concatenate([[True], ~same | (a[1:] > reach[:-1])]))
    return d[begin], t[begin], a[begin], reach[np.append(begin[1:], len(d)) - 1]


def _packed(p: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each receiving part."""
    order = np.argsort(p, kind="stable")
    p = p[order]
    cuts = np.flatnonzero(np.diff(p, prepend=-1))
    parts = [pa.array([x.tobytes() for x in np.split(c[order], cuts[1:])] if len(p) else [], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(p[cuts].astype(np.int32)), *parts], ["p", "h", "d", "t", "a", "b"])


def _send(entries: list[tuple[np.ndarray, ...]], parts: int, later: bool) -> Iterator[pa.RecordBatch]:
    """Compare a task's entries; pass on what is settled, and what other tasks must see.

    With ``later``, an entry is settled when a smaller document has its hash,
    else when any other document does.
    """
    h, d, t, a, b = map(np.concatenate, zip(*entries, strict=True))
    first, several = compare(h, d)
    yield _packed((h[first] % np.uint64(parts)).astype(np.int64), *(x[first] for x in (h, d, t, a, b)))
    done = ~first if later else several
    settled = [x[done] for x in (d, t, a, b)]
    if later:
        settled = merge_spans(*settled)
    batch = _packed((mix(settled[0].view(np.uint64)) % np.uint64(parts)).astype(np.int64), *settled[:1], *settled)
    yield batch.set_column(1, "h", pa.array([b""] * batch.num_rows, pa.binary()))


def _settle(later: bool):
    """Compare what all tasks sent to one part and return everything settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, done = [], []
        for batch in batches:
            for _, h, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rest = [np.frombuffer(x, np.int64) for x in rest]
                if h:
                    open_.append((np.frombuffer(h, np.uint64), *rest))
                else:
                    done.append(rest)
        if open_:
            h, *rest = map(np.concatenate, zip(*open_, strict=True))
            first, several = compare(h, rest[0])
            done.append([x[~first if later else several] for x in rest])
        if done:
            done = list(map(np.concatenate, zip(*done, strict=True)))
            if later:
                done = merge_spans(*done)
            for k in range(0, len(done[0]), 500_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[k : k + 500_000]) for x in done], ["d", "t", "a", "b"])

    return run


def _list_seeds(length: int, gram: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in text_blocks(batch.column(1)):
                starts, ends, bounds = word_spans(data, offsets)
                h, text, at, most, least = seeds(span_hashes(byte_hashes(data), starts, ends), bounds, length, gram)
                packed = ((at - bounds[text]) << 2 * _PACK) | (most << _PACK) | least
                none = np.zeros(len(h), np.int64)
                held.append((h, ids[row + text], none, packed, none))
                size += len(h)
                if size > FLUSH:
                    yield from _send(held, parts, later=False)
                    held, size = [], 0
        if held:
            yield from _send(held, parts, later=False)

    return run


def _extend(length: int, parts: int):
    """Grow each text's seeds into the windows that picked them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            batch = batch.filter(batch.column(3).is_valid())
            ids, marks, lists = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for row, data, offsets in text_blocks(batch.column(2)):
                starts, ends, bounds = word_spans(data, offsets)
                windows = gram_hashes(span_hashes(byte_hashes(data), starts, ends), length)
                for k in range(len(offsets) - 1):
                    own = windows[bounds[k] : max(bounds[k], bounds[k + 1] - length + 1)]
                    packed = np.unique(lists[row + k].values.to_numpy())
                    at, most, least = packed >> 2 * _PACK, (packed >> _PACK) & ((1 << _PACK) - 1), packed & ((1 << _PACK) - 1)
                    reach = most - least + 1
                    start = np.repeat(at - most - np.cumsum(reach) + reach, reach) + np.arange(reach.sum())
                    start = np.unique(start[(start >= 0) & (start < len(own))])  # others are of another row with this id
                    held.append((own[start], np.full(len(start), ids[row + k]), np.full(len(start), marks[row + k]), start, start + length))
                    size += len(start)
                    if size > FLUSH:
                        yield from _send(held, parts, later=True)
                        held, size = [], 0
        if held:
            yield from _send(held, parts, later=True)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take each text's repeats, in the third column, out of its words; pass on what follows."""
    for batch in batches:
        marks, texts, lists = batch.column(0).to_numpy(), batch.column(1), batch.column(2)
        kept, total, spans = [], [], []
        for k in range(batch.num_rows):
            words = texts[k].as_buffer().to_pybytes().split() if texts[k].is_valid else []
            total.append(len(words))
            own = []
            if lists[k].is_valid:
                t, a, b = (lists[k].values.field(i).to_numpy() for i in range(3))
                mine = t == marks[k]
                none = np.zeros(int(mine.sum()), np.int64)
                own = np.stack(merge_spans(none, none, a[mine], b[mine])[2:], 1).tolist()
                ends = [0, *(x for span in own for x in span), len(words)]
                words = [w for x, y in zip(ends[::2], ends[1::2], strict=True) for w in words[x:y]]
            kept.append(b" ".join(words))
            spans.append([{"start": a, "end": b} for a, b in own])
        made = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
        yield pa.RecordBatch.from_arrays([*batch.columns[3:], *made], [*batch.schema.names[3:], "kept", "n_words", "repeats"])


def drop_shared_passages(docs: DataFrame, length: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut out every passage of at least ``length`` words that an earlier document has.

    Words are runs without blanks, compared as they are. Returns one row per
    input row: the id column, ``kept`` (the other words, joined by one space),
    ``n_words`` (before the cut) and ``repeats``, the maximal repeats as word
    positions ``start`` and ``end`` (exclusive). Null texts have no words. A null
    id comes before all others; rows that share an id count as one document and
    lose nothing to one another, nor does a passage repeated within one text.
    Other columns are ignored, whatever their names.
    """
    tables.small_batches(docs.sparkSession)
    gram = max(1, (length + 2) // 3)
    lowest = F.lit(-(1 << 63))
    docs = docs.select(F.coalesce(F.col(id_column).cast("long"), lowest).alias("d"), F.xxhash64(text_column).alias("t"), F.col(text_column).alias("text"))
    parts = max(8, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))

    sent = docs.select("d", "text").mapInArrow(_list_seeds(length, gram, parts), _SENT)
    found = sent.repartitionById(parts, F.col("p")).mapInArrow(_settle(later=False), "d long, t long, a long, b long")
    found = found.groupBy("d").agg(F.collect_list("a").alias("seeds"))
    # Both joins ask for the same columns, so that they read one exchange of the texts.
    sent = docs.join(found, "d", "left").select("d", "t", "text", "seeds").mapInArrow(_extend(length, parts), _SENT)
    spans = sent.repartitionById(parts, F.col("p")).mapInArrow(_settle(later=True), "d long, t long, a long, b long")
    spans = spans.groupBy("d").agg(F.collect_list(F.struct("t", "a", "b")).alias("spans"))
    cut = docs.join(spans, "d", "left").select("t", "text", "spans", "d")
    cut = cut.mapInArrow(_cut, "d long, kept string, n_words long, repeats array<struct<start: long, end: long>>")
    return cut.select(F.nullif("d", lowest).alias(id_column), "kept", "n_words", "repeats")


def documents_without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, as word counts and a digest."""
    cut = drop_shared_passages(tables.read(spark, root, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
