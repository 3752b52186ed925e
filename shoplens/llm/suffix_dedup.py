"""Removal of passages that already occurred earlier in the corpus.

A byte goes when some string of ``length`` bytes around it also starts earlier:
in a document with a smaller id, or further left in the same one. Finding these
strings is a sort of the corpus's suffixes by their first bytes, done as a
distributed merge sort:

1. *Anchors* thin the suffixes out without losing a repeat. Each window of
   ``length`` bytes picks one of its short grams, by content alone, so equal
   windows pick the same gram. Windows whose gram is unique are unique.
2. The suffixes at repeated anchors are sorted within each task into runs, cut
   after the last byte that a window can reach, and front-coded: each entry
   holds only what differs from the one before. Equal entries of a run are
   settled there, so a passage with many copies sends one entry a task.
3. The tasks exchange runs by gram and merge them in a loser tree, which keeps
   common prefix lengths and compares two entries from the first byte on that
   is not known to be equal.
4. Entries that share a gram then lie side by side, and their windows are
   compared with one another.

A gram with very many anchors, such as a byline amid different texts, would fill
one task. Its entries take no part in the merge: each of their windows goes to a
task by its own hash, so equal windows still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables
from shoplens.llm.words import byte_hashes, span_hashes, text_blocks

RUN_ENTRIES = 100_000
FREQUENT = 10_000  # anchors of one gram that a single task may compare
_PACK = 10  # bits for each of the two window offsets beside an anchor's position


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """The anchors of all windows that lie inside one text of a block.

    Returns the gram hash, the text's index, the position and the largest and
    smallest distance from a window's start to the anchor.
    """
    count = len(data) - gram + 1
    starts = np.arange(max(0, len(data) - length + 1))
    room = np.repeat(offsets[1:], np.diff(offsets))[: len(starts)] - starts
    starts = starts[room >= length]
    if len(starts) == 0:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none, none
    places = np.arange(count)
    hashes = span_hashes(byte_hashes(data), places, places + gram)
    low = np.uint64((1 << max(20, len(data).bit_length())) - 1)
    least, span, wide = (hashes & ~low) | places.astype(np.uint64), 1, length - gram + 1
    while span * 2 <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wide:
        least = np.minimum(least[: len(least) - (wide - span)], least[wide - span :])
    chosen = (least[starts] & low).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    at = chosen[first]
    return hashes[at], np.searchsorted(offsets, at, "right") - 1, at, at - starts[first], at - starts[last]


def _list_anchors(length: int, gram: int, parts: int):
    """Anchors of each task's texts, packed into one row for each receiving task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def rows():
            h, d, a = map(np.concatenate, zip(*found, strict=True))
            p = (h % np.uint64(parts)).astype(np.int32)
            order = np.argsort(p, kind="stable")
            h, d, a, p = h[order], d[order], a[order], p[order]
            cuts = np.flatnonzero(np.diff(p, prepend=-1))
            return pa.RecordBatch.from_arrays(
                [pa.array(p[cuts]), *(pa.array([x.tobytes() for x in np.split(y, cuts[1:])], pa.binary()) for y in (h, d, a))], ["p", "h", "d", "a"]
            )

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in text_blocks(batch.column(1)):
                h, text, at, most, least = anchors(data, offsets, length, gram)
                found.append((h, ids[row + text], ((at - offsets[text]) << 2 * _PACK) | (most << _PACK) | least))
                size += len(h)
                if size > 400_000:
                    yield rows()
                    found, size = [], 0
        if size:
            yield rows()

    return run


def _repeated_anchors(frequent: int):
    """Anchors whose gram occurs more than once; the lowest bit tells whether more than ``frequent`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[np.frombuffer(x.as_py(), t) for x in batch.column(k)] for batch in batches for k, t in ((1, np.uint64), (2, np.int64), (3, np.int64))]
        if not parts:
            return
        h, d, a = (np.concatenate([x for part in parts[k::3] for x in part]) for k in range(3))
        order = np.argsort(h)
        count = np.diff(np.append(np.flatnonzero(np.concatenate([[True], np.diff(h[order]) != 0])), len(h)))
        times = np.zeros(len(h), np.int64)
        times[order] = np.repeat(count, count)
        for k in range(0, len(h), 500_000):
            n = times[k : k + 500_000]
            marked = a[k : k + 500_000] << 1 | (n > frequent)
            yield pa.RecordBatch.from_arrays([pa.array(d[k : k + 500_000][n > 1]), pa.array(marked[n > 1])], ["d", "a"])

    return run


class Layout:
    """A sort entry: what follows the anchor, the two offsets, what precedes it."""

    def __init__(self, length: int, gram: int):
        self.length, self.gram, self.reach = length, gram, length - gram
        self.width = length + 4 + self.reach

    def entries(self, data: np.ndarray, at: np.ndarray, most: np.ndarray, least: np.ndarray) -> np.ndarray:
        rows = np.zeros((len(at), self.width), np.uint8)
        padded = np.concatenate([np.zeros(self.reach, np.uint8), data, np.zeros(self.length, np.uint8)])
        around = np.lib.stride_tricks.sliding_window_view(padded, self.reach + self.length)[at]
        rows[:, : self.length] = around[:, self.reach :] * (np.arange(self.length) < (self.length - least)[:, None])
        rows[:, self.length : self.length + 4] = np.stack([most >> 8, most & 255, least >> 8, least & 255], 1)
        rows[:, self.length + 4 :] = around[:, : self.reach] * (np.arange(self.reach) >= (self.reach - most)[:, None])
        return rows

    def offsets(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = rows[:, self.length : self.length + 4].astype(np.int64)
        return x[:, 0] << 8 | x[:, 1], x[:, 2] << 8 | x[:, 3]

    def strings(self, rows: np.ndarray) -> np.ndarray:
        """The bytes around each anchor in text order; windows are substrings of it."""
        return np.concatenate([rows[:, self.length + 4 :], rows[:, : self.length]], 1)


def front_code(rows: np.ndarray) -> tuple[bytes, bytes]:
    """Common prefix lengths of sorted rows with the row before, and what remains of each."""
    differs = rows[1:] != rows[:-1]
    common = np.concatenate([[0], np.where(differs.any(1), differs.argmax(1), rows.shape[1])]).astype(np.uint16)
    return common.tobytes(), rows[np.arange(rows.shape[1]) >= common[:, None]].tobytes()


class Run:
    """Reads a front-coded run, one entry at a time."""

    def __init__(self, common: bytes, rest: bytes, width: int):
        self.common, self.rest, self.width = np.frombuffer(common, np.uint16).tolist(), rest, width
        self.next = self.place = 0
        self.entry = b""

    def advance(self) -> int:
        """Move to the next entry; return its common prefix with the one before, or -1 at the end."""
        if self.next == len(self.common):
            self.entry = None
            return -1
        keep = self.common[self.next]
        end = self.place + self.width - keep
        self.entry = self.entry[:keep] + self.rest[self.place : end]
        self.place = end
        self.next += 1
        return keep


def merge_runs(runs: list[Run], width: int) -> Iterator[tuple[int, int]]:
    """Merge sorted runs; yield ``(run, common prefix with the entry merged before)``.

    The tree's inner nodes hold the losers with their common prefix with the
    entry that beat them. Of two candidates, the one that shares more with the
    last merged entry is smaller; only at a tie are bytes compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    common = [run.advance() for run in runs] + [-1] * (size - len(runs))
    tree = [0] * size

    def play(x: int, y: int) -> tuple[int, int]:
        """Winner and loser; the loser's common prefix is then with the winner."""
        a, b = common[x], common[y]
        if a > b:
            return x, y
        if b > a:
            return y, x
        if a < 0:
            return x, y
        left, right = runs[x].entry, runs[y].entry
        if left == right:
            common[y] = width
            return x, y
        differ = int.from_bytes(left[a:]) ^ int.from_bytes(right[a:])
        both = width - (differ.bit_length() + 7) // 8
        if left[both] < right[both]:
            common[y] = both
            return x, y
        common[x] = both
        return y, x

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], tree[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while common[best] >= 0:
        yield best, common[best]
        common[best] = runs[best].advance()
        node = (best + size) // 2
        while node:
            x = tree[node]
            if common[x] > common[best]:
                best, tree[node] = x, best
            elif common[x] == common[best]:
                best, tree[node] = play(best, x)
            node //= 2


_RUN = "p int, kind int, common binary, rest binary, d binary, t binary, a binary"
_NAMES = ["p", "kind", "common", "rest", "d", "t", "a"]


def _spans(d: np.ndarray, t: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join overlapping and touching spans of the same text."""
    order = np.lexsort((start, t, d))
    d, t, start, end = d[order], t[order], start[order], end[order]
    if len(d) == 0:
        return d, t, start, end
    text = np.concatenate([[0], np.cumsum((d[1:] != d[:-1]) | (t[1:] != t[:-1]))])
    far = int(end.max()) + 1
    reach = np.maximum.accumulate(end + text * far)
    new = np.concatenate([[True], start[1:] + text[1:] * far > reach[:-1]])
    new[1:] |= text[1:] != text[:-1]
    last = np.append(np.flatnonzero(new)[1:], len(d)) - 1
    return d[new], t[new], start[new], (reach - text * far)[last]


def windows(layout: Layout, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each distance to the anchor, the entries that have a window there and the windows' hashes."""
    most, least = layout.offsets(entries)
    text = layout.strings(entries)
    sums = byte_hashes(text.ravel())
    for offset in range(int(least.min()), int(most.max()) + 1):
        rows = np.flatnonzero((least <= offset) & (offset <= most))
        start = rows * text.shape[1] + layout.reach - offset
        yield offset, rows, span_hashes(sums, start, start + layout.length)


def repeated_windows(layout: Layout, entries: np.ndarray, d: np.ndarray, a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of entries in text order, the windows that an earlier entry has too, as entry index and start."""
    which, back = [], []
    for offset, rows, h in windows(layout, entries):
        order = np.argsort(h, kind="stable")
        same = h[order][1:] == h[order][:-1]
        first = np.maximum.accumulate(np.where(np.concatenate([[False], same]), 0, np.arange(len(order))))
        x, y = rows[order], rows[order[first]]
        later = (d[x] != d[y]) | (a[x] != a[y])
        which.append(x[later])
        back.append(a[x[later]] - offset)
    return np.concatenate(which), np.concatenate(back)


def _settle_windows(length: int, h: np.ndarray, d: np.ndarray, t: np.ndarray, start: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Spans of the windows that have an equal one earlier, and the windows that have none."""
    order = np.lexsort((start, d, h))
    h, d, t, start = h[order], d[order], t[order], start[order]
    same = np.concatenate([[False], h[1:] == h[:-1]])
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(h))))
    later = (d != d[first]) | (start != start[first])
    return _spans(d[later], t[later], start[later], start[later] + length), (h[~later], d[~later], t[~later], start[~later])


def _spread_windows(layout: Layout, parts: int, entries: np.ndarray, d: np.ndarray, t: np.ndarray, a: np.ndarray) -> list[tuple]:
    """Rows that take each window of some entries to a task by its hash; equal ones are settled here."""
    offsets, rows, h = zip(*windows(layout, entries), strict=True)
    start = np.concatenate([a[r] - offset for offset, r in zip(offsets, rows, strict=True)])
    which = np.concatenate(rows)
    spans, (h, d, t, start) = _settle_windows(layout.length, np.concatenate(h), d[which], t[which], start)
    p = (h % np.uint64(parts)).astype(np.int32)
    out = [(int(p[0]), 1, b"", *(spans[k].tobytes() for k in (3, 0, 1, 2)))] if len(spans[0]) else []
    order = np.argsort(p, kind="stable")
    cuts = np.flatnonzero(np.diff(p[order], prepend=-1))
    for mine in np.split(order, cuts[1:]):
        out.append((int(p[mine[0]]), 2, b"", *(x[mine].tobytes() for x in (h, d, t, start))))
    return out


def _sorted_runs(layout: Layout, parts: int):
    """Sort the suffixes at a task's repeated anchors into front-coded runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, y) for x, y in zip(zip(*out, strict=True), [pa.int32()] * 2 + [pa.binary()] * 5, strict=True)], _NAMES)

        def rows():
            entries, d, t, a, often = map(np.concatenate, zip(*held, strict=True))
            grams = np.arange(len(entries)) * layout.gram
            p = (span_hashes(byte_hashes(entries[:, : layout.gram].ravel()), grams, grams + layout.gram) % np.uint64(parts)).astype(np.int32)
            order = np.lexsort((a, d))
            order = order[np.argsort(entries[order].view(f"S{layout.width}").ravel(), kind="stable")]
            entries, d, t, a, p, often = (x[order] for x in (entries, d, t, a, p, often))
            again = np.zeros(len(d), bool)
            again[1:] = (entries[1:] == entries[:-1]).all(1)
            most, least = layout.offsets(entries)
            later = again & ~_same_place(again, d, a)
            out = []
            if later.any():
                spans = _spans(d[later], t[later], (a - most)[later], (a - least)[later] + layout.length)
                out.append((int(p[later][0]), 1, b"", spans[3].tobytes(), spans[0].tobytes(), spans[1].tobytes(), spans[2].tobytes()))
            spread = np.flatnonzero(~again & often)
            for k in range(0, len(spread), FREQUENT):
                mine = spread[k : k + FREQUENT]
                yield batch_of(_spread_windows(layout, parts, entries[mine], d[mine], t[mine], a[mine]))
            merged = ~again & ~often
            entries, d, t, a, p = (x[merged] for x in (entries, d, t, a, p))
            for k in np.unique(p):
                mine = p == k
                out.append((int(k), 0, *front_code(entries[mine]), d[mine].tobytes(), t[mine].tobytes(), a[mine].tobytes()))
            if out:
                yield batch_of(out)

        for batch in batches:
            ids, marks, lists = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for row, data, offsets in text_blocks(batch.column(2)):
                for k in range(len(offsets) - 1):
                    if not lists[row + k].is_valid:
                        continue
                    packed = np.unique(lists[row + k].values.to_numpy())
                    often, packed = (packed & 1).astype(bool), packed >> 1
                    a, most, least = packed >> 2 * _PACK, (packed >> _PACK) & ((1 << _PACK) - 1), packed & ((1 << _PACK) - 1)
                    text = data[offsets[k] : offsets[k + 1]]
                    inside = (a >= most) & (a - least + layout.length <= len(text))  # else of another row with this id
                    a, most, least, often = a[inside], most[inside], least[inside], often[inside]
                    held.append((layout.entries(text, a, most, least), np.full(len(a), ids[row + k]), np.full(len(a), marks[row + k]), a, often))
                    size += len(a)
                    if size > RUN_ENTRIES:
                        yield from rows()
                        held, size = [], 0
        if size:
            yield from rows()

    return run


def _same_place(again: np.ndarray, d: np.ndarray, a: np.ndarray) -> np.ndarray:
    """Whether an entry stands where the first of its equals does, in a repeated row."""
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(again))))
    return (d == d[first]) & (a == a[first])


def _merge(layout: Layout):
    """Merge the runs of a task and report the spans that occurred before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, places, spans, single = [], [], [], []
        for batch in batches:
            for _, kind, common, rest, *where in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                where = [np.frombuffer(x, np.int64) for x in where]
                if kind == 2:
                    single.append((np.frombuffer(rest, np.uint64), *where))
                elif kind:
                    spans.append((*where, np.frombuffer(rest, np.int64)))
                else:
                    runs.append(Run(common, rest, layout.width))
                    places.append(where)

        def settle(held: list[tuple[int, int, bytes]]) -> None:
            """Compare the windows of whole groups of entries that share a gram."""
            source, index, entry = zip(*held, strict=True)
            source, index = np.array(source), np.array(index)
            d, t, a = (np.array([places[r][k][i] for r, i in zip(source, index, strict=True)]) for k in range(3))
            rows = np.frombuffer(b"".join(entry), np.uint8).reshape(-1, layout.width)
            order = np.lexsort((a, d))
            rows, d, t, a = rows[order], d[order], t[order], a[order]
            which, start = repeated_windows(layout, rows, d, a)
            spans.append(_spans(d[which], t[which], start, start + layout.length))

        held, begun = [], 0
        for r, common in merge_runs(runs, layout.width) if runs else ():
            if common < layout.gram:
                if len(held) - begun == 1:
                    held.pop()  # nothing else has its gram
                if len(held) > 50_000:
                    settle(held)
                    held = []
                begun = len(held)
            held.append((r, runs[r].next - 1, runs[r].entry))
        if len(held) - begun == 1:
            held.pop()
        if held:
            settle(held)
        if single:
            spans.append(_settle_windows(layout.length, *map(np.concatenate, zip(*single, strict=True)))[0])
        if spans:
            d, t, start, end = _spans(*map(np.concatenate, zip(*spans, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (d, t, start, end)], ["d", "t", "start", "end"])

    return run


def repeated_passages(docs: DataFrame, length: int = 100, frequent: int = FREQUENT) -> DataFrame:
    """Attach to ``docs (d, t, text, ...)`` the spans to remove, as an array of ``(t, start, end)``.

    ``d`` orders the documents and ``t`` tells apart rows that share a ``d``.
    Grams with more than ``frequent`` anchors are spread over the tasks, which
    does not change the result.
    """
    spark, gram = docs.sparkSession, max(1, length // 3)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    layout = Layout(length, gram)
    listed = docs.select("d", "text").mapInArrow(tables.tidy(_list_anchors(length, gram, parts)), "p int, h binary, d binary, a binary")
    again = listed.repartitionById(parts, F.col("p")).mapInArrow(tables.tidy(_repeated_anchors(frequent)), "d long, a long")
    again = again.groupBy("d").agg(F.collect_list("a").alias("anchors"))
    # Both joins ask for the same columns, so that they read one exchange of the texts.
    runs = docs.join(again, "d", "left").select("d", "t", "text", "anchors", *docs.columns[3:]).mapInArrow(tables.tidy(_sorted_runs(layout, parts)), _RUN)
    spans = runs.repartitionById(parts, F.col("p")).mapInArrow(tables.tidy(_merge(layout)), "d long, t long, start long, end long")
    spans = spans.groupBy("d").agg(F.collect_list(F.struct("t", "start", "end")).alias("spans"))
    return docs.join(spans, "d", "left")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans, in the third column, out of each text; pass on what follows."""
    for batch in batches:
        marks, texts, lists = batch.column(0).to_numpy(), batch.column(1), batch.column(2)
        kept, removed, count = [], [], []
        for k in range(batch.num_rows):
            text = texts[k].as_buffer().to_pybytes() if texts[k].is_valid else b""
            spans = lists[k]
            if spans.is_valid:
                t, start, end = (spans.values.field(i).to_numpy() for i in range(3))
                mine = t == marks[k]
                zero = np.zeros(int(mine.sum()), np.int64)
                _, _, start, end = _spans(zero, zero, start[mine], end[mine])
            else:
                start = end = np.zeros(0, np.int64)
            cuts = [0, *np.stack([start, end], 1).ravel().tolist(), len(text)]
            kept.append(b"".join(text[x:y] for x, y in zip(cuts[::2], cuts[1::2], strict=True)))
            removed.append(int((end - start).sum()))
            count.append(len(start))
        yield pa.RecordBatch.from_arrays([*batch.columns[3:], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(count, pa.int64())], [*batch.schema.names[3:], "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text", others: tuple[str, ...] = (), frequent: int = FREQUENT) -> DataFrame:
    """Cut out every passage of at least ``length`` UTF-8 bytes that occurred earlier.

    Returns the id column, the columns named in ``others``, ``kept`` (the
    remaining bytes, joined), ``n_removed`` (bytes) and ``n_spans`` (maximal
    removed runs), one row per input row. A cut may fall inside a multi-byte
    character. Null texts are empty. A null id comes before all others; rows
    that share an id count as one document, so neither of two equal ones loses
    text to the other. Columns not named are ignored, whatever their names.
    """
    tables.small_batches(docs.sparkSession)
    lowest = F.lit(-(1 << 63))
    passed = [F.col(name).alias(f"other_{k}") for k, name in enumerate(others)]
    docs = docs.select(F.coalesce(F.col(id_column).cast("long"), lowest).alias("d"), F.xxhash64(text_column).alias("t"), F.col(text_column).alias("text"), *passed)
    cut = repeated_passages(docs, length, frequent).select("t", "text", "spans", "d", *docs.columns[3:])
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut.schema[3:])
    cut = cut.mapInArrow(tables.tidy(_cut), f"{kinds}, kept binary, n_removed long, n_spans long")
    named = [F.col(f"other_{k}").alias(name) for k, name in enumerate(others)]
    return cut.select(F.nullif("d", lowest).alias(id_column), *named, "kept", "n_removed", "n_spans")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, as sizes and a digest."""
    cut = remove_repeats(tables.read(spark, root, "documents"))
    return cut.select("doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing left go.

    A character that a cut leaves incomplete is dropped.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = remove_repeats(docs, others=others).where("length(kept) > 0 or n_removed = 0")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [x.decode("utf-8", "ignore") for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(text, pa.string()), *batch.columns[1:]], ["text", *batch.schema.names[1:]])

    rest = cut.select("kept", "doc_id", *others)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema[1:])
    return rest.mapInArrow(decode, f"text string, {kinds}").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
