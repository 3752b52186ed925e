"""Packing of tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths). Pieces are placed longest first. Among the open sequences
that can take a piece under every capacity, the one whose remaining capacities
fit it best gets it: the smallest norm of what would remain, or the largest
weighted dot product of demand and remainder.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables

END_ID = 1
BLOCK_PIECES = 8192
_MEMO: dict[str, dict[str, bytes]] = {}


class WordEncoder:
    """Ids of whole texts, encoding each distinct word once.

    For tokenizers whose tokens never span white space. New words are encoded
    together; an alphabetic word ends with its first end-of-word token. The
    words known so far stay in memory for a worker's next tasks, up to ``most``,
    which only bounds memory.
    """

    def __init__(self, path: str, most: int = 100_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.ends = {i for word, i in self.tokenizer.get_vocab().items() if word.endswith("</w>")}
        self.memo, self.most = _MEMO.setdefault(path, {}), most

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        chunks = text.replace("\n", " ").split(" ")
        if new := set(chunks).difference(self.memo):
            if len(self.memo) > self.most:
                self.memo.clear()
                new = set(chunks)
            self._learn(new)
        return b"".join(map(self.memo.__getitem__, chunks))

    def _learn(self, chunks: set[str]) -> None:
        split = {c: _stem_and_mark(c) for c in chunks}
        parts = {part for pair in split.values() for part in pair}.difference(self.memo)
        words = [x for x in parts if _all_letters(x)]
        if words and not self._learn_together(words):
            words = []
        for part in parts.difference(words):
            self.memo[part] = self._ids(part)
        for chunk, (stem, mark) in split.items():
            self.memo[chunk] = self.memo[stem] + self.memo[mark]

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn_together(self, words: list[str]) -> bool:
        ids = self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids
        cuts = [k + 1 for k, i in enumerate(ids) if i in self.ends]
        if len(cuts) != len(words):
            return False
        data = array("I", ids).tobytes()
        self.memo.update((w, data[4 * a : 4 * b]) for w, a, b in zip(words, [0, *cuts], cuts, strict=False))
        return True


def _all_letters(word: str) -> bool:
    """Whether a word is letters only, also once composed and lower-cased.

    The tokenizer does both first, which can turn one letter into a letter and a sign.
    """
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


def _stem_and_mark(chunk: str) -> tuple[str, str]:
    """Part a word from a final full stop or comma, which is a token of its own.

    After a sign that joins a letter, the mark would share its token.
    """
    mark = chunk[-1:] if chunk[-1:] in (".", ",") else ""
    stem = chunk[: len(chunk) - len(mark)]
    if not _all_letters(stem):
        return chunk, ""
    return (stem.lower() if stem.isascii() else stem), mark


def _pieces(path: str, capacity: int, with_ids: bool, known_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path, known_words)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encoder.encode(text or "") + array("I", [END_ID]).tobytes()
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return run


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, with_ids: bool = True, known_words: int = 100_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with id 1, and cut only those above ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if
    asked for, ``ids`` (little-endian unsigned 32-bit). A null text is empty.
    """
    tables.small_batches(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long"), text_column)
    return docs.mapInArrow(tables.tidy(_pieces(tokenizer, capacity, with_ids, known_words)), "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def best_fit(lengths: np.ndarray, tokens: int, documents: int, attention: int, rule: str = "norm", weights: tuple[float, float, float] = (1.0, 1.0, 1.0)) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces; return each one's sequence number and offset.

    ``rule`` is ``norm`` (smallest weighted norm of the remainder) or ``dot``
    (largest weighted dot product). Ties go to the sequence opened first. A
    piece that alone exceeds a capacity is an error.
    """
    lengths = np.asarray(lengths, np.int64)
    capacity = np.array([tokens, documents, attention], np.int64)
    demand = np.stack([lengths, np.ones_like(lengths), lengths * lengths], 1)
    if (demand > capacity).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    scale = np.sqrt(weights) / capacity
    left, number, opened = np.zeros((len(lengths) + 1, 3), np.int64), np.zeros(len(lengths) + 1, np.int64), 0
    sequence, offset, live = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    order = np.argsort(-lengths, kind="stable")
    least = demand.min(0) if len(lengths) else capacity
    for step, item in enumerate(order):
        need = demand[item]
        fits = np.flatnonzero((left[:live] >= need).all(1))
        if len(fits):
            rest = left[fits]
            score = (((rest - need) * scale) ** 2).sum(1) if rule == "norm" else -((rest * scale) * (need * scale)).sum(1)
            k = fits[np.argmin(score)]
        else:
            k, live = live, live + 1
            left[k], number[k], opened = capacity, opened, opened + 1
        sequence[item], offset[item] = number[k], tokens - left[k, 0]
        left[k] -= need
        if step % 256 == 255:  # full sequences take no more part
            keep = np.flatnonzero((left[:live] >= least).all(1))
            left[: len(keep)], number[: len(keep)], live = left[keep], number[keep], len(keep)
    return sequence, offset


def pack(pieces: DataFrame, tokens: int = 4096, documents: int | None = None, attention: int | None = None, rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``.

    Pieces are dealt evenly into blocks of some thousands, each packed on its
    own, so that every block leaves at most a few sequences partly filled.
    Without a stated limit, documents and attention cost never bind. A column
    ``ids`` is joined on after placing, so that blocks stay small.
    """
    with_ids = "ids" in pieces.columns
    stored = tables.store(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    pieces = stored.drop("ids")
    blocks = -(-pieces.count() // BLOCK_PIECES) or 1
    limits = (tokens, documents or tokens, attention or tokens * tokens)

    def place(block: pa.Table) -> pa.Table:
        sequence, offset = best_fit(block["length"].to_numpy(), *limits, rule)
        sequence += block["block"][0].as_py() << 32
        return block.drop_columns("block").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
    placed = dealt.groupBy("block").applyInArrow(place, ", ".join([*columns, "sequence_id long", "offset long"]))
    return (placed.join(stored.select("row", "ids"), "row") if with_ids else placed).drop("row")


def pack_documents(spark: SparkSession, docs: DataFrame, root: str, tokenizer: str | None = None, with_ids: bool = True, known_words: int = 100_000) -> DataFrame:
    """Pack documents into sequences of 4096 tokens, one row for each piece.

    The ``ids`` of a piece belong at its ``offset`` in the sequence. Each worker
    remembers the ids of up to about ``known_words`` words: more save time, but
    take memory from whatever runs beside or after this.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(docs, tokenizer, with_ids=with_ids, known_words=known_words)
    return pack(pieces if with_ids else pieces.drop("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of the whole ``documents`` table goes, with a digest of its ids."""
    return pack_documents(spark, tables.read(spark, root, "documents"), root, with_ids=False, known_words=600_000)
