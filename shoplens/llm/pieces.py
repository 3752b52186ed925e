"""Encoding and decoding text with the pieces of a SentencePiece model.

An Aho-Corasick automaton finds every piece that ends at each character. One
pass over the text relaxes the best score at that character from each of them
(Viterbi), so the segmentation has the highest total score. Characters that no
piece covers become byte pieces. Models trained by merging pairs cut many words
differently in their own library, so these ids do not suit a language model that
was trained with it; both ways decode to the same text.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables

SPACE = "▁"
_MEMO: dict[str, dict[str, bytes]] = {}
_MEMO_WORDS = 500_000
_LONG = 100


class PieceCodec:
    """Encodes and decodes with the model file at ``path``.

    Each distinct word is segmented once: no piece continues past a word into
    the next space. The words known so far stay in memory for a worker's next
    tasks, up to a limit that only bounds memory.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.automaton, self.bytes, self.texts = ahocorasick.Automaton(), {}, []
        least = 0.0
        for i in range(model.get_piece_size()):
            piece, score = model.id_to_piece(i), model.get_score(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.texts.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.texts.append(b"")
            else:
                self.automaton.add_word(piece, (len(piece), score, i))
                self.texts.append(piece.replace(SPACE, " ").encode())
                least = min(least, score)
        self.automaton.make_automaton()
        self.uncovered = least - 10
        self.memo = _MEMO.setdefault(path, {})

    def segment(self, text: str) -> list[int]:
        """The ids of the best segmentation; ties go to the longer last piece."""
        best, back, reached = [0.0] + [0.0] * len(text), [(0, -1)] * (len(text) + 1), 0
        for last, (size, score, i) in self.automaton.iter(text):
            while reached <= last:
                best[reached + 1], back[reached + 1] = best[reached] + self.uncovered, (reached, -1)
                reached += 1
            total = best[last + 1 - size] + score
            if total > best[last + 1]:
                best[last + 1], back[last + 1] = total, (last + 1 - size, i)
        for k in range(reached, len(text)):
            back[k + 1] = (k, -1)
        ids, at = [], len(text)
        while at:
            start, i = back[at]
            ids += [i] if i >= 0 else [self.bytes[b] for b in reversed(text[start:at].encode())]
            at = start
        return ids[::-1]

    def encode(self, text: str) -> array:
        """Ids of a whole text, which gets a space in front as the models expect."""
        ids = array("I")
        if text:
            words = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE))
            for word in set(words).difference(self.memo):
                if len(self.memo) > _MEMO_WORDS:
                    self.memo.clear()
                if len(word) <= _LONG:
                    self.memo[word] = array("I", self.segment(word)).tobytes()
            known = self.memo.get
            ids.frombytes(b"".join(known(w) or array("I", self.segment(w)).tobytes() for w in words))
        return ids

    def decode(self, ids: array) -> str:
        """The text of some ids, without the space in front."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, model: str, with_ids: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns the id column, ``n_pieces``, ``ids_crc32`` (of little-endian
    unsigned 32-bit ids), ``restored`` (whether decoding gives back the text)
    and, if asked for, ``ids``. A null text is empty and has no pieces. The
    character that stands for a space decodes to a space. Repeated rows are each
    encoded; other columns are ignored, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                ids = codec.encode(text or "")
                restored = codec.decode(ids) == (text or "").replace(SPACE, " ")
                rows.append((len(ids), zlib.crc32(ids.tobytes()), restored, np.array(ids, np.int32) if with_ids else None))
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int32()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["id", "n_pieces", "ids_crc32", "restored", "ids"])

    tables.small_batches(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return docs.mapInArrow(run, "id long, n_pieces long, ids_crc32 long, restored boolean, ids array<int>").withColumnRenamed("id", id_column)


def encoded_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Encode all ``documents``; one row each with its ids, their number and a digest."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(tables.read(spark, root, "documents"), model)
