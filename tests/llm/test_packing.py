"""Token ids and places of packed documents against the tokenizer itself."""

import os
import random
import sys
import unicodedata
import zlib
from array import array

import pytest

from shoplens.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no folder with the tokenizer")


def plain_ids(text: str) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids


def test_words_of_any_script_before_a_mark():
    pick = random.Random(3)
    letters = [chr(c) for c in range(0xA0, 0x30000) if unicodedata.category(chr(c))[0] in "LM"]
    words = ["".join(pick.choices(letters, k=pick.randrange(1, 5))) + pick.choice([",", ".", "", "..", "!"]) for _ in range(3000)]
    words += ["जड़,", "אשׁ,", "İ,", "ΑΣ.", "é,", "don't.", "x,.", ",", "A1."]
    text = " ".join(words)
    assert list(array("I", packing.WordEncoder(PATH, 100).encode(text))) == plain_ids(text)
    assert sys.byteorder == "little"


def test_every_piece_is_whole_and_gapless(spark, tmp_path):
    # Made-up texts: long, empty, null, repeated, and a clashing column name.
    pick = random.Random(4)
    texts = [" ".join(pick.choices(["alpha", "beta,", "Gamma.", "naïve", "42"], k=n)) for n in (3, 9000, 50, 700, 4095, 4096, 4097)] + [None, "", "twice", "twice"]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(spark, docs, "", PATH).collect()
    for k, text in enumerate(texts):
        ids = plain_ids(text or "") + [1]
        mine = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [r.start for r in mine] == list(range(0, len(ids), 4096))
        assert [list(array("I", r.ids)) for r in mine] == [ids[a : a + 4096] for a in range(0, len(ids), 4096)]
        assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in mine)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        ends = [0] + [a + n for a, n in sorted(placed)]
        assert [a for a, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 4096
    assert len(sequences) <= -(-sum(r.length for r in rows) // 4096) + 1
