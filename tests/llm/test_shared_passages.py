"""Removal of shared word passages against a scan of all windows, on made-up texts with odd rows."""

import re

import pytest

from shoplens.llm import shared_passages
from shoplens.llm.shared_passages import drop_shared_passages
from tests.llm.test_documents import KINDS, made_up


def expected(rows, length):
    """Kept words, word count and removed spans of each row, by comparing all windows."""
    seen, want = {}, []
    for key, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - length + 1):
            if seen.setdefault(tuple(words[k : k + length]), key) != key:
                gone[k : k + length] = [True] * length
        edges = [k for k in range(len(words) + 1) if (k > 0 and gone[k - 1]) != (k < len(words) and gone[k])]
        want.append((key, " ".join(w for w, g in zip(words, gone) if not g), len(words), list(zip(edges[::2], edges[1::2]))))
    return sorted(want, key=str)


@pytest.mark.parametrize("flush, length", [(shared_passages.FLUSH, 13), (200, 13), (200, 4), (200, 1)])
def test_passages_match_every_window(spark, monkeypatch, flush, length):
    monkeypatch.setattr(shared_passages, "FLUSH", flush)
    rows = made_up(4) + [(None, "one more " * 20, 0, "", ""), (7, "two rows of one id " * 9, 0, "", "")]
    got = drop_shared_passages(spark.createDataFrame(rows, KINDS).repartition(5), length).collect()
    got = [(r.doc_id, r.kept, r.n_words, [(s.start, s.end) for s in r.repeats]) for r in got]
    assert sorted(got, key=str) == expected(rows, length)
    assert sum(b - a for *_, spans in got for a, b in spans) > 1000


def test_a_phrase_of_all_texts_reaches_its_receiver_once_a_task():
    entries = (shared_passages.np.full(5000, 9).astype("uint64"), *(shared_passages.np.arange(5000) for _ in range(4)))
    sent, settled = shared_passages._send([entries], 4, later=False)
    assert sum(len(h) for h in sent.column(1).to_pylist()) == 8
    assert sum(len(d) for d in settled.column(2).to_pylist()) == 8 * 5000


def test_empty_table(spark):
    assert drop_shared_passages(spark.createDataFrame([], KINDS)).count() == 0
