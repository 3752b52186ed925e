"""Text operators against brute force, on small made-up texts with odd rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import jaccard_join, suffix_dedup
from shoplens.llm.jaccard_join import similar_text_groups
from shoplens.llm.paragraph_sketch import edited_fingerprints
from shoplens.llm.suffix_dedup import remove_repeats

KINDS = "doc_id long, text string, id int, s string, h string"


def made_up(seed: int, count: int = 70) -> list[tuple]:
    """Texts that share passages, with copies, near copies, nulls and extremes."""
    pick = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "délta", "x", "y", "lorem", "ipsum.", "dolor\n", "sit"]
    text = lambda n: " ".join(pick.choice(words) + str(pick.randrange(40)) for _ in range(n))
    base = [text(60) for _ in range(8)]
    rows = []
    for _ in range(count):
        parts = pick.choice(base).split(" ")
        if pick.random() < 0.7:
            parts[pick.randrange(len(parts))] = "edit" + str(pick.random())
        rows.append(" ".join(parts) + (text(pick.randrange(1, 40)) if pick.random() < 0.4 else ""))
    rows += [None, "", "   \n\t", "one two", "one  TWO", "a" * 700, "ab" * 400, rows[0], rows[0], text(4000)]
    return [(7 * k, t, k, "clash", None) for k, t in enumerate(rows)]


def test_similar_groups_match_all_pairs(spark):
    rows = made_up(1)
    sets = {}
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_groups(spark.createDataFrame(rows, KINDS)).collect()}
    assert got == {k: (len(sets[k]), root[k]) for k in sets}
    assert len(set(root.values())) < len(sets) - 10


@pytest.mark.parametrize("frequent", [suffix_dedup.FREQUENT, 4, 1])
def test_repeats_match_every_window(spark, frequent):
    rows = made_up(2) + [(None, "b" * 150, 0, "", "")]
    seen, want = set(), {}
    for key, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        want[key] = (bytes(x for x, y in zip(data, gone) if not y), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]))
    got = remove_repeats(spark.createDataFrame(rows, KINDS).repartition(5), frequent=frequent).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == want
    assert sum(w[1] for w in want.values()) > 1000


def test_a_common_phrase_is_spread_over_tasks():
    pick, phrase = random.Random(6), "written by the same hand as all the other texts of this paper"
    other = lambda: "".join(pick.choice("abcdefgh ") for _ in range(150))
    texts, ids = pa.array([other() + phrase + other() for _ in range(300)]), pa.array(range(300))
    listed = suffix_dedup._list_anchors(100, 33, 1)(iter([pa.RecordBatch.from_arrays([ids, texts], ["d", "text"])]))
    found = {}
    for batch in suffix_dedup._repeated_anchors(100)(listed):
        for d, a in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found.setdefault(d, []).append(a)
    docs = pa.RecordBatch.from_arrays([ids, ids, texts, pa.array([found.get(k) for k in range(300)], pa.list_(pa.int64()))], ["d", "t", "text", "anchors"])
    load = np.zeros(8, int)
    for batch in suffix_dedup._sorted_runs(suffix_dedup.Layout(100, 33), 8)(iter([docs])):
        for row in batch.to_pylist():
            load[row["p"]] += len(row["d"])
    assert load.min() > 0 and load.max() < 1.5 * load.mean()


def test_fingerprints_tell_shared_paragraphs(spark):
    rows = made_up(3, 20)
    got = {r.doc_id: r for r in edited_fingerprints(spark.createDataFrame(rows, KINDS)).collect()}
    split = lambda t: set(re.findall(r"[^\n]{200,}?[.!?](?=[ \t\n\x0b\f\r])|[^\n]+", t))
    like = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for k, (key, text, *_) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        row = got[key]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(like(split(text), split(edited)))
        assert row.near_next == pytest.approx(like(split(text), split(after)))
    assert got[rows[0][0]].fingerprint == got[rows[-2][0]].fingerprint


def test_empty_tables(spark):
    none = spark.createDataFrame([], KINDS)
    assert similar_text_groups(none).count() == remove_repeats(none).count() == edited_fingerprints(none).count() == 0


def test_repeated_rows_keep_their_text(spark):
    rows = [(1, "z" * 50 + "many words " * 30, 0, "", "")] * 2
    got = remove_repeats(spark.createDataFrame(rows, KINDS)).collect()
    assert len(got) == 2 and got[0] == got[1]
    assert {r.component_id for r in similar_text_groups(spark.createDataFrame(rows, KINDS)).collect()} == {1}


def test_one_row_of_each_group_stays(spark, tmp_path):
    # Made-up texts: copies under one id, copies without an id, one id with two texts, a near copy.
    text = {k: " ".join(f"{k}{i}" for i in range(60)) for k in "abcd"}
    rows = [(1, text["a"]), (1, text["a"]), (1, text["b"]), (2, text["b"] + " end"), (None, text["c"]), (None, text["c"]), (3, text["a"]), (3, text["d"]), (4, None), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, t string, rows string")
    kept = jaccard_join.keep_one_per_group(spark, docs, "")
    want = [(1, text["a"]), (1, text["b"]), (None, text["c"]), (3, text["d"]), (4, None), (4, None), (5, "")]
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(map(str, spark.createDataFrame(want, "doc_id long, text string").collect()))
