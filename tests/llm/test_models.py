"""Classifiers, tokenizers, packing, search, archives and URL rules on small made-up rows."""

import os
import random
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import host_reputation, language_id, packing, pieces, quality, vector_search, warc
from tests.helpers import data_dir

ODD = [(900, None), (901, ""), (902, "123 !?"), (903, "word " * 30000), (903, "word " * 30000), (None, "the of")]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_languages_on_held_out_labels(spark):
    root = data_dir("sf0.01")
    got = language_id.document_languages(spark, root).join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    assert got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    found = language_id.identify(docs, {"aa": b"some words", "bb": "autres mots".encode()}).collect()
    assert len(found) == len(ODD) and [r.lang_pred for r in found[:3]] == ["und"] * 3
    assert language_id.identify(docs, {}).where("rejected").count() == len(ODD)


def test_unclear_languages_are_rejected(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    known = docs.where(~language_id.in_held_out_fold("doc_id")).select(F.col("doc_id").alias("id"), "text", "lang")
    dictionaries, pick = language_id.fit_dictionaries(known), random.Random(5)
    noise = [(k, "".join(pick.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(20_000))) for k in range(40)]
    assert language_id.identify(spark.createDataFrame(noise, "doc_id long, text string"), dictionaries).where("rejected").count() == 40
    clear = language_id.identify(docs.where(language_id.in_held_out_fold("doc_id")), dictionaries).join(docs, "doc_id").where("lang = lang_pred")
    assert clear.agg(F.avg(F.col("rejected").cast("int"))).first()[0] < 0.02
    without = language_id.identify(docs.where("lang = 'de'"), {k: v for k, v in dictionaries.items() if k != "de"})
    assert without.agg(F.avg(F.col("rejected").cast("int"))).first()[0] > 0.6


def test_language_stage_judges_each_row_by_its_text(spark):
    english, french = "the words of a text that is long enough to learn from", "les mots du texte qui est assez long pour apprendre"
    rows = [(1, english, "en"), (1, "123", "en"), (None, None, "fr"), (None, french, None), (2, french, "fr")]
    kept = language_id.keep_identified(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.text for r in kept.collect()) == [french, french, english]
    assert kept.columns == ["doc_id", "text", "lang"]


def test_grades_on_unseen_documents(spark):
    root = data_dir("sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = quality.label_grades(spark.read.parquet(f"{root}/labels.parquet"))
    model = quality.fit_on_sample(docs, labels.where("doc_id % 4 <> 0"))
    assert (np.diff(model.thresholds) >= 0).all()
    rest = quality.grade(docs.where("doc_id % 4 = 0"), model).join(labels, "doc_id")
    right = rest.groupBy("grade").agg(F.avg((F.col("selected") == (F.col("grade") == 2)).cast("int")).alias("x")).collect()
    assert {r.grade: r.x > 0.85 for r in right} == {0: True, 1: True, 2: True}
    assert quality.grade(spark.createDataFrame(ODD, "doc_id long, text string"), model).count() == len(ODD)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 4097, 3000)
    sequence, offset = packing.best_fit(lengths, 4096, 12, 9_000_000 + 4096**2 // 2, rule)
    for s in np.unique(sequence):
        mine = sequence == s
        order = np.argsort(offset[mine])
        assert (offset[mine][order] == np.concatenate([[0], np.cumsum(lengths[mine][order])[:-1]])).all()
        assert lengths[mine].sum() <= 4096 and mine.sum() <= 12
    assert len(np.unique(sequence)) <= 1.1 * lengths.sum() / 4096


def test_packed_sequences_hold_every_token(spark):
    path = tokenizer("word_bpe_49k.json")
    encoder, texts = packing.WordEncoder(path), {}
    for r in packing.pack_documents(spark, spark.createDataFrame(ODD, "doc_id long, text string"), "", path).collect():
        assert len(r.ids) == 4 * r.length
        texts.setdefault((r.doc_id, r.piece), []).append(bytes(r.ids))
    for key, text in ODD:
        want = encoder.encode(text or "") + array("I", [packing.END_ID]).tobytes()
        parts = [texts[key, k] for k in range(-(-len(want) // (4 * 4096)))]
        assert b"".join(p[0] for p in parts) == want
        assert {len(p) for p in parts} == {sum(k == key for k, _ in ODD)}


def test_word_encoder_equals_the_tokenizer():
    encoder = packing.WordEncoder(tokenizer("word_bpe_49k.json"))
    for text in ("It's  a\ttest.\nÉté, ΣΑΣ x<|endoftext|>y 12,5", "", " ", "naïve é ́a 東京 don't.", "Word. word, WORD"):
        assert encoder.encode(text) == array("I", encoder.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def test_pieces_score_best_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    codec = pieces.PieceCodec(tokenizer("piece_bpe_32k.model"))
    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    known = {model.id_to_piece(i): model.get_score(i) for i in range(259, model.get_piece_size())}
    for word in ("▁hello", "▁straightforward", "▁été", "▁naïveté"):
        best = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max([best[k] + known[word[k:end]] for k in range(end) if word[k:end] in known] + [best[end - 1] + codec.uncovered])
        ids = codec.segment(word)
        assert sum(model.get_score(i) for i in ids) == pytest.approx(best[-1])
    for text in ("Hello  world\n", " a ", "\U0001f600 Ａ\x00", "x" * 500):
        assert codec.decode(codec.encode(text)) == text == model.decode(codec.encode(text).tolist())
    assert pieces.encode_texts(spark.createDataFrame(ODD, "doc_id long, text string"), tokenizer("piece_bpe_32k.model")).where("restored").count() == len(ODD)


def test_encoded_documents_decode_to_their_texts(spark):
    root, codec = data_dir("sf0.001"), pieces.PieceCodec(tokenizer("piece_bpe_32k.model"))
    rows = pieces.encoded_documents(spark, root, tokenizer("piece_bpe_32k.model")).join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id").limit(50).collect()
    assert rows and all(len(r.ids) == r.n_pieces and codec.decode(array("I", r.ids)) == (r.text or "") for r in rows)


def test_neighbours_against_brute_force(spark):
    pick = np.random.default_rng(4)
    rows = [(k, pick.normal(size=16).tolist()) for k in range(600)]
    rows += [(1000 + k, rows[3][1]) for k in range(60)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, [1.0] * 16)]
    good = [(i, np.array(v)) for i, v in rows if i is not None and i < 2000]
    got = {}
    for r in vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, v in good:
        if q % 20 == 0:
            want = [i for _, i in sorted((-float(v @ x), i) for i, x in good if i != q)[:10]]
            assert len(got[q]) == 10
            hits += len(set(want) & set(got[q]))
    assert hits >= 9 * len(got)


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ b", "same"), (5, None, "same"), (3, "http://c/", "same"), (2, "x", None), (4, "y", ""), (None, "z", "own"), (9, "w", "é" * 800_000)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}/w")
    got = {r.page_id: r for r in warc.read_records(index, f"file://{tmp_path}/w").collect()}
    assert {k: r.refers_to for k, r in got.items()} == {1: 5, 5: None, 3: 5, 2: 4, 4: None, None: None, 9: None}
    assert bytes(got[9].payload).decode() == rows[-1][2] and got[1].payload_bytes == 4 and got[1].payload is None
    one = warc.read_records(index.where("page_id = 5"), f"file://{tmp_path}/w").collect()
    assert [bytes(r.payload) for r in one] == [b"same"]


def test_host_rules_and_reputation(spark):
    urls = ["http://A.net/x", "https://b.example.net/en/1?q", "http://example.net", "nothing", None, "http://x.org/fr/#a", "http://notexample.com/de/", "http://s.example.com/de/"]
    pages = [(k, u) for k, u in enumerate(urls)] + [(100 + k, f"http://{'bad' if k % 2 else 'fine'}.shop.co.uk/{k}") for k in range(80)]
    outcomes = [(100 + k, k % 2) for k in range(80)]
    got = {r.page_id: r for r in host_reputation.judge(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "page_id long, bad int")).collect()}
    assert [got[k].rule for k in range(8)] == ["net/", "example.net/en/", None, None, None, "org/fr/", None, "example.com/de/"]
    assert (got[0].host, got[0].path, got[4].host, got[1].path) == ("a.net", "/x", "", "/en/1")
    assert got[101].verdict == "block" and got[100].verdict == "allow"
