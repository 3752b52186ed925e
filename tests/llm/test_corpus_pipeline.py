"""All stages together on a small corpus made up for the test."""

import random

import corpus_pipeline

WORDS = {
    "en": "the a house river of and with stone light under morning walks slowly toward market where people speak".split(),
    "junk": "buy now click here win free prize cheap offer casino deal bonus cash urgent winner".split(),
    "fr": "le la maison rivière de et avec pierre lumière sous matin marche lentement vers marché où gens parlent".split(),
}


def text(pick, lang, words=120):
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "", "", "."]) for _ in range(words))


def test_stages_on_odd_rows(spark, tmp_path):
    pick = random.Random(8)
    rows = [(k, text(pick, lang), lang) for k, lang in enumerate(["en", "fr"] * 40)]
    junk = [(200 + k, text(pick, "junk"), "en") for k in range(40)]
    near = [(300, rows[0][1] + " end", "en"), (301, rows[1][1], "fr")]
    odd = [(400, None, None), (401, "", "en"), (402, "12 34 !?", None), rows[3], rows[3]]
    docs = [(i, t, lang, None, None if t is None else len(t)) for i, t, lang in rows + junk + near + odd]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i, *_ in rows] + [(i, 0, 0) for i, *_ in junk[:20]] + [(i, 0, 1) for i, *_ in junk[20:]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert kept == {i for i, *_ in rows}
    places = {}
    for r in packed:
        assert len(r.ids) == 4 * r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
