"""The stages one after the other; all documents are made up for the test."""

import random

import corpus_pipeline as C

WORDS = {"en": ["the", "thing", "with", "shall", "water", "night", "good"], "de": ["und", "nicht", "über", "schön", "haus", "zwischen"]}


def documents(spark):
    draw = random.Random(8)
    rows = [(i, " ".join(draw.choices(WORDS[lang], k=60)), lang, f"s{i % 3}") for i in range(200) for lang in [draw.choice(["en", "de"])]]
    rows += [(300 + i, rows[0][1], "en", "s0") for i in range(40)]
    rows += [(400, None, None, None), (401, "", "en", "s1"), (402, "4 5 6", "en", "s1"), (None, rows[5][1], None, None),
             (403, " ".join(WORDS["en"] * 5) + " with jo@x.org or 1.2.3.4 shall the thing", None, "s2")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").selectExpr(
        "*", "cast(length(text) as bigint) as n_chars", "'kept' as score", "1 as n")


def test_each_stage_decides_about_all_it_gets(spark):
    stages, docs = dict(C.STAGES), documents(spark)
    known = stages["language"](spark, docs, "").persist()
    ids = {r["doc_id"] for r in known.collect()}
    assert not ids & {400, 401, 402} and ids >= {None, 403, *range(200), *range(300, 340)}
    single = stages["near_copies"](spark, known, "").persist()
    assert {r["doc_id"] for r in single.collect()} == {None, 403, *range(200)}
    clean = stages["private_data"](spark, single, "").persist()
    text = clean.filter("doc_id = 403").first()
    assert "[EMAIL] or [IP]" in text["text"] and text["n_chars"] == len(text["text"]) and clean.count() == single.count()
    mixed = stages["mixing"](spark, clean, "").persist()
    assert {r["doc_id"] for r in mixed.collect()} <= {r["doc_id"] for r in clean.collect()}
    assert known.columns == single.columns == clean.columns == mixed.columns == docs.columns
    assert stages["tokens"](spark, mixed, "").filter("n_tokens > 0").count() == mixed.count()


def test_no_documents(spark, tmp_path):
    documents(spark).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert C.run(spark, str(tmp_path)).count() == 0
