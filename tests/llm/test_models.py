"""Language, quality and mixing on texts made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import language as L
from shoplens.llm import mixing as M
from shoplens.llm import quality as Q

WORDS = {"en": ["the", "thing", "with", "shall", "water", "night"], "de": ["und", "nicht", "über", "schön", "zwischen", "haus"],
         "fr": ["être", "quelle", "une", "toujours", "eau", "voilà"]}


def texts(n: int, seed: int = 1) -> list[tuple]:
    draw = random.Random(seed)
    return [(i, " ".join(draw.choices(WORDS[lang], k=draw.randint(5, 60))), lang) for i in range(n) for lang in [draw.choice(list(WORDS))]]


def plain_trigrams(text: str) -> np.ndarray:
    words = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text).lower().split())} "
    out = np.zeros(L.BUCKETS, int)
    for trigram, n in Counter(words[i:i + 3] for i in range(len(words) - 2)).items():
        out[L._buckets(np.array([ord(c) for c in trigram], np.uint32))[0]] += n
    return out


def test_trigrams_are_those_of_each_text_alone(monkeypatch):
    draw = random.Random(5)
    own = ["la", "zu", "I", "", " .", "qu", "é", "..a..", "a b"] + ["".join(draw.choices("abé .1", k=draw.randint(0, 90))) for _ in range(200)]
    for part in (1 << 20, 37):
        monkeypatch.setattr(L, "PART", part)
        draw.shuffle(own)
        found = np.concatenate(list(L.trigram_counts(own)))
        assert all((row == plain_trigrams(text)).all() for row, text in zip(found, own)) and len(found) == len(own)


def test_a_single_letter_has_a_language(spark):
    docs = spark.createDataFrame([*texts(300), (901, "I", None), (902, "é", None)], "doc_id bigint, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in L.identify_languages(docs, L.fit_languages(docs)).collect()}
    assert found[901] in WORDS and found[902] in WORDS


def test_languages_of_held_out_texts(spark):
    rows = texts(600)
    odd = [(900, None, "en"), (901, "", "de"), (902, "12 34 !!", "fr"), (903, "the night " * 200_000, None), (904, "ψωμί και νερό " * 20, None)]
    docs = spark.createDataFrame([*rows, *odd, odd[0]], "doc_id bigint, text string, lang string").selectExpr("*", "1 as score")
    model = L.fit_languages(docs.filter(~L.held_out()))
    found = L.identify_languages(docs, model).collect()
    assert len(found) == len(rows) + len(odd) + 1
    own = {r["doc_id"]: r for r in found}
    assert sum(own[i]["lang_pred"] == lang for i, _, lang in rows) >= 0.98 * len(rows)
    assert [own[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3 and own[903]["lang_pred"] == "en" and own[904]["rejected"]
    assert all(0 <= r["score"] <= 1 for r in found)


UNLEARNED = [
    "La mattina dopo il vecchio pescatore scese al porto prima dell'alba, con la rete sulle spalle e il pane nella borsa. "
    "Il mare era calmo e le barche dormivano ancora lungo il molo, mentre una luce debole arrivava dalle colline.",
    "De volgende ochtend liep de oude visser voor zonsopgang naar de haven, met het net over zijn schouder en brood in zijn "
    "tas. De zee was kalm en de boten sliepen nog langs de kade, terwijl er een zwak licht van de heuvels kwam.",
    "Seuraavana aamuna vanha kalastaja käveli satamaan ennen auringonnousua verkko olallaan ja leipä laukussaan. "
    "Meri oli tyyni ja veneet nukkuivat vielä laiturin varrella, kun kukkuloilta tuli heikko valo.",
]


def test_unlearned_languages_in_the_same_script_are_rejected(spark):
    rows = texts(900)
    single = [(2000 + i, word, lang) for i, word in enumerate(["A.", "De.", "La.", "Il.", "Con.", "Ja.", "Era.", "Net."]) for lang in WORDS]
    docs = spark.createDataFrame([*rows, *single], "doc_id bigint, text string, lang string")
    asked = spark.createDataFrame([*rows, *((3000 + i, t, None) for i, t in enumerate(UNLEARNED))], docs.schema)
    found = {r["doc_id"]: r["rejected"] for r in L.identify_languages(asked, L.fit_languages(docs)).collect()}
    assert all(found[3000 + i] for i in range(len(UNLEARNED)))
    assert sum(found[i] for i, _, _ in rows) <= 0.01 * len(rows)


def test_nothing_to_learn_languages_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    assert [r["lang_pred"] for r in L.identify_languages(docs, L.fit_languages(docs)).collect()] == ["und"]
    assert L.identify_languages(docs.limit(0), L.fit_languages(docs.limit(0))).count() == 0


def test_quality_of_held_out_texts(spark):
    draw = random.Random(2)
    good = [(i, text + ".", 1) for i, text, _ in texts(300)]
    bad = [(1000 + i, " ".join(w.upper() + "!!" for w in text.split()), 0) for i, text, _ in texts(300, 3)]
    rows = good + bad
    draw.shuffle(rows)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None), (5001, "")], "doc_id bigint, text string").selectExpr("*", "1 as score")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5000, None)], "doc_id bigint, quality int")
    found = {r["doc_id"]: r for r in Q.score_quality(docs, Q.learn_quality(docs, labels.filter(~Q.held_out()))).collect()}
    assert sum(found[i]["predicted"] == q for i, _, q in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found.values()) and len(found) == len(rows) + 2


@pytest.mark.parametrize("quality,predicted", [(1, 1), (0, 0)])
def test_labels_of_one_kind(spark, quality, predicted):
    docs = spark.createDataFrame([(1, "some text"), (2, "more")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, quality)], "doc_id bigint, quality int")
    assert {r["predicted"] for r in Q.score_quality(docs, Q.learn_quality(docs, labels)).collect()} == {predicted}


def test_sources_reach_their_weights(spark):
    sizes = {"a": 6000, "b": 2000, None: 1000, "c": 500}
    rows = [(i * 10 + k, "x" * 10, s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "'old' as copy", "1 as rate")
    mixed = M.mix_sources(docs)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == ["doc_id", "text", "source", "rate", "copy"]
    assert all(abs(counts[s] / (len(rows) / 4) - 1) < 0.12 for s in sizes)
    again = M.mix_sources(docs.repartition(9))
    assert sorted(map(tuple, mixed.select("doc_id", "copy").collect())) == sorted(map(tuple, again.select("doc_id", "copy").collect()))
    weighted = {r["source"]: r["count"] for r in M.mix_sources(docs, {"a": 1, "c": 3}).groupBy("source").count().collect()}
    assert set(weighted) == {"a", "c"} and 2.5 < weighted["c"] / weighted["a"] < 3.5


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    rows = [(None, f"text {i:04}", "a") for i in range(600)] + [(i, "some text", "b") for i in range(200)]
    mixed = M.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert 300 < mixed.filter("source = 'a'").count() < 500


def test_mixing_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (None, "", "s"), (2, "ab", "s")], "doc_id bigint, text string, source string")
    counts = {(r["doc_id"], r["text"], r["source"]) for r in M.mix_sources(docs).collect()}
    assert counts <= {(1, None, None), (None, "", "s"), (2, "ab", "s")}
    assert M.mix_sources(docs.limit(0)).count() == 0
