"""Phrases against a plain search, and notices with changed words."""

import random
import re

from shoplens.llm import licenses as L
from shoplens.llm.license_texts import NOTICES, PHRASES


def plain(text: str) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    phrases = {label: phrase.split() for label, phrase in PHRASES.items()}
    return len(words), sorted((i, k) for k, p in phrases.items() for i in range(len(words)) if words[i:i + len(p)] == p)


def test_phrases_match_plain_search():
    draw, automaton = random.Random(2), L.Automaton(PHRASES, NOTICES)
    parts = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "the", "under", "version", "é", "Licensed", "CC BY-NC 4.0",
             "MIT license", "İ", "work", "is", "2", "0", "nc", " ", "a-b", "this work is licensed under the"]
    for _ in range(3000):
        text = draw.choice([" ", ", ", "-"]).join(draw.choice(parts) for _ in range(draw.randint(0, 40)))
        n, phrases, _ = L.scan(text.encode(), automaton)
        assert (n, sorted((p["start"], p["label"]) for p in phrases)) == plain(text)


def test_automaton_gives_the_longest_runs():
    draw = random.Random(3)
    templates = [" ".join(draw.choice("abc") for _ in range(12)) for _ in range(4)]
    automaton = L.Automaton({}, {str(k): [t] for k, t in enumerate(templates)})
    for _ in range(200):
        text = [draw.choice("abcd") for _ in range(30)]
        found = {at: length for at, length, _ in automaton.runs(" ".join(text).encode())}
        for i in range(30):
            longest = max(n for n in range(i + 2) if n == 0 or any(" ".join(text[i - n + 1:i + 1]) in t for t in templates))
            assert found.get(i, 0) == longest


GNU_NOTICE = """This {thing} is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."""


def test_licences_and_versions_are_told_apart():
    automaton = L.Automaton(PHRASES, NOTICES)
    texts = {
        GNU_NOTICE.format(thing="program", name="General Public License", version="2"): ["gpl-2.0"],
        GNU_NOTICE.format(thing="library", name="General Public License", version="3"): ["gpl-3.0"],
        GNU_NOTICE.format(thing="library", name="Lesser General Public License", version="2.1"): ["lgpl-2.1"],
        GNU_NOTICE.format(thing="tool", name="Affero General Public License", version="3"): ["agpl-3.0"],
        "This work is licensed under the GNU General Public License, version 2": ["gpl-2.0"],
        "This work is licensed under the GNU General Public License, version 9": [],
        "Licensed under the Apache License, Version 1.1": ["apache-1.1"],
        "Licensed under the Apache License, Version 7.1": [],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": ["cc-by-sa-3.0"],
        "subject to the terms of the Mozilla Public License, v. 2.0. If a copy": ["mpl-2.0"],
    }
    for text, labels in texts.items():
        assert [n["label"] for n in L.scan(f"x {text} y".encode(), automaton)[2]] == labels, text
    for label, notices in NOTICES.items():
        for notice in notices:
            assert [n["label"] for n in L.scan(notice.encode(), automaton)[2]] == [label], notice


def test_changed_and_repeated_notices(spark):
    changed = NOTICES["mit"][1].replace("free of charge", "at no cost")
    texts = ["x " + changed + " zz", (NOTICES["isc"][0] + " ") * 3, "Licensed under CC BY-NC 4.0.", "the of software license", None, "",
             "word " * 600_000 + "MIT License"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, "again")], "doc_id bigint, text string").selectExpr("*", "1 as phrases")
    rows = [r for r in L.find_licenses(docs).collect() if r["n_words"] != 1]
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts)
    assert [(n["label"], n["start"]) for n in found[0]["notices"]] == [("mit", 1)] and 0.9 < found[0]["notices"][0]["covered"] < 1
    assert [n["label"] for n in found[1]["notices"]] == ["isc"] * 3
    assert [n["label"] for n in found[2]["notices"]] == ["cc-by-nc-4.0"] and found[2]["phrases"][0]["label"] == "cc-by"
    assert not found[3]["notices"] and found[4]["n_words"] == found[5]["n_words"] == 0
    assert found[6]["phrases"][0]["start"] == 600_000
    assert L.find_licenses(docs.limit(0)).count() == 0
