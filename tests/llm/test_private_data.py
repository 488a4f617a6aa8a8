"""Identifiers against a plain search with re; all texts and persons are made up for the test."""

import hashlib
import math
import random
import re

import pytest

from shoplens.llm import private_data as P

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> str:
    found = [(m.start(), k, kind, m.end()) for k, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text) if valid(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def random_texts(n: int) -> list[str]:
    draw = random.Random(1)
    parts = ["a", "b@", "@", ".", "x.y", "1", "12", " ", "-", "+", "+1", "(", ")", "4111111111111111", "1.2.3.4", ".5.6",
             "255", "256", "é", "😀", "_", "a@b.c", "%", "4111 1111 1111 1111"]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(n)]


def test_identifiers_match_plain_search(spark, tmp_path):
    texts = [*random_texts(1500), None, "", "1 " * 3000 + "a@b.c " * 2000, "a" * 100_000 + "@b" + ".c" * 20_000]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[0]], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = P.private_data_spans(spark, str(tmp_path)).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        plain = plain_spans(texts[r["doc_id"]] or "")
        assert r["base_sha256"] == hashlib.sha256(plain.encode()).hexdigest()
        assert ",".join(s for s in r["spans"].split(",") if not s.startswith("term")) == plain
        assert [r[f"n_{k}"] for k in PLAIN] == [plain.count(k) for k in PLAIN]


def with_person(n: int) -> list[tuple]:
    return [(i, f"w{i} x{i * 7 % 31} Zorblatt q{i % 5} wrote from zor@x.org on day{i} y{i * 3}") for i in range(n)]


def test_terms_that_reveal_a_person_are_replaced_everywhere(spark):
    clean = [(100 + i, f"others wrote from day{i} on") for i in range(200)]
    docs = spark.createDataFrame([*with_person(12), *clean, (900, "Only Zorblatt, é 1.2.3.4."), (901, None), (902, "")],
                                 "doc_id bigint, text string").selectExpr("*", "'kept' as term", "1 as email", "2 as _cuts_of")
    done = {r["doc_id"]: r for r in P.sanitise(docs).collect()}
    assert done[900]["text"] == "Only , é [IP]." or done[900]["text"] == "Only [TERM], é [IP]."
    assert "Zorblatt" not in done[3]["text"] and "[EMAIL]" in done[3]["text"]
    assert done[100]["text"] == "others wrote from day0 on" and done[901]["text"] is None and done[902]["text"] == ""
    assert {(r["term"], r["email"]) for r in done.values()} == {("kept", 1)} and len(done) == 215


def test_copies_of_a_text_are_no_evidence(spark):
    copied = [(i, f"Quellorn the elder lives at the old mill zor@x.org since a long cold winter {i % 3}") for i in range(50)]
    docs = spark.createDataFrame([*copied, *[(100 + i, f"clean text {i}") for i in range(100)]], "doc_id bigint, text string")
    texts = [r["text"] for r in P.sanitise(docs).filter("doc_id < 100").collect()]
    assert all(t.startswith("Quellorn the elder lives at the old mill [EMAIL] since") for t in texts)


def varied(i: int) -> str:
    return " ".join(hashlib.md5(f"{i} {j}".encode()).hexdigest()[:6] for j in range(12))


def test_name_in_a_fixed_signature_is_replaced(spark):
    signed = [(i, f"{varied(i)} Quellorn Vashti, Head of Sales, qv@x.org") for i in range(12)]
    copied = [(100 + i, f"{varied(0)} Zorblatt sells old mills, ask qv@x.org {i % 40}") for i in range(200)]
    clean = [(1000 + i, f"{varied(1000 + i)} head of sales") for i in range(200)]
    docs = spark.createDataFrame([*signed, *copied, *clean, (5000, "Only Quellorn."), (5001, "Only Zorblatt.")], "doc_id bigint, text string")
    done = {r["doc_id"]: r["text"] for r in P.sanitise(docs).collect()}
    assert not any(name in text for text in done.values() for name in ("Quellorn", "Vashti"))
    assert done[5001] == "Only Zorblatt." and done[1000].endswith("head of sales")


def test_disclosure_equals_a_plain_count(spark):
    draw, names = random.Random(4), ["anna", "bo", "cleo", "dan"]
    rows = [f"{varied(i)} {draw.choice(names)} of {draw.choice(['x', 'y', 'z'])}@x.org {varied(-i)}" if i % 3 == 0 else
            f"{varied(i)} {draw.choice([*names[:2], 'others', 'no one'])} {varied(-i)}" for i in range(400)]
    rows += [f"{varied(i)} unique{i % 2} at v{i % 2}@x.org" for i in range(1000, 1010)]
    docs = spark.createDataFrame(list(enumerate([*rows, *rows[:50]])), "doc_id bigint, text string")
    found = {r["term"]: r["disclosure"] for r in P.revealing_terms(docs, P.scan(docs)).collect()}

    words = [set(re.split(r"\W+", text)) for text in rows]
    near = [(m[0], re.split(r"\W+", t[:m.start()])[-6:-1] + re.split(r"\W+", t[m.end():])[1:6])
            for t in rows if (m := re.search(r"\w@x.org|\w\d@x.org", t))]
    want: dict[str, float] = {}
    for who in {w for w, _ in near}:
        own = [terms for w, terms in near if w == who]
        for term in {t for terms in own for t in terms}:
            both, n_term, n = sum(term in terms for terms in own), sum(term in w for w in words), len(rows)
            if both >= 3:
                want[term] = max(want.get(term, 0), math.log(both * n / n_term / len(own)) / math.log(n / len(own)))
    want = {t: d for t, d in want.items() if d >= P.GENERALISE}
    assert want.keys() == found.keys() >= {"unique0", "unique1"} and all(abs(found[t] - d) < 0.02 for t, d in want.items())


def test_large_groups_of_near_copies_weigh_about_one(spark):
    changed = [" ".join(w if random.Random(f"{i} {k}").random() > 0.02 else f"new{i}" for k, w in enumerate(varied(7).split() * 1 + [
        f"word{j}" for j in range(100)])) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate([*changed, *[varied(i) for i in range(100, 200)]])), "doc_id bigint, text string")
    assert 100 <= P.text_weights(P.scan(docs))[1] < 103


def test_overlapping_spans_are_cut_once(spark):
    docs = spark.createDataFrame([(1, "a 4111111111111111@x.org +1 017 555 7713 b")], "doc_id bigint, text string")
    assert P.sanitise(docs).first()["text"] == "a [CARD] [PHONE] b" or P.sanitise(docs).first()["text"] == "a [EMAIL] [PHONE] b"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, x int")
    assert P.sanitise(docs).columns == ["doc_id", "text", "x"] and P.sanitise(docs).count() == 0
