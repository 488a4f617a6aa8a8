"""Near-copy groups against brute force over all pairs; the texts are made up for the test."""

import random
import re

from shoplens.llm.near_copies import near_copies


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute(rows: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets, group = {i: shingles(t) for i, t in rows.items()}, {i: i for i in rows}
    ids = sorted(rows)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def test_groups_match_brute_force(spark):
    draw = random.Random(6)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "the", "The"]
    rows: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one two", 4: "ONE  two", 5: "one two three", 6: "a\x1fb c", 7: "x " * 9000}
    for _ in range(60):
        base = [draw.choice(vocabulary) for _ in range(draw.choice([5, 8, 30, 120, 400]))]
        for _ in range(draw.randint(1, 5)):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(copy) // 40))):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            rows[len(rows) + draw.randint(0, 1) * 1000] = " ".join(copy[:len(copy) - draw.randint(0, len(copy) // 6)])
    docs = spark.createDataFrame(list(rows.items()), "doc_id bigint, text string").selectExpr("*", "1 as n", "2 as component_id")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(docs.repartition(6)).collect()}
    assert found == brute(rows)


def test_large_group_and_chain(spark):
    words = [f"w{i}" for i in range(400)]
    # Each window overlaps the next enough to link, the first and last have nothing in common.
    chain = [(i, " ".join(words[i * 10:i * 10 + 120])) for i in range(28)]
    copies = [(1000 + i, "same words again and again here") for i in range(3000)]
    groups = {r["doc_id"]: r["component_id"] for r in near_copies(spark.createDataFrame(chain + copies, "doc_id bigint, text string")).collect()}
    assert {groups[i] for i, _ in chain} == {0} and {groups[i] for i, _ in copies} == {1000}


def test_repeated_missing_and_no_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (7, "a b c d e f")], "doc_id bigint, text string")
    assert sorted(map(tuple, near_copies(docs).collect())) == [(5, 2, 5), (7, 2, 5)]
    assert near_copies(docs.limit(0)).count() == 0
