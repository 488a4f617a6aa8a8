"""Resumable jobs over a log that grows between runs; the result is that of a fresh run."""

import pytest

from shoplens.operators import resume
from shoplens.plans import cf, ingest
from shoplens.sources.csv_lines import HEADER, parse_lines
from shoplens.sources.tables import event_csv_lines, shop_events


def bag(df) -> list:
    return sorted(map(repr, df.collect()))


def test_csv_months_are_loaded_again_if_lines_are_added(spark, sf001, tmp_path):
    lines = event_csv_lines(spark, sf001)
    counts = []
    for part in (lines.filter("line_no < 500"), lines, lines):
        loads = ingest.load_csv_months(spark, part, str(tmp_path))
        counts.append((loads, ingest.read_loads(spark, f"{tmp_path}/events", loads, ingest.VALID_SCHEMA).count()))
    assert counts[1] == counts[2] and counts[1][1] == parse_lines(lines).filter("kind = 'valid'").count() > counts[0][1]


def test_an_interrupted_part_is_written_again(spark, tmp_path):
    out = str(tmp_path)

    def stops(load: str) -> None:
        spark.range(3).write.parquet(f"{out}/{load}")
        raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError):
        resume.finished_load(spark, out, "part=1", "a", stops)
    load = resume.finished_load(spark, out, "part=1", "a", lambda x: spark.range(5).write.parquet(f"{out}/{x}"))
    assert spark.read.parquet(f"{out}/{load}").count() == 5
    assert resume.finished_load(spark, out, "part=1", "a", stops) == load


def test_long_quoted_field(spark):
    text = 'say ""hi"", ' * 20_000
    line = f'2026-03-01 00:00:01 UTC,view,1,2,"{text}","{"x" * 200_000}",1.5,3,s'
    rows = spark.createDataFrame([("f", 1, HEADER), ("f", 2, line)], "file_name string, line_no bigint, line string")
    found = parse_lines(rows).filter("line_no = 2").first()
    assert found["kind"] == "valid" and found["category_code"] == text.replace('""', '"') and len(found["brand"]) == 200_000


def test_odd_text_comes_back_from_csv(spark, tmp_path):
    odd = ["", None, "a\nb", 'q"uo"te', "back\\slash", '\\"', " padded ", "null", "a,b", "é", "\r\nx"]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(odd)], "user_session string, user_id bigint")
    back = ingest.interactions_through_csv(rows, str(tmp_path / "csv")).collect()
    assert sorted((r["user_id"], r["user_session"]) for r in back if r["user_id"] != 1) == [(i, t) for i, t in enumerate(odd) if i != 1]
    assert [r["user_session"] for r in back if r["user_id"] == 1] == [None]


def test_viewed_products_keep_their_view_score(spark):
    # Users 1 and 2 viewed the same products; user 2 also viewed product 30, which user 1 viewed but didn't buy.
    views = spark.createDataFrame([(1, 10), (1, 20), (1, 30), (2, 10), (2, 20), (2, 30)], "user_id bigint, product_id bigint")
    bought = spark.createDataFrame([(1, 10), (2, 10), (2, 30)], "user_id bigint, product_id bigint")
    assert {r["product_id"] for r in cf.scaled_ubcf_scores(views, bought).filter("user_id = 1").collect()} == {20, 30}
