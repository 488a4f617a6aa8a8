import pytest
from pyspark.sql import functions as F

from shoplens.plans import ingest as I
from shoplens.sources.tables import EVENT_COLUMNS, shop_events
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (I.csv_ingest_interactions, I.CSV_INGEST_INTERACTIONS_SQL),
    (I.csv_quarantine, I.CSV_QUARANTINE_SQL),
    (I.ingest_interactions, I.INGEST_INTERACTIONS_SQL),
    (I.product_dim_upsert, I.PRODUCT_DIM_UPSERT_SQL),
    (I.two_table_load, I.TWO_TABLE_LOAD_SQL),
    (I.union_batches, I.UNION_BATCHES_SQL),
    (I.csv_roundtrip, I.CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_rerun_adds_nothing(spark, sf001):
    first = I.csv_ingest_interactions(spark, sf001).count()
    again = I.csv_ingest_interactions(spark, sf001).count()
    assert first == again
    assert I.ingest_interactions(spark, sf001).count() == I.ingest_interactions(spark, sf001).count()


def test_csv_law_lines_add_up(spark, sf001):
    lines = duckdb_frame("SELECT count(*) AS n FROM event_csv_lines", sf001)["n"][0]
    skipped = duckdb_frame(
        f"SELECT count(*) AS n FROM event_csv_lines WHERE trim(line) = '' OR trim(line) = '{I.HEADER}'",
        sf001)["n"][0]
    valid = I.csv_ingest_interactions(spark, sf001).count()
    bad = I.csv_quarantine(spark, sf001).count()
    assert valid + bad + skipped == lines


def test_odd_lines(spark, tmp_path):
    # Made-up lines for the test: quoting, a broken time, a prefixed id, a short row.
    rows = [
        ("events/2026-03/a.csv", 1, I.HEADER),
        ("events/2026-03/a.csv", 2, '2026-03-01 00:00:01 UTC,view,1,2,"a,b","say ""hi""",,3,s'),
        ("events/2026-03/a.csv", 3, "2026-04-31 25:61:00 UTC,view,1,2,c,b,1.5,3,s"),
        ("events/2026-03/a.csv", 4, "2026-03-01 00:00:01 UTC,view,1,2,c,b,1.5,user_3,s"),
        ("events/2026-03/a.csv", 5, "2026-03-01 00:00:01 UTC,view,1,2,c,b"),
        ("events/2026-03/a.csv", 6, "   "),
        ("events/2026-03/a.csv", 7, "2026-03-01 00:00:01 UTC,VIEW ,1,2,, brand ,n/a,3,s"),
    ]
    from shoplens.sources.csv_lines import parse_lines
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in parse_lines(lines).collect()}
    assert got[1]["kind"] == "header" and got[6]["kind"] == "blank"
    assert got[2]["kind"] == "valid" and got[2]["category_code"] == "a,b" and got[2]["brand"] == 'say "hi"'
    assert got[2]["price"] is None
    assert got[3]["reason"] == "bad_time"
    assert got[4]["reason"] == "bad_number"
    assert got[5]["reason"] == "field_count"
    assert got[7]["reason"] == "bad_number"


def test_csv_export_round_trip(spark, odd_dir):
    exported = I.csv_export_events(spark, odd_dir)
    original = shop_events(spark, odd_dir)
    back = exported.drop("event_month")
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0
    bad_month = exported.filter(F.col("event_month") != F.date_format(F.col("event_time"), "yyyy-MM")).count()
    assert bad_month == 0


def test_two_table_load_fails_on_orphans(spark, sf0001, tmp_path):
    events = shop_events(spark, sf0001)
    report = I.two_table_load_into(spark, events, str(tmp_path / "ok"))
    assert {r["rule"]: r["violations"] for r in report.collect()} == {
        "product_key_unique": 0, "interaction_product_exists": 0}
    products = events.select("product_id").distinct().limit(3)
    broken = I.check_key_rules(products, events.select(*EVENT_COLUMNS))
    assert {r["rule"]: r["violations"] > 0 for r in broken.collect()}["interaction_product_exists"]
