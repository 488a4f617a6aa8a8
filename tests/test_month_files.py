"""Month files that are read in one or many splits; their lines are made up for the test."""

import pytest

from shoplens.plans.month_files import load_month_files
from shoplens.sources.csv_lines import HEADER
from shoplens.sources.month_files import month_file_lines

SPLIT = "spark.sql.files.maxPartitionBytes"


def line(i: int, end: str = "\n") -> str:
    brand = ["", '"a ""b"", c"', " é "][i % 3]
    return f"2026-03-01 10:00:{i % 60:02} UTC,view,{i % 17},{i},code{i},{brand},{i}.5,{i % 5},s{i}{end}"


@pytest.fixture
def files(tmp_path):
    (tmp_path / "in" / "2026-03 b+").mkdir(parents=True)
    many = [HEADER + "\n", *map(line, range(5, 3000)), "\n", "bad\r\n", HEADER + "\r\n", *[line(i, "\r\n") for i in range(900)]]
    texts = {"2026-03 b+/z.csv": "".join(many), "2026-03 b+/a.csv": line(3, "") + "\rx\n" + line(4, ""), "empty.csv": "", "one.csv": "\n"}
    for name, text in texts.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    return str(tmp_path / "in"), texts


@pytest.mark.parametrize("split", ["128m", "7k"])
def test_lines_keep_their_numbers(spark, files, split):
    folder, texts = files
    want = set()
    for name, text in texts.items():
        lines = text.split("\n")[:-1] if text.endswith("\n") or not text else text.split("\n")
        want |= {(name, k, value.removesuffix("\r")) for k, value in enumerate(lines, 1)}
    before = spark.conf.get(SPLIT)
    spark.conf.set(SPLIT, split)
    try:
        found = [tuple(r) for r in month_file_lines(spark, folder).collect()]
    finally:
        spark.conf.set(SPLIT, before)
    assert len(found) == len(want) and set(found) == want


def test_tables_do_not_depend_on_the_splits(spark, files, tmp_path):
    before, tables = spark.conf.get(SPLIT), []
    for split in ("128m", "5k"):
        spark.conf.set(SPLIT, split)
        tables.append([sorted(map(repr, t.collect())) for t in load_month_files(spark, files[0], str(tmp_path / split))])
    spark.conf.set(SPLIT, before)
    assert tables[0] == tables[1] and len(tables[0][0]) == 2995 + 900 + 2
    products = {r["product_id"]: r for r in spark.read.parquet(str(tmp_path / "5k" / "products")).collect()}
    assert products[4]["category_id"] == 4 and products[4]["brand"] == 'a "b", c'
    assert products[5]["category_id"] == 5 and products[5]["brand"] == " é " and sum(r["n_interactions"] for r in products.values()) == 3897
