"""The ingest stream with files that land in any order, are offered twice, or are replayed."""

from pyspark.sql import functions as F

from shoplens.sources.tables import shop_events
from shoplens.streaming import events as S
from shoplens.streaming import live_lists as L


def ingest(spark, root: str, checkpoint: str = "checkpoint") -> None:
    S.start_ingest(S.event_stream(spark, f"{root}/landing", 1), f"{root}/store", f"{root}/{checkpoint}").awaitTermination()


def test_no_row_is_lost_or_doubled(spark, sf0001, tmp_path):
    root, events = str(tmp_path), shop_events(spark, sf0001)
    parts = events.withColumn("part", F.ntile(3).over(S.Window.orderBy("received_at"))).persist()
    # The oldest rows land last, in a run of their own.
    for part in (2, 3, 3, 1):
        parts.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{root}/landing")
        if part == 3:
            ingest(spark, root)
    ingest(spark, root)
    # Without its checkpoint the stream gets every file again.
    ingest(spark, root, "lost")
    stored, want = S.read_store(spark, f"{root}/store").drop("event_month"), events.distinct()
    assert stored.count() == want.count() and stored.exceptAll(want).count() == 0


def test_small_files_are_read_in_one_batch(spark, sf0001, tmp_path):
    root, events = str(tmp_path), shop_events(spark, sf0001)
    events.repartition(12).write.parquet(f"{root}/landing")
    ingest = S.start_ingest(S.event_stream(spark, f"{root}/landing"), f"{root}/store", f"{root}/checkpoint")
    ingest.awaitTermination()
    late = S.start_late_rows(S.store_stream(spark, f"{root}/store"), f"{root}/late", f"{root}/checkpoint-late")
    late.awaitTermination()
    assert [len([p for p in q.recentProgress if p.numInputRows]) for q in (ingest, late)] == [1, 1]
    # A day's rows lie in a file for each span of arrival, not in one for each task.
    files = spark.read.parquet(f"{root}/store").select("event_month", "arrival_day", F.input_file_name()).distinct()
    assert files.groupBy("event_month", "arrival_day").count().agg(F.max("count")).first()[0] <= 24 * 3600 // S.ARRIVAL_SPAN


def test_live_lists_follow_purchases(spark, tmp_path):
    # Made-up purchases: products 1, 2 and 3 were bought together, 8 and 9 too.
    root, late = str(tmp_path), "timestamp'2026-04-02 00:00:00'"
    history = [(u, p) for u in (1, 2, 3) for p in (1, 2, 3)] + [(4, 8), (4, 9), (5, 1)]

    def buy(rows):
        live = spark.createDataFrame(rows, "user_id long, product_id long").selectExpr("*", "'purchase' AS event_type", f"{late} AS received_at")
        live.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        L.start_live_lists(S.event_stream(spark, f"{root}/landing", 1), f"{root}/out", f"{root}/{run}").awaitTermination()
        found = {}
        for r in L.live_lists(spark, f"{root}/out").orderBy("user_id", "rank").collect():
            found.setdefault(r["user_id"], []).append(r["product_id"])
        return found

    L.learn_history(spark.createDataFrame(history, "user_id long, product_id long").selectExpr("*", "'purchase' AS event_type"), f"{root}/out")
    run = "checkpoint"
    assert buy([(5, 8), (5, 8), (6, 2), (None, 1)]) == {5: [9, 2, 3], 6: [3, 1]}
    # User 6 now has the whole group, so the old list must go; user 5's stays.
    assert buy([(6, 1), (6, 3)]) == {5: [9, 2, 3]}
    assert buy([(6, 9)]) == {5: [9, 2, 3], 6: [8]}
