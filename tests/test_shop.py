"""Shop clickstream jobs against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of_spark
from eddy.functions.hashing import bitmap_offset
from eddy.operators import ranking, visitors, windows
from eddy.plans import shop

T0 = dt.datetime(2025, 6, 2)


def test_hot_items_matches_duckdb(spark, sf001, duck):
    assert_same_rows(shop.hot_items(spark, sf001), duck, shop.TOP_ITEMS_PER_WINDOW_DUCKDB)


def test_hot_items_sql_matches_duckdb(spark, sf001, duck):
    df = shop.hot_items_sql(spark, sf001)
    assert df.columns == ["views", "window_end", "row_num", "item_id"]
    assert_same_rows(df, duck, shop.NUMBERED_TOP_ITEMS_DUCKDB)


def test_hot_items_sql_equals_a_plain_count(spark, tmp_path):
    """Over ties, repeated views, missing items and times, quiet hours and windows that aren't a multiple of their slide."""
    random.seed(11)
    rows = [(1, random.choice([None, 7, 7, 8, *range(30)]), 1, random.choice(["pv", "pv", "pv", "PV", None]),
             T0 + dt.timedelta(seconds=random.choice([0, 0, 0, 90_000]) + random.choice([300 * random.randrange(30), random.randrange(9000)])))
            for _ in range(1500)]
    rows += rows[:40] + [(1, 5, 1, "pv", None), (1, 9, 1, "pv", T0 + dt.timedelta(days=3))]
    spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts timestamp").write.parquet(f"{tmp_path}/user_behavior.parquet")
    for size, slide, n in ((3600, 300, 3), (600, 240, 2), (900, 900, 1)):
        counts: dict[dt.datetime, Counter] = {}
        for _, item, _, behavior, ts in rows:
            if behavior == "pv" and ts is not None:
                since = (ts - T0).total_seconds()
                start = since // slide * slide
                while start + size > since:
                    counts.setdefault(T0 + dt.timedelta(seconds=start + size), Counter())[item] += 1
                    start -= slide
        expected = {(views, end, k, item) for end, c in counts.items()
                    for k, (item, views) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0] is not None, x[0]))[:n], 1)}
        got = shop.hot_items_sql(spark, str(tmp_path), f"{size} seconds", f"{slide} seconds", n).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_hot_items_sql_counts_views_before_copying_them_into_windows(spark, sf001):
    plan = shop.hot_items_sql(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" in plan and "Aggregate" in plan[plan.index("Expand"):]  # inputs stand below


def test_leaderboard_matches_duckdb(spark, sf001, duck):
    assert_same_rows(shop.leaderboard_report(spark, sf001), duck, shop.LEADERBOARD_TEXT_DUCKDB)


def test_visitor_counts_match_duckdb(spark, sf001, duck):
    assert_same_rows(shop.unique_visitors(spark, sf001), duck, shop.HOURLY_VISITORS_DUCKDB)
    assert_same_rows(shop.unique_visitors_bitmap(spark, sf001), duck, shop.HOURLY_BITMAP_VISITORS_DUCKDB)
    assert_same_rows(shop.unique_visitors_running(spark, sf001), duck, shop.RUNNING_BITMAP_VISITORS_DUCKDB)


def test_sketch_within_five_percent(spark, sf001):
    exact = {r[0]: r[1] for r in rows_of_spark(shop.unique_visitors(spark, sf001))}
    approx = {r[0]: r[1] for r in rows_of_spark(shop.unique_visitors_sketch(spark, sf001))}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_bitmap_offset_of_known_user(spark):
    got = spark.range(1).select(F.lit("543462").alias("u")).select(bitmap_offset("u").alias("o")).first().o
    assert got == 398203944


def test_ties_rank_by_smaller_item(spark):
    t = dt.datetime(2025, 6, 2, 0, 0, 0)
    df = spark.createDataFrame([(1, i, 1, "pv", t) for i in (4, 3, 2, 1)],
                               "user_id long, item_id long, category_id int, behavior string, ts timestamp")
    out = rows_of_spark(shop.rank_items(df))
    assert len(out) == 36
    assert {r[2] for r in out} == {1, 2, 3}
    assert all(r[2] == r[1] for r in out)


def test_sliding_panes_equal_direct_windows(spark):
    # Made-up readings with a null key and several rows per pane.
    rows = [("a", dt.datetime(2025, 6, 2, 0, 0, s)) for s in (0, 1, 4, 5, 9, 10, 59)] + \
           [(None, dt.datetime(2025, 6, 2, 0, 0, 3))]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    panes = windows.sliding(df, "ts", "10 seconds", "5 seconds", ["k"], [windows.Agg("n", "count")])
    direct = (df.groupBy("k", F.window("ts", "10 seconds", "5 seconds").alias("w")).count()
                .select("k", F.col("w.end").alias("window_end"), F.col("count").alias("n")))
    assert rows_of_spark(panes) == rows_of_spark(direct)


def test_stream_top_n_matches_batch(spark):
    rows = [("w1", i, c) for i, c in [(1, 5), (2, 7), (3, 7), (4, 1), (5, 9)]] + [("w2", 9, 1)]
    df = spark.createDataFrame(rows, "g string, item long, score long")
    a = ranking.top_n_stream(df, "g", "item", "score", 3, buckets=3)
    b = ranking.top_n(df, ["g"], [F.desc("score"), F.asc("item")], 3).select("g", "rank", "item", "score")
    assert rows_of_spark(a) == rows_of_spark(b)


def test_running_visitors_counts_ties_together(spark):
    t0 = dt.datetime(2025, 6, 2, 0, 0, 0)
    rows = [(1, t0), (2, t0), (1, t0 + dt.timedelta(seconds=5)), (3, t0 + dt.timedelta(minutes=3))]
    df = spark.createDataFrame(rows, "user_id long, ts timestamp")
    out = rows_of_spark(visitors.running_bitmap_visitors(df, "ts", "user_id"))
    assert [r[3] for r in out] == [2, 2, 2, 3]


def test_top_per_window_equals_a_plain_count(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, *range(40)]), T0 + dt.timedelta(seconds=rng.randrange(9000))) for _ in range(700)]
    expected = []
    epoch = dt.datetime(1970, 1, 1)
    for end in range(300, 13200, 300):
        end = T0 + dt.timedelta(seconds=end)
        views = Counter(item for item, ts in rows if end - dt.timedelta(hours=1) <= ts < end)
        best = sorted(views.items(), key=lambda v: (-v[1], v[0] is not None, v[0] or 0))[:3]
        expected += [((end - epoch).total_seconds(), rank, *v) for rank, v in enumerate(best, 1)]
    found = ranking.top_per_window(spark.createDataFrame(rows, "item long, ts timestamp"), "item", "1 hour", "5 minutes", 3)
    found = found.select(F.unix_timestamp("window_end"), "rank", "item", "n").collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == expected


def test_a_visitor_bitmap_takes_only_the_words_it_needs(spark):
    views = spark.createDataFrame([(k % 90, T0) for k in range(200)], "user_id long, ts timestamp")
    counted = visitors.bitmap_visitors(views, "ts", "user_id")
    assert counted.first()["visitors"] == 90
    # Spark sorts for aggregates whose buffers have no fixed size.
    assert "SortAggregate" not in counted._jdf.queryExecution().executedPlan().toString()
