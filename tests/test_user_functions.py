"""Aggregates, table functions and step lists that a caller writes, and summaries that are kept."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eddy.functions.tables import query_parameters, register_table_function
from eddy.operators import detect, visitors
from eddy.operators.aggregates import MEAN, UserAggregate, partial_states, register_aggregate
from eddy.plans import orders, shop, weblog

#: The two longest words and how many there were: a result that no built-in aggregate gives.
LONGEST = UserAggregate(
    create=lambda: ([], 0),
    add=lambda s, x: (sorted([*s[0], x], key=lambda w: (-len(w), w))[:2], s[1] + 1),
    merge=lambda a, b: (sorted(a[0] + b[0], key=lambda w: (-len(w), w))[:2], a[1] + b[1]),
    result=lambda s: f"{s[1]}: {' '.join(s[0])}", result_type="string")


@pytest.mark.parametrize("parts", [1, 7])
def test_user_aggregate_is_the_same_for_any_partitioning(spark, parts):
    random.seed(1)
    rows = [(random.choice([None, 1, 2]), random.choice([None, *["a" * k for k in range(9)], "bb"])) for _ in range(300)] + [(3, None)]
    df = spark.createDataFrame(rows, "k int, word string").repartition(parts)
    expected = {}
    for k in (None, 1, 2, 3):
        words = sorted((w for key, w in rows if key == k and w is not None), key=lambda w: (-len(w), w))
        expected[k] = f"{len(words)}: {' '.join(words[:2])}"
    register_aggregate(spark, "longest_words", LONGEST)
    merged = spark.sql("SELECT k, longest_words_merged(state) AS r FROM {s} GROUP BY k", s=partial_states(df, ["k"], "word", LONGEST))
    direct = spark.sql("SELECT k, longest_words(word) AS r FROM {d} GROUP BY k", d=df)
    assert {r.k: r.r for r in merged.collect()} == {r.k: r.r for r in direct.collect()} == expected


def test_mean_of_nothing_is_null(spark):
    register_aggregate(spark, "own_mean", MEAN)
    assert spark.sql("SELECT own_mean(x) AS m FROM VALUES (CAST(NULL AS DOUBLE)) t(x)").first().m is None


def test_table_function_in_a_lateral_join(spark):
    register_table_function(spark, "countdown", lambda n: ((k, "x" * k) for k in range(n, 0, -1)), "k int, bar string")
    got = spark.sql("SELECT t.n, c.* FROM VALUES (0), (2), (1) t(n), LATERAL countdown(t.n) c").collect()
    assert sorted(map(tuple, got)) == [(1, 1, "x"), (2, 1, "x"), (2, 2, "xx")]


def test_query_parameters(spark, sf001):
    assert list(query_parameters("/search?q=a%20b&&page=2")) == [(1, "q", "a b"), (2, "page", "2")]
    assert list(query_parameters("/s?a+b=%C3%a9&%ff=1&x=50%&=&y=1=2?&z")) == [
        (1, "a b", "é"), (2, None, "1"), (3, "x", "50%"), (4, "", ""), (5, "y", "1=2?"), (6, "z", "")]
    assert list(query_parameters(None)) == list(query_parameters("/plain")) == list(query_parameters("/none?")) == []
    got = {(r.line_no, r.position): r.value for r in weblog.request_parameters(spark, sf001).collect()}
    lines = spark.read.parquet(f"{sf001}/access_log.parquet").where("line LIKE '%?%'").collect()
    assert got and {line_no for line_no, _ in got} <= {r.line_no for r in lines}


def test_step_lists_give_the_other_patterns(spark, sf001):
    logins = orders._logins(spark, sf001)
    fails = detect.match_steps(logins, "user_id", "ts", "seq", [F.col("event_type") == "fail"] * 3, "10 seconds", ["ts", "ip"], chunk="1 hour")
    got = fails.where("status = 'matched'").drop("status", "steps_done")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, orders.login_fail_pattern(spark, sf001).collect()), key=str)
    paid = detect.match_steps(orders._orders(spark, sf001), "order_id", "ts", "seq",
                              [F.col("event_type") == "create", F.col("event_type") == "pay"], "5 seconds", [], chunk=None)
    expected = orders.order_timeout_pattern(spark, sf001).replace("paid", "matched", "status")
    assert sorted((r.order_id, r.first_seq, r.status) for r in paid.collect()) == sorted((r.order_id, r.create_seq, r.status) for r in expected.collect())


def test_stored_summaries_take_new_views_and_repeats(spark, sf001, tmp_path):
    views = shop.page_views(spark.read.parquet(f"{sf001}/user_behavior.parquet"))
    path = str(tmp_path / "hours")
    for part in ("user_id % 2 = 0", "user_id % 2 = 1", "user_id % 3 = 0"):  # the last is stored twice
        visitors.store_summaries(views.where(part), "ts", "user_id", path)
    exact = {r.day: r.n for r in views.groupBy(F.to_date("ts").alias("day")).agg(F.countDistinct("user_id").alias("n")).collect()}
    estimates = [visitors.estimate_visitors(spark.read.parquet(path), F.to_date("hour"), "day"), shop.daily_visitors_merged(spark, sf001)]
    first, second = ({r.day: r.visitors for r in e.collect()} for e in estimates)
    assert first == second and first.keys() == exact.keys()
    assert all(abs(first[day] - n) <= 0.05 * n for day, n in exact.items())
