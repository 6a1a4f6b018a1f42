"""Limits that gather few rows in one task."""

from __future__ import annotations

from clickflow.operators import filters


def test_a_limit_gathers_an_even_share_of_each_task(spark):
    many = spark.range(0, 8000, 1, 8)
    for n in (1, 100, 4001, 7999):
        assert n <= filters.even_share(many, n, 8000).count() <= n + 8
    for n in (0, 1, 100, 7999, 8000, 9000):
        kept = [r["id"] for r in filters.limit_rows(many, n).collect()]
        assert len(kept) == len(set(kept)) == min(n, 8000)


def test_a_limit_holds_after_a_shuffle(spark):
    grouped = spark.range(0, 5000).selectExpr("id % 1000 as k", "id").groupBy("k").count()
    assert filters.limit_rows(grouped, 123).count() == 123
