"""Tests that skew-aware joins and windows match standard Spark results with balanced partitions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    rank,
    row_number,
    spark_partition_id,
)

from tests.support import row_multiset, get_physical_plan, rows
from tillroll.operators import ordering, skew
from tillroll.session import settings

N_FACTS = 6_000


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: half the rows have key 0, and many amounts are tied or null."""
    return spark.range(0, N_FACTS, 1, 24).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 301) AS key", "nullif(id % 5, 4) AS amount"
    )


@pytest.fixture(params=["one range", "many ranges"])
def any_ranges(request):
    if request.param == "many ranges":
        request.getfixturevalue("as_on_a_cluster")


def aggregate_facts(facts):
    return (
        facts.filter("key <> 7")
        .groupBy("key")
        .agg(count("*").alias("n"), F.sum("amount"))
    )


def max_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in rows(df.select(spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_hot_key_across_partitions(facts, as_on_a_cluster, how):
    expected = facts.join(aggregate_facts(facts), "key", how)
    joined = skew.lookup_join(facts, aggregate_facts(facts), ["key"], "n", how)
    assert row_multiset(joined) == row_multiset(expected)
    assert max_partition_share(joined) < 0.25 < max_partition_share(expected)


def test_lookup_join_spreads_duplicate_rows_across_partitions(facts, as_on_a_cluster):
    assert (
        max_partition_share(
            skew.lookup_join(facts.select("key"), aggregate_facts(facts), ["key"], "n")
        )
        < 0.25
    )


def test_left_lookup_join_preserves_null_keys_without_skew(facts, as_on_a_cluster):
    null_key_facts = facts.withColumn("key", expr("nullif(key, 0)"))
    joined = skew.lookup_join(
        null_key_facts, aggregate_facts(facts), ["key"], "n", "left"
    )
    assert row_multiset(joined) == row_multiset(
        null_key_facts.join(aggregate_facts(facts), "key", "left")
    )
    assert max_partition_share(joined) < 0.25


def test_lookup_join_broadcasts_only_below_threshold(spark, facts):
    def get_join_plan(threshold):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            return get_physical_plan(
                skew.lookup_join(facts, aggregate_facts(facts), ["key"], "n")
            )

    assert "BroadcastHashJoin" in get_join_plan("20k")
    assert "Broadcast" not in get_join_plan("1k")


@pytest.mark.parametrize("broadcast_rows", [0, N_FACTS])
def test_sorted_join_is_ordered_and_balanced(
    facts, as_on_a_cluster, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    joined = skew.store_summary(aggregate_facts(facts), ["key"], "n").sorted_join_onto(
        facts
    )
    assert get_physical_plan(joined).count("Exchange rangepartitioning") == 1
    assert "Exchange hashpartitioning" not in get_physical_plan(joined)

    actual = rows(joined)
    assert Counter(actual) == row_multiset(
        facts.join(aggregate_facts(facts), "key", "left")
    )
    assert [row[0] for row in actual] == sorted(row[0] for row in actual)
    assert max_partition_share(joined) < 0.25


def test_rank_handles_ties_across_range_partitions(facts, any_ranges):
    by_amount = desc("amount")
    expected = facts.select(
        "*",
        rank().over(Window.orderBy(by_amount)),
        row_number().over(Window.orderBy(by_amount, "id")),
    )
    assert row_multiset(ordering.with_rank(facts, "amount", ["id"])) == row_multiset(
        expected
    )


@pytest.mark.parametrize("group", [[], ["key"], ["amount"]])
def test_running_aggregates(facts, any_ranges, group):
    group_window = Window.partitionBy(*group)
    value = expr("id * 37 % 1000")
    running_window = group_window.orderBy("id")
    totals = facts.select(
        "*", F.sum(value).over(running_window), F.sum(value).over(group_window)
    )
    assert row_multiset(
        ordering.with_running_total(facts, group, ["id"], value)
    ) == row_multiset(totals)
    maxima = facts.select("*", F.max(value).over(running_window))
    assert row_multiset(
        ordering.with_running_max(facts, group, ["id"], value)
    ) == row_multiset(maxima)


def test_row_number_spreads_large_group_across_partitions(facts, as_on_a_cluster):
    numbered = ordering.with_group_row_number(
        facts, "key", ["id"], largest=N_FACTS // 2
    )
    expected = facts.select(
        "*", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert row_multiset(numbered) == row_multiset(expected)
    assert max_partition_share(numbered) < 0.25 < max_partition_share(expected)
