import itertools
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit

from tests.llm.support import reference_components
from tests.support import get_physical_plan, rows
from tillroll.llm import linking


def groups(spark, points, buckets, pair_counts=None):
    """Cluster numbers by linking those that share a bucket and differ by at most 2."""
    columns = {"node": range(len(points)), "sketch": points, "buckets": buckets}
    items_df = spark.createDataFrame(pa.table(columns)).withColumn("copies", lit(1))

    def verify_pairs(pairs_df):
        if pair_counts is not None:
            pair_counts.append(pairs_df.count())
        return pairs_df.filter("abs(content_a - content_b) <= 2")

    contents_df = items_df.selectExpr("node", "sketch AS content")
    return sorted(
        rows(
            linking.cluster_similar_items(
                items_df, contents_df, lambda a, b: F.abs(a - b) < 5, verify_pairs
            )
        )
    )


def test_clusters_match_all_pairs_comparison_within_buckets(
    spark, small_tiles, only_built_in_functions
):
    rng = random.Random(1)
    points = [rng.randrange(150) for _ in range(120)]
    buckets = [rng.sample(range(5), 2) for _ in points]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(120), 2)
        if abs(points[a] - points[b]) <= 2 and set(buckets[a]) & set(buckets[b])
    ]
    expected = [
        pair
        for pair in reference_components(range(120), edges).items()
        if pair[0] != pair[1]
    ]
    assert groups(spark, points, buckets) == expected


def test_comparison_count_is_linear_for_large_clusters_in_one_bucket(spark):
    points = [500, *(100 * (n % 2) + n % 3 for n in range(6_000))]
    pair_counts = []
    actual = groups(spark, points, [[7]] * len(points), pair_counts)
    assert actual == [(node, 2 - node % 2) for node in range(3, len(points))]
    assert sum(pair_counts) < 2 * len(points)


def test_pair_sharing_many_buckets_is_emitted_once(spark, small_tiles, monkeypatch):
    def spy_with_contents(pairs_df, contents_df):
        emitted_pairs.append(
            [tuple(sorted(pair)) for pair in rows(pairs_df.select("node_a", "node_b"))]
        )
        return with_contents(pairs_df, contents_df)

    emitted_pairs = []
    with_contents = linking._with_contents
    rng = random.Random(4)
    monkeypatch.setattr(linking, "_with_contents", spy_with_contents)
    # Node 0 is the pivot of every bucket. Even and odd nodes have no bucket in common.
    buckets = [
        list(range(80)),
        *(rng.sample(range(n % 2, 80, 2), 36) for n in range(1, 30)),
    ]
    columns = {
        "node": range(30),
        "sketch": [0] * 30,
        "copies": [1] * 30,
        "buckets": buckets,
    }
    items_df = spark.createDataFrame(pa.table(columns))
    refinement = linking.RefinementFilter(
        lambda df: df.toDF("node", "detail"), lambda a, b: a == b
    )
    contents_df = items_df.selectExpr("node", "sketch AS content")
    linking.cluster_similar_items(
        items_df,
        contents_df,
        refinement.plausible,
        lambda df: df.filter("a = b"),
        refinement,
    )
    expected = [
        (a, b) for a, b in itertools.combinations(range(1, 30), 2) if a % 2 == b % 2
    ]
    assert sorted(emitted_pairs[-1]) == expected


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(-500, 500), 100)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((max(nodes[60:]), node) for node in nodes[60:]),
    ]
    components_df = linking.connected_components(
        spark.createDataFrame(pa.table([*zip(*edges)], ["a", "b"]))
    )
    assert dict(rows(components_df)) == {
        a: b for a, b in reference_components(nodes, edges).items() if a != b
    }


def get_candidate_bucket_members(spark, entries):
    """Return the sorted nodes of each candidate bucket, given ``(node, sketch, bucket)`` tuples."""
    entries_df = spark.createDataFrame(
        pa.table([*zip(*entries)], ["node", "sketch", "bucket"])
    )
    members = {}
    for node, buckets in rows(
        linking.find_candidate_buckets(entries_df, lambda a, b: F.abs(a - b) < 5)
    ):
        for bucket in buckets:
            members.setdefault(bucket, []).append(node)
    return sorted(map(sorted, members.values()))


def test_prunes_spurious_collisions_and_duplicate_buckets(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_ROWS", 4)
    monkeypatch.setattr(linking, "MIN_SLICE_ENTRIES", 100)
    duplicate_buckets = [
        (node, node, bucket) for node in (0, 1) for bucket in range(40)
    ]
    collisions = [(10 + bucket, 100 + 10 * bucket, bucket) for bucket in range(40)]
    chain = [(2, 20, 50), (3, 24, 50), (4, 28, 50)]
    hot_bucket = [(node, 10 * node, 60) for node in range(100, 110)]
    actual = get_candidate_bucket_members(
        spark, duplicate_buckets + collisions + chain + hot_bucket
    )
    assert actual == [[0, 1], [2, 3, 4], list(range(100, 110))]


def test_parts_act_as_sub_buckets_without_shuffling_by_part(
    spark, monkeypatch, as_on_a_cluster
):
    def spy_with_partners(entries_df, is_candidate):
        result_df = with_partners(entries_df, is_candidate)
        plans.append(get_physical_plan(result_df))
        return result_df

    plans, with_partners = [], linking._with_partners
    monkeypatch.setattr(linking, "_with_partners", spy_with_partners)
    monkeypatch.setattr(linking, "TILE_ROWS", 4)
    monkeypatch.setattr(linking, "TASK_ENTRIES", 80)
    monkeypatch.setattr(linking, "MIN_SLICE_ENTRIES", 40)
    small_buckets = [(0, 1, [1, 2]), (1, 1, [2, 3]), (2, 1, [4]), (3, 2, [2])]
    large_bucket = [
        (10, 3, list(range(20))),
        (11, 3, list(range(19, 40))),
        (12, 3, [50]),
    ]
    hot_bucket = [
        (20, 4, [1]),
        (21, 4, [1]),
        *((node, 4, [2]) for node in range(100, 160, 10)),
    ]
    table = pa.table(
        [*zip(*small_buckets, *large_bucket, *hot_bucket)], ["node", "bucket", "parts"]
    )
    entries_df = spark.createDataFrame(table).withColumn("sketch", col("node"))
    candidates_df = linking.find_candidate_buckets(
        entries_df, lambda a, b: F.abs(a - b) < 5
    )
    by_bucket = candidates_df.selectExpr("node", "explode(buckets) AS bucket").groupBy(
        "bucket"
    )
    actual = sorted(
        sorted(nodes) for _, nodes in rows(by_bucket.agg(collect_list("node")))
    )
    assert actual == [[0, 1], [10, 11], [20, 21], list(range(100, 160, 10))]
    assert not re.search(r"hashpartitioning\(bucket#\w+, part#", "".join(plans))
