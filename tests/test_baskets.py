"""Compare basket analysis with brute force, using baskets designed to cover every code path."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.support import make_lines_df, line, get_physical_plan, rows, run_sql
from tillroll.baskets.items import build_baskets
from tillroll.baskets.itemsets import frequent_itemsets
from tillroll.baskets.pairs import (
    BLOCK_CODES,
    count_cooccurrences,
    build_weighted_tiles,
)
from tillroll.baskets.similarity import similar_invoices
from tillroll.operators.graph import connected_components, page_rank
from tillroll.operators.lines import filter_sales
from tillroll.queries.baskets import BASKET_PAIRS_SQL, product_centrality
from tillroll.storage.scratch import spool


@pytest.fixture(scope="module")
def baskets():
    """Generate variants of a few bundles, with a hot key, duplicates and some very large baskets."""
    rng = random.Random(5)
    codes = [f"S{n}" for n in range(40)]
    bundles = [set(rng.sample(codes, size)) for size in (4, 5, 6, 9, 10)]
    samples = [
        (rng.choice(bundles) ^ set(rng.sample(codes, rng.randrange(3))))
        for _ in range(110)
    ]
    samples = [basket | {"hot"} if rng.random() < 0.7 else basket for basket in samples]
    samples += [bundles[1]] * 12 + [set(rng.sample(codes, 36)) for _ in range(3)]
    return {str(invoice_no): basket for invoice_no, basket in enumerate(samples)}


def make_sales_df(spark, baskets):
    lines = [
        line(invoice_no, code)
        for invoice_no, basket in baskets.items()
        for code in sorted(basket)
    ]
    return filter_sales(
        make_lines_df(spark, lines + lines[::7] + [line(None, "S1"), line("0", None)])
    )


def test_basket_count_is_exact_for_small_input(spark):
    assert (
        build_baskets(make_sales_df(spark, {"1": "AB", "2": "BC", "3": "C"})).count == 3
    )


@pytest.mark.parametrize("min_baskets", [1, 6])
def test_pair_counts(spark, baskets, as_on_a_cluster, min_baskets):
    pair_counts = Counter(
        p for b in baskets.values() for p in itertools.combinations(sorted(b), 2)
    )
    item_counts = Counter(code for basket in baskets.values() for code in basket)
    result_df = count_cooccurrences(
        build_baskets(make_sales_df(spark, baskets)), min_baskets
    )
    assert sorted(rows(result_df)) == sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    )


def test_pair_counting_does_not_shuffle_individual_pairs(spark, baskets, monkeypatch):
    def spool_spy(counts_df):
        plans.append(get_physical_plan(counts_df))
        return spool(counts_df)

    plans = []
    monkeypatch.setattr("tillroll.baskets.pairs.spool", spool_spy)
    monkeypatch.setattr("tillroll.functions.arrays.CHUNK_ENTRIES", 10)
    pair_counts = Counter(
        p for b in baskets.values() for p in itertools.combinations(sorted(b), 2)
    )
    actual = rows(count_cooccurrences(build_baskets(make_sales_df(spark, baskets)), 6))
    assert {row[:2]: row[2] for row in actual} == {
        p: n for p, n in pair_counts.items() if n >= 6
    }
    assert plans and not re.search(
        r"hashpartitioning\((x#\w+, y#|_grouping)", "".join(plans)
    )


def test_full_catalogue_basket_avoids_pair_explosion(spark):
    codes_df = spark.range(200_000).selectExpr(
        "id", "format_string('%06d', id) AS stock_code"
    )
    small_baskets_df = codes_df.selectExpr(
        "string(id div 2) AS invoice_no", "stock_code"
    )
    full_basket_df = codes_df.selectExpr("'giant'", "stock_code")
    result_df = count_cooccurrences(
        build_baskets(small_baskets_df.union(full_basket_df)), 2
    )
    assert rows(result_df.groupBy("baskets").count()) == [(2, 100_000)]


def test_large_baskets_are_balanced_across_partitions(spark):
    items_df = spark.range(90_000).selectExpr(
        "string(least(id div 5000, 6)) invoice_no", "id number"
    )
    baskets = build_baskets(
        items_df.selectExpr("invoice_no", "string(number) AS stock_code")
    )
    n_pairs = "bigint(nvl(size(xs) * array_size(ys), size(xs) * (size(xs) + 1) / 2))"
    tile_sizes = rows(
        build_weighted_tiles(items_df, baskets).selectExpr(
            "spark_partition_id()", n_pairs
        )
    )
    loads = Counter()
    for partition_id, count in tile_sizes:
        loads[partition_id] += count
    assert loads.total() == sum(
        size * (size + 1) // 2 for size in [5_000] * 6 + [60_000]
    )
    assert max(count for _, count in tile_sizes) < 4 * BLOCK_CODES**2
    assert len(loads) == 8 and max(loads.values()) < 1.2 * min(loads.values())


def test_frequent_itemsets(spark, baskets, as_on_a_cluster):
    expected, level = {}, [()]
    codes = sorted(set().union(*baskets.values()))
    while level:
        candidates = [
            (*itemset, code)
            for itemset in level
            for code in codes
            if itemset[-1:] < (code,)
        ]
        counts = {
            c: sum(basket.issuperset(c) for basket in baskets.values())
            for c in candidates
        }
        level = [candidate for candidate in candidates if counts[candidate] >= 25]
        expected.update({itemset: counts[itemset] for itemset in level})
    result_df = frequent_itemsets(
        build_baskets(make_sales_df(spark, baskets)), min_support=0.2
    )
    assert max(map(len, expected)) > 4
    assert sorted(rows(result_df.select("codes", "baskets"))) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(("threshold", "min_codes"), [(0.8, 5), (0.5, 3)])
def test_similar_invoices(spark, baskets, as_on_a_cluster, threshold, min_codes):
    eligible = sorted(
        invoice_no for invoice_no, basket in baskets.items() if len(basket) >= min_codes
    )
    expected = [
        (a, b, overlap, similarity)
        for a, b in itertools.combinations(eligible, 2)
        if (overlap := len(baskets[a] & baskets[b]))
        and (similarity := overlap / len(baskets[a] | baskets[b])) >= threshold
    ]
    result_df = similar_invoices(make_sales_df(spark, baskets), threshold, min_codes)
    assert sorted(rows(result_df)) == expected


def graph(spark, edges):
    return spark.createDataFrame(pa.table(dict(zip(["a", "b", "weight"], zip(*edges)))))


def test_connected_components_of_long_chain_star_and_ring(spark, as_on_a_cluster):
    nodes = random.Random(1).sample(range(1000), 300)
    chain = nodes[:200]
    star = nodes[200:290]
    ring = nodes[290:]
    edges = [*itertools.pairwise(chain), *((max(star), node) for node in star)]
    edges += [*itertools.pairwise(ring + ring)]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert sorted(rows(connected_components(graph(spark, edges)))) == sorted(expected)


def assert_is_page_rank(result_df, edges):
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(nodes), 0.15 / len(nodes))
    )

    node_ids, degrees, scores = zip(*sorted(rows(result_df)))
    assert (list(node_ids), list(degrees)) == (
        nodes,
        (weights > 0).sum(axis=0).tolist(),
    )
    assert scores == pytest.approx(expected_scores, rel=1e-3)
    assert sum(scores) == pytest.approx(1, abs=1e-9)


def test_page_rank_converges_on_slowly_mixing_graph(spark, as_on_a_cluster):
    edges = [(0, leaf, 1000) for leaf in range(1, 40)] + [
        (n, n + 1, n) for n in range(39, 60)
    ]
    edges.append((100, 101, 1))
    assert_is_page_rank(page_rank(graph(spark, edges)), edges)


def test_page_rank_iterates_over_blocks_instead_of_edges(spark, monkeypatch):
    def spool_spy(df):
        spooled_dfs.append(spool(df))
        return spooled_dfs[-1]

    spooled_dfs, rng = [], random.Random(8)
    monkeypatch.setattr("tillroll.operators.graph.spool", spool_spy)
    monkeypatch.setattr("tillroll.operators.graph.MAX_TILE_LINKS", 300)
    node_pairs = rng.sample(list(itertools.combinations(range(200), 2)), 1_200)
    edges = [(a, b, rng.randrange(1, 50)) for a, b in node_pairs]
    assert_is_page_rank(page_rank(graph(spark, edges)), edges)
    [tiles_df] = (df for df in spooled_dfs if "edges" in df.columns)
    assert (tiles_df.count(), spooled_dfs[-1].count()) == (10, 4)


def test_centrality_matches_reference_page_rank(spark, small_dir):
    _, pairs = run_sql(small_dir, BASKET_PAIRS_SQL.replace(">= 10", ">= 5"))
    assert_is_page_rank(
        product_centrality(spark, small_dir), [pair[:3] for pair in pairs]
    )


def test_centrality_is_empty_without_edges(spark, empty_dir):
    assert rows(product_centrality(spark, empty_dir)) == []
