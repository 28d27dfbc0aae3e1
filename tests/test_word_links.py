"""Tests the word co-occurrence graph used for categorization against brute-force pair counts."""

import itertools
import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.support import make_lines_df, line, get_physical_plan, rows
from tillroll.baskets import words as word_graph
from tillroll.functions.arrays import sum_by_key
from tillroll.models import categories
from tillroll.operators.lines import filter_sales


@pytest.mark.parametrize("in_tiles", [False, True])
def test_builds_word_graph_without_exploding_product_pairs(
    spark, request, monkeypatch, in_tiles
):
    if in_tiles:
        request.getfixturevalue("as_on_a_cluster")
        monkeypatch.setattr("tillroll.functions.arrays.CHUNK_ENTRIES", 20)
    rng = random.Random(6)
    words = ["".join(word) for word in itertools.product("BC", repeat=3)]
    product_words = [rng.sample(words, rng.randrange(5)) for _ in range(30)]
    baskets = [rng.sample(range(30), size) for size in (1, 2, 3, 4, 7, 7, 12, 25)]
    lines = [
        line(
            str(invoice_no),
            str(code),
            description=" ".join(product_words[code]) or None,
        )
        for invoice_no, basket in enumerate(baskets)
        for code in basket + basket[:1]
    ]
    expected, actual, plans = Counter(), {}, []
    for basket in baskets:
        for a, b in itertools.permutations(
            [set(product_words[code]) for code in basket], 2
        ):
            if 2 * len(a & b) <= min(len(a), len(b)):
                for pair in itertools.product(a, b):
                    expected[pair] += math.ceil(1_000_000 / (len(basket) - 1))

    def capture_edges(edges, min_lift):
        plans.append(get_physical_plan(edges))
        actual.update(
            {(node, neighbor): weight for node, neighbor, weight in rows(edges)}
        )
        return edges.selectExpr("node", "other AS category", "weight AS evidence")

    monkeypatch.setattr(categories, "_word_categories", capture_edges)
    categories.categorize_products(filter_sales(make_lines_df(spark, lines)))
    assert actual == dict(expected)
    assert "posexplode" not in plans[0]


@pytest.mark.parametrize("n_rare", [0, 600])
def test_frequent_word_pairs_are_not_enumerated_per_basket(monkeypatch, n_rare):
    def spy_sum_by_key(*parts):
        key_counts.extend(len(keys) for keys, _ in parts)
        return sum_by_key(*parts)

    rng = random.Random(2)
    key_counts = []
    expected = Counter()
    actual = Counter()
    baskets = [rng.sample(range(80), 60) for _ in range(400)] + [
        list(range(70, 72 + n_rare))
    ]
    weights = [rng.randrange(1, 1_000_000) for _ in baskets]
    for basket, weight in zip(baskets, weights):
        for a, b in itertools.combinations(basket, 2):
            expected[frozenset([f"W{a}", f"W{b}"])] += weight
    products = [[f"{code} W{code}" for code in basket] for basket in baskets]
    batch = pa.record_batch({"products": products, "weight": weights})
    monkeypatch.setattr(word_graph, "sum_by_key", spy_sum_by_key)
    for edge in pa.Table.from_batches(
        word_graph._sum_cooccurrences([batch])
    ).to_pylist():
        actual[frozenset([edge["node"], edge["other"]])] += edge["weight"]
    assert actual == expected
    assert sum(key_counts) < 0.6 * sum(math.comb(len(basket), 2) for basket in baskets)
