"""Tests for encoding, shuffling and merging partial product pair counts."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.support import rows
from tillroll.baskets import pairs
from tillroll.baskets.items import build_baskets


@pytest.mark.parametrize("pairs_at_once", [50_000, 1_000_000])
def test_shuffle_payload_is_under_two_bytes_per_pair(monkeypatch, pairs_at_once):
    monkeypatch.setattr(pairs, "PAIRS_AT_ONCE", pairs_at_once)
    rng, expected = random.Random(4), Counter()
    tiles = [sorted(rng.sample(range(1, 2_000), 40)) for _ in range(300)]
    weights = [2**40, 3, *[1] * 298]
    for tile, weight in zip(tiles, weights):
        for y, x in itertools.combinations_with_replacement(tile, 2):
            expected[x, y] += weight
    batch = pa.record_batch(
        {"weight": weights, "xs": tiles, "ys": tiles, "alone": [True] * 300}
    )
    partial_counts = pa.Table.from_batches(
        pairs._partial_pair_counts(3, 2_000, [batch])
    ).sort_by("lane")
    assert partial_counts.nbytes < 2 * 300 * 40 * 41 / 2
    merged_counts = pa.Table.from_batches(
        pairs._merge_partial_counts(3, 2_000, 2, partial_counts.to_batches(2))
    )
    actual = [tuple(row.values()) for row in merged_counts.to_pylist()]
    assert sorted(actual) == sorted(
        (*pair, n) for pair, n in expected.items() if n >= 2
    )


def test_counts_are_exact_across_many_partitions(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_AT_ONCE", 500)
    rng = random.Random(7)
    codes = [f"S{n}" for n in range(30)]
    baskets = [sorted(rng.sample(codes, size)) for size in [1, 3, 6, 25] * 8]
    lines = [
        (str(invoice_no), code)
        for invoice_no, basket in enumerate(baskets)
        for code in basket
    ]
    sales_df = spark.createDataFrame(
        pa.table([*zip(*lines)], ["invoice_no", "stock_code"])
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    actual = [
        row[:3] for row in rows(pairs.count_cooccurrences(build_baskets(sales_df), 5))
    ]
    assert sorted(actual) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 5
    )
