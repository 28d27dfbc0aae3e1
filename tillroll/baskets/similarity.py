"""Exact Jaccard similarity self-join on baskets.

1. Identical baskets are deduplicated into one itemset (the ``kind`` column), so a standing order
   repeated a million times is compared once.
2. Prefix filtering (Chaudhuri et al., 2006): each itemset's codes are sorted rarest first. A
   similar basket can lack only a few of them, so the two must share a code in a short prefix.
   Itemsets are compared only within the buckets of their prefix codes.
3. An oversized bucket is split by the next code its members could share before pairs are generated.
4. Length and bitmap filters inside the join prune nearly all dissimilar pairs (Sandes et al.,
   2017). The remaining candidates are verified by counting their shared codes exactly.

No step produces false negatives or collects a whole basket into a single row or task.
"""

import functools
import math
import operator
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tillroll.baskets.items import basket_lines
from tillroll.functions.money import ratio
from tillroll.operators.ordering import with_group_row_number
from tillroll.operators.skew import KeySummary, lookup_join, store_summary, tiled_join
from tillroll.storage.scratch import checkpoint, spool

# Split a bucket if its self-join needs more than this many comparisons per row the split would add.
SPLIT_COST = 500
# Groups with more rows than this are split into tiles (salted) to spread the join across tasks.
TILE_ROWS = 2_000

# The 64-bit words of a 256-bit signature in which each code of a basket flips one bit.
_WORDS = [f"bits{word}" for word in range(4)]
_TRAITS = ["kind", "size", "copies", *_WORDS]


def similar_invoices(
    sales: DataFrame, threshold: float = 0.8, min_codes: int = 5
) -> DataFrame:
    """Return all invoice pairs with a Jaccard similarity of at least ``threshold``.

    Baskets with fewer than ``min_codes`` distinct codes are ignored.
    """
    min_jaccard = Fraction(str(threshold))
    items = spool(basket_lines(sales).distinct())
    baskets = checkpoint(_compute_signatures(items).filter(col("size") >= min_codes))
    grouped = baskets.groupBy("fingerprint", "size", *_WORDS)
    itemsets = store_summary(
        grouped.agg(F.min("invoice_no").alias("kind"), count("*").alias("copies")),
        ["kind"],
        "size",
    )
    max_depth = math.ceil(min_codes * min_jaccard)
    prefixes = spool(
        _rank_codes_by_rarity(items, itemsets).filter(
            col("place") <= _max_missing_codes(min_jaccard) + max_depth
        )
    )
    candidates = spool(
        _find_candidate_pairs(
            _build_prefix_buckets(prefixes, min_jaccard, max_depth), min_jaccard
        )
    )
    overlaps = _count_shared_codes(candidates, items)

    self_pairs = itemsets.rows.filter(col("copies") > 1).select(
        *_suffixed_columns(1), *_suffixed_columns(2), col("size").alias("shared_codes")
    )
    intersection_size = col("shared_codes")
    union_size = col("size_1") + col("size_2") - intersection_size
    pairs = overlaps.unionByName(self_pairs.select(overlaps.columns)).filter(
        intersection_size * min_jaccard.denominator
        >= union_size * min_jaccard.numerator
    )
    invoices = baskets.select("invoice_no", "fingerprint")
    members = lookup_join(invoices, itemsets.rows, ["fingerprint"], "copies")
    return _expand_to_invoice_pairs(pairs, members).select(
        least("invoice_1", "invoice_2").alias("invoice_a"),
        greatest("invoice_1", "invoice_2").alias("invoice_b"),
        intersection_size,
        ratio(intersection_size, union_size).alias("similarity"),
    )


def _compute_signatures(items: DataFrame) -> DataFrame:
    """Compute each basket's size, bit signature, and a 128-bit fingerprint of its set of codes."""
    hashes = [bit_xor(xxhash64(lit(seed), "stock_code")) for seed in range(2)]
    bit_index = pmod(F.hash("stock_code"), 64 * len(_WORDS))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    words = [
        bit_xor(when(shiftright(bit_index, 6) == index, bit_mask).otherwise(0)).alias(
            word
        )
        for index, word in enumerate(_WORDS)
    ]
    return items.groupBy("invoice_no").agg(
        count("*").alias("size"), concat_ws(":", *hashes).alias("fingerprint"), *words
    )


def _rank_codes_by_rarity(items: DataFrame, itemsets: KeySummary) -> DataFrame:
    """Rank each itemset's codes in a global rarest-first order, storing the rank in ``place``."""
    with_counts = lookup_join(
        items, items.groupBy("stock_code").count(), ["stock_code"], "count"
    )
    ranked = with_group_row_number(
        with_counts, "invoice_no", ["count", "stock_code"], itemsets.largest
    )
    codes = itemsets.join_onto(ranked.withColumnRenamed("invoice_no", "kind"))
    return codes.select(*_TRAITS, "stock_code", "place")


def _max_missing_codes(min_jaccard: Fraction) -> Column:
    """Return the maximum number of an itemset's codes that a similar basket can lack."""
    max_distance = 1 - min_jaccard
    return floor(col("size") * max_distance.numerator / max_distance.denominator)


def _build_prefix_buckets(
    codes: DataFrame, min_jaccard: Fraction, max_depth: int
) -> DataFrame:
    """Assign itemsets to buckets so that every similar pair shares at least one bucket.

    A bucket at depth d is keyed by the first d codes two itemsets share. The d-th shared code
    must be within the first ``max_missing + d`` positions of both.
    """
    max_missing = _max_missing_codes(min_jaccard)
    rank = col("place")
    bucket_size = col("members")
    entries = codes.filter(rank <= max_missing + 1).select(
        *_TRAITS, rank, xxhash64("stock_code").alias("bucket")
    )
    leaf_buckets = []
    for depth in range(1, max_depth + 1):
        max_rank = max_missing + depth + 1
        should_split = (F.pow(bucket_size, 2) > col("branches") * SPLIT_COST) & lit(
            depth < max_depth
        )
        bucket_stats = store_summary(
            entries.groupBy("bucket")
            .agg(count("*").alias("members"), F.sum(max_rank - rank).alias("branches"))
            .filter(bucket_size > 1)
            .select("bucket", bucket_size, should_split.alias("is_crowded")),
            ["bucket"],
            "members",
        )
        entries = bucket_stats.join_onto(entries)
        leaf_buckets.append(entries.filter(~col("is_crowded")))
        if bucket_stats.rows.filter("is_crowded").isEmpty():
            break
        entries = checkpoint(
            entries.filter("is_crowded")
            .withColumn("place", explode(sequence(rank + 1, max_rank)))
            .join(codes.select("kind", "place", "stock_code"), ["kind", "place"])
            .select(*_TRAITS, rank, xxhash64("bucket", "stock_code").alias("bucket"))
        )
    return functools.reduce(DataFrame.unionByName, leaf_buckets)


def _find_candidate_pairs(buckets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the itemset pairs that share a bucket and pass the length and bitmap filters."""
    left = buckets.select(
        "bucket", _assign_tile("members", "kind"), *_suffixed_columns(1)
    )
    right = buckets.select("bucket", _explode_tiles("members"), *_suffixed_columns(2))
    bit_diffs = (
        bit_count(col(f"{word}_1").bitwiseXOR(col(f"{word}_2"))) for word in _WORDS
    )
    size_1, size_2 = col("size_1"), col("size_2")
    # Lower bound on the size of the symmetric difference.
    min_diff = greatest(
        functools.reduce(operator.add, bit_diffs), F.abs(size_1 - size_2)
    )
    max_diff_ratio = (1 - min_jaccard) / (1 + min_jaccard)
    return (
        left.join(right, ["bucket", "tile"])
        .filter(
            min_diff * max_diff_ratio.denominator
            <= (size_1 + size_2) * max_diff_ratio.numerator
        )
        .filter(col("kind_1") < col("kind_2"))
        .select("kind_1", "size_1", "copies_1", "kind_2", "size_2", "copies_2")
        .distinct()
    )


def _count_shared_codes(candidates: DataFrame, items: DataFrame) -> DataFrame:
    def select_codes(join_key: str) -> DataFrame:
        return items.select(col("invoice_no").alias(join_key), "stock_code")

    return (
        tiled_join(spool(candidates), select_codes("kind_1"), ["kind_1"])
        .join(select_codes("kind_2"), ["kind_2", "stock_code"])
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared_codes"))
    )


def _expand_to_invoice_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand similar itemset pairs into invoice pairs, which need no further similarity check."""
    for side in (1, 2):
        invoices = members.select(
            col("kind").alias(f"kind_{side}"),
            _assign_tile("copies", "invoice_no"),
            col("invoice_no").alias(f"invoice_{side}"),
        )
        tiled = pairs.select("*", _explode_tiles(f"copies_{side}"))
        pairs = tiled.join(invoices, [f"kind_{side}", "tile"]).drop("tile")
    return pairs.filter(
        (col("kind_1") != col("kind_2")) | (col("invoice_1") < col("invoice_2"))
    )


def _suffixed_columns(side: int) -> list[Column]:
    return [col(name).alias(f"{name}_{side}") for name in _TRAITS]


def _assign_tile(size_col: str, member: str) -> Column:
    return pmod(xxhash64(member), ceil(col(size_col) / TILE_ROWS)).alias("tile")


def _explode_tiles(size_col: str) -> Column:
    return explode(sequence(lit(0), ceil(col(size_col) / TILE_ROWS) - 1)).alias("tile")
