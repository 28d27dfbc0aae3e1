"""Weighted co-occurrence of words from different products in the same basket.

This avoids enumerating all product pairs. The co-occurrence count of two words in a basket is the
product of their counts, minus co-occurrences within one product and between product variants, which
are found through shared words. Pairs of frequent words are not enumerated either: a single matrix
multiplication aggregates them over many baskets.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from tillroll.baskets.items import Baskets
from tillroll.baskets.pairs import split_baskets_into_tiles
from tillroll.functions import arrays
from tillroll.functions.arrays import chunks, spans, start_offsets, sum_by_key
from tillroll.operators import skew

# Number of most frequent words per batch counted by matrix multiplication; the rest go pairwise.
COMMON_WORDS = 512

# Weights are fixed-point integers (millionths), so their sums do not depend on row order.
_LINE_WEIGHT = 1_000_000
# Inclusion-exclusion: pairs across a tile's sides are those in the union minus those within each.
_SIGNED_SETS = """inline(if(
    ys IS NULL,
    array(struct(xs AS products, 1 AS sign)),
    array(
        struct(concat(xs, ys) AS products, 1 AS sign),
        struct(xs AS products, -1 AS sign),
        struct(ys AS products, -1 AS sign))))"""

_Cooccurrences = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def build_word_edges(baskets: Baskets, products: skew.KeySummary) -> DataFrame:
    """Build word co-occurrence edges (``node``, ``other``, ``weight``) in both directions.

    ``products`` maps each code in the baskets to a unique ``number`` and its distinct ``words``.
    Each product pair in a basket contributes a weight of 1 / (basket size - 1). Products that
    share most of the words of either one are treated as variants, and their pair is excluded.
    """
    if baskets.giants:
        large_basket_items = skew.semi_join(
            baskets.lines, baskets.large, ["invoice_no"]
        ).distinct()
        sizes = large_basket_items.groupBy("invoice_no").agg(F.count("*").alias("size"))
        baskets = replace(baskets, large=sizes)
    label = concat_ws(" ", col("number").cast("string"), "words").alias("number")
    labels = replace(
        products, rows=products.rows.select(*products.keys, products.size, label)
    )
    items = labels.join_onto(baskets.lines.toDF("invoice_no", *products.keys))
    pair_weight = f"ceil(double({_LINE_WEIGHT}) / (size - 1))"
    return (
        split_baskets_into_tiles(items.select("invoice_no", "number"), baskets)
        .selectExpr("nvl(size, size(xs)) AS size", _SIGNED_SETS)
        .filter("size > 1")
        .selectExpr("products", f"sign * {pair_weight} AS weight")
        .mapInArrow(_sum_cooccurrences, "node string, other string, weight long")
        .selectExpr("stack(2, node, other, other, node) AS (node, other)", "weight")
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0")
    )


def _sum_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_edge_batch(partial_sums: list, vocab: pa.Array) -> pa.RecordBatch:
        keys, weight = sum_by_key(*partial_sums)
        src, dst = (vocab.take(ids) for ids in np.divmod(keys[weight != 0], len(vocab)))
        return pa.record_batch(
            {"node": src, "other": dst, "weight": weight[weight != 0]}
        )

    for batch in batches:
        products = batch["products"].flatten().dictionary_encode()
        labels = pc.split_pattern(products.dictionary, " ")
        n_words = labels.value_lengths().to_numpy() - 1
        words = labels.flatten().take(spans(start_offsets(n_words + 1) + 1, n_words))
        product_ids, partial_sums = products.indices.to_numpy().astype(np.int64), []
        vocab, word_ids = _rank_words_by_rarity(
            words, np.repeat(np.bincount(product_ids), n_words)
        )
        basket_ids = np.repeat(
            np.arange(len(batch)), batch["products"].value_lengths().to_numpy()
        )
        cooccurrences = _generate_cooccurrences(
            word_ids, n_words, product_ids, basket_ids, batch["weight"].to_numpy()
        )
        for src, dst, weight in cooccurrences:
            partial_sums.append(sum_by_key((src * len(vocab) + dst, weight)))
            if sum(len(keys) for keys, _ in partial_sums) >= arrays.CHUNK_ENTRIES:
                yield to_edge_batch(partial_sums, vocab)
                partial_sums = []
        if partial_sums:
            yield to_edge_batch(partial_sums, vocab)


def _rank_words_by_rarity(
    words: pa.Array, counts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary sorted by ascending total ``counts``, and each word's index in it."""
    encoded = words.dictionary_encode()
    order = np.bincount(encoded.indices.to_numpy(), counts).argsort()
    return encoded.dictionary.take(order), order.argsort()[encoded.indices.to_numpy()]


def _generate_cooccurrences(
    word_ids: np.ndarray,
    n_words: np.ndarray,
    product_ids: np.ndarray,
    basket_ids: np.ndarray,
    weight: np.ndarray,
) -> _Cooccurrences:
    """Yield weighted word pairs; negative weights cancel same-product and variant pairs.

    ``n_words`` is the word count per product. ``product_ids`` and ``basket_ids`` have one entry
    per basket item.
    """
    offsets = start_offsets(n_words)
    item_ids = np.repeat(np.arange(len(product_ids)), n_words[product_ids])
    cells = (
        basket_ids[item_ids] << 32
        | word_ids[spans(offsets[product_ids], n_words[product_ids])]
    )
    yield from _basket_cooccurrences(*np.unique(cells, return_counts=True), weight)
    products, product_weights = sum_by_key((product_ids, weight[basket_ids]))
    word_products = np.repeat(products, n_words)
    yield from _weighted_word_pairs(
        word_ids,
        np.ones_like(word_ids),
        -product_weights[word_products],
        _count_following(word_products),
    )
    for item_a, item_b in _find_variant_pairs(cells, item_ids, n_words[product_ids]):
        pairs, pair_weights = sum_by_key(
            (
                product_ids[item_a] << 32 | product_ids[item_b],
                weight[basket_ids[item_a]],
            )
        )
        a, b = np.divmod(pairs, 2**32)
        for chunk in chunks(n_words[a].astype(np.int64) * n_words[b]):
            left = spans(offsets[a[chunk]], n_words[a[chunk]])
            pair_ids = np.repeat(np.arange(chunk.start, chunk.stop), n_words[a[chunk]])
            repeats = n_words[b[pair_ids]]
            dst = word_ids[spans(offsets[b[pair_ids]], repeats)]
            yield np.repeat(word_ids[left], repeats), dst, np.repeat(
                -pair_weights[pair_ids], repeats
            )


def _basket_cooccurrences(
    cells: np.ndarray, count: np.ndarray, weight: np.ndarray
) -> _Cooccurrences:
    """Yield weighted co-occurrences for all pairs of word occurrences within each basket.

    ``cells`` holds sorted, bit-packed (basket ID, word ID) keys, and ``count`` their frequencies.
    """
    basket_ids = cells >> 32
    word_ids = cells & 0xFFFFFFFF
    yield word_ids, word_ids, weight[basket_ids] * (count * (count - 1) // 2)
    vocab_size = word_ids.max(initial=0) + 1
    n_rare = max(vocab_size - COMMON_WORDS, 0)
    is_common = word_ids >= n_rare
    n_common = vocab_size - n_rare
    yield from _weighted_word_pairs(
        word_ids,
        count,
        weight[basket_ids] * count,
        np.where(is_common, 0, _count_following(basket_ids)),
    )

    basket_ids = basket_ids[is_common]
    word_ids = word_ids[is_common] - n_rare
    count = count[is_common]
    sums = np.zeros((n_common, n_common), np.int64)
    for chunk in chunks(np.full(len(weight), n_common)):
        cell_slice = slice(*basket_ids.searchsorted([chunk.start, chunk.stop]))
        count_matrix = np.zeros((chunk.stop - chunk.start, n_common))
        count_matrix[basket_ids[cell_slice] - chunk.start, word_ids[cell_slice]] = (
            count[cell_slice]
        )
        # Per-chunk sums stay far below 2 ** 53, so doubles represent them exactly.
        sums += (count_matrix.T @ (count_matrix * weight[chunk, None])).astype(np.int64)
    src, dst = np.nonzero(np.triu(sums, 1))
    yield src + n_rare, dst + n_rare, sums[src, dst]


def _weighted_word_pairs(
    word_ids: np.ndarray,
    count: np.ndarray,
    weighted_count: np.ndarray,
    n_following: np.ndarray,
) -> _Cooccurrences:
    """Pair each word with the next ``n_following`` words.

    A pair's weight is the left word's ``weighted_count`` times the right word's ``count``.
    """
    for chunk in chunks(n_following):
        right = spans(np.arange(chunk.start, chunk.stop) + 1, n_following[chunk])
        pair_weights = (
            np.repeat(weighted_count[chunk], n_following[chunk]) * count[right]
        )
        yield np.repeat(word_ids[chunk], n_following[chunk]), word_ids[
            right
        ], pair_weights


def _find_variant_pairs(
    cells: np.ndarray, item_ids: np.ndarray, n_words: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of items in the same basket that share most of the words of either item.

    ``cells`` holds bit-packed (basket ID, word ID) keys.
    """
    order = cells.argsort(kind="stable")
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    n_following = _count_following(cells[order])[inverse_order]
    sorted_item_ids = item_ids[order]
    for chunk in chunks(np.bincount(item_ids, n_following)):
        cell_slice = slice(*item_ids.searchsorted([chunk.start, chunk.stop]))
        matched_ids = sorted_item_ids[
            spans(inverse_order[cell_slice] + 1, n_following[cell_slice])
        ]
        pair_keys = (
            np.repeat(item_ids[cell_slice] << 32, n_following[cell_slice]) | matched_ids
        )
        pairs, n_shared = np.unique(pair_keys, return_counts=True)
        a, b = np.divmod(pairs, 2**32)
        is_variant = 2 * n_shared > np.minimum(n_words[a], n_words[b])
        yield a[is_variant], b[is_variant]


def _count_following(group: np.ndarray) -> np.ndarray:
    """Count the elements that follow each element in its group. ``group`` must be sorted."""
    ends = np.flatnonzero(np.diff(group, append=-1))
    return np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(group))
