"""Exact co-occurrence counts for frequent product pairs.

A self-join on the basket would be skewed, sending all pairs of a large basket to one task. Instead:

1. Codes below the minimum support are pruned, since none of their pairs can qualify. The rest are
   indexed by descending frequency.
2. A large basket is split into blocks of codes, and each pair of blocks forms a tile of bounded
   cost. A normal basket is a single tile. Identical tiles are deduplicated and weighted.
3. Each pair is assigned to a lane (a logical partition) by its rarer code. A task pre-aggregates
   the pairs of many tiles and emits compressed partial counts per lane, so the many infrequent
   pairs are never materialized as rows.
4. Giant baskets that are too few to reach the minimum support on their own are not expanded. They
   can only increase the counts of pairs found elsewhere, so they are looked up for those pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillroll.baskets.items import Baskets
from tillroll.concurrency import shuffle_partition_count
from tillroll.functions.arrays import (
    chunks,
    compress_sums,
    spans,
    start_offsets,
    count_by_key,
    decompress_sums,
)
from tillroll.functions.money import ratio
from tillroll.operators.ordering import with_running_total
from tillroll.operators.skew import (
    KeySummary,
    explode_salts,
    lookup_join,
    pieces,
    store_summary,
)
from tillroll.storage.scratch import spool

# Target number of codes per block of a large basket.
BLOCK_CODES = 1_000
# Approximate maximum number of basket lines whose pairs are counted by one task.
LINES_PER_TASK = 1_000_000
# Approximate number of pairs aggregated at a time, on both the map and reduce sides.
PAIRS_AT_ONCE = 3_000_000


def count_cooccurrences(
    baskets: Baskets, min_baskets: int, with_itself: bool = False
) -> DataFrame:
    """Return the code pairs found in at least ``min_baskets`` baskets; ``code_a`` is the smaller.

    The ``baskets`` column counts baskets containing the pair; ``baskets_a`` and ``baskets_b`` count
    those containing each code. Set ``with_itself`` to include self-pairs.
    """
    deferred_giants = baskets.giants[: min_baskets - 1]
    codes = _index_frequent_codes(baskets.lines, deferred_giants, min_baskets)
    items = codes.join_onto(
        baskets.lines.filter(~col("invoice_no").isin(deferred_giants))
    )
    tiles = build_weighted_tiles(items.select("invoice_no", "number"), baskets)
    # A pair below this lowered threshold cannot qualify even if every deferred basket contains it.
    counts = spool(
        _count_pairs(tiles, codes, baskets.pairs, min_baskets - len(deferred_giants))
    )
    pairs = _decode_pairs(counts, codes.rows).filter(col("baskets") >= min_baskets)
    return pairs if with_itself else pairs.filter("code_a <> code_b")


def basket_pairs(baskets: Baskets, min_baskets: int = 10) -> DataFrame:
    """Return frequent product pairs with their confidence in each direction and their lift."""
    count_ab = col("baskets")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    lift = ratio(
        count_ab.cast("double") * baskets.count, count_a.cast("double") * count_b
    )
    return count_cooccurrences(baskets, min_baskets).select(
        "code_a",
        "code_b",
        "baskets",
        ratio(count_ab, count_a).alias("confidence_ab"),
        ratio(count_ab, count_b).alias("confidence_ba"),
        lift.alias("lift"),
    )


def build_weighted_tiles(items: DataFrame, baskets: Baskets) -> DataFrame:
    """Deduplicate the tiles from :func:`split_baskets_into_tiles` and repartition them evenly.

    ``weight`` is the number of occurrences of each tile.
    """
    weighted = (
        split_baskets_into_tiles(items, baskets)
        .groupBy("xs", "ys")
        .agg(count("*").alias("weight"))
    )
    return weighted.repartition(shuffle_partition_count(items))


def split_baskets_into_tiles(items: DataFrame, baskets: Baskets) -> DataFrame:
    """Group (``invoice_no``, ``number``) rows into tiles, with ``size`` set for large baskets.

    A tile represents the cross product of ``xs`` and ``ys``, or the pairs within ``xs`` if ``ys``
    is null.
    """
    code_ids = sort_array(collect_set("number")).alias("xs")
    if not baskets.giants:
        null_array = lit(None).cast(ArrayType(items.schema["number"].dataType))
        itemsets = items.groupBy("invoice_no").agg(code_ids)
        return itemsets.select(
            "xs", null_array.alias("ys"), lit(None).cast("long").alias("size")
        )
    block = pmod(xxhash64("number"), pieces("size", BLOCK_CODES)).alias("block")
    return (
        lookup_join(items, baskets.large, ["invoice_no"], "size", "left")
        .groupBy("invoice_no", "size", block)
        .agg(code_ids)
        .withColumn("other", explode_salts("size", BLOCK_CODES))
        .groupBy(
            "invoice_no", "size", F.least("block", "other"), greatest("block", "other")
        )
        .agg(
            sort_array(collect_list("xs")).alias("sides"),
            expr("bool_or(block = other) AS alone"),
        )
        .filter("alone OR size(sides) = 2")
        .selectExpr("sides[0] AS xs", "get(sides, 1) AS ys", "size")
    )


def _count_pairs(
    tiles: DataFrame, codes: KeySummary, n_pairs: float, least: int
) -> DataFrame:
    """Return code ID pairs ``x >= y`` whose ``shared`` basket count is ``least`` or more.

    Codes are assigned to lanes round-robin. A very frequent code does not skew its lane: there it
    is paired only with the few codes that are even more frequent, so it has few partial sums.
    """
    n_partitions = max(
        shuffle_partition_count(tiles), math.ceil(codes.total / LINES_PER_TASK)
    )
    width = codes.count + 1
    lanes = min(math.ceil(n_pairs / PAIRS_AT_ONCE) + 1, width)
    return (
        tiles.selectExpr("weight", "xs", "nvl(ys, xs) AS ys", "ys IS NULL AS alone")
        .mapInArrow(
            partial(_partial_pair_counts, lanes, width),
            "lane long, n_keys long, packed binary",
        )
        .repartition(n_partitions, "lane")
        .sortWithinPartitions("lane")
        .mapInArrow(
            partial(_merge_partial_counts, lanes, width, least),
            "x long, y long, shared long",
        )
    )


def _partial_pair_counts(
    lanes: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield compressed partial pair counts, keyed within each lane by ``x // lanes * width + y``."""
    keys_per_lane = (width // lanes + 1) * width

    def base_key(code_ids: np.ndarray) -> np.ndarray:
        return code_ids % lanes * keys_per_lane + code_ids // lanes * width

    for batch in batches:
        xs, ys = (
            batch[side].flatten().to_numpy().astype(np.int64) for side in ("xs", "ys")
        )
        n_xs, n_ys = (batch[side].value_lengths().to_numpy() for side in ("xs", "ys"))
        tile_ids = np.repeat(np.arange(len(batch)), n_xs)
        is_diagonal = batch["alone"].to_numpy(zero_copy_only=False)
        lengths = np.where(is_diagonal[tile_ids], spans(1, n_xs), n_ys[tile_ids])
        starts = start_offsets(n_ys)[tile_ids]
        weights = batch["weight"].to_numpy()[tile_ids]
        for chunk in chunks(lengths, PAIRS_AT_ONCE):
            x = np.repeat(xs[chunk], lengths[chunk])
            y = ys[spans(starts[chunk], lengths[chunk])]
            keys = np.repeat(base_key(xs[chunk]), lengths[chunk]) + y
            swapped = np.flatnonzero(y > x)
            keys[swapped] = base_key(y[swapped]) + x[swapped]
            keys, sums = count_by_key((keys, np.repeat(weights[chunk], lengths[chunk])))
            lane_ids = np.unique(np.concatenate([xs[chunk], y[swapped]]) % lanes)
            bounds = np.append(keys.searchsorted(lane_ids * keys_per_lane), len(keys))
            packed = [
                compress_sums(
                    keys[start:end] - lane_id * keys_per_lane, sums[start:end]
                )
                for lane_id, (start, end) in zip(lane_ids, pairwise(bounds))
            ]
            partials = pa.record_batch(
                {"lane": lane_ids, "n_keys": np.diff(bounds), "packed": packed}
            )
            yield partials.filter(np.diff(bounds) > 0)


def _merge_partial_counts(
    lanes: int, width: int, least: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each lane's partial counts and keep the pairs with a count of ``least`` or more.

    The input is sorted by lane, so only one lane's counts are held in memory at a time.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for lane_id, lane_rows in groupby(rows, itemgetter("lane")):
        partials, n_buffered = [], 0
        for row in lane_rows:
            if n_buffered > PAIRS_AT_ONCE:
                partials = [count_by_key(*partials)]
                n_buffered = 0
            partials.append(decompress_sums(row["packed"], row["n_keys"]))
            n_buffered += row["n_keys"]
        keys, counts = count_by_key(*partials)
        local_x, y = np.divmod(keys[counts >= least], width)
        yield pa.record_batch(
            {"x": local_x * lanes + lane_id, "y": y, "shared": counts[counts >= least]}
        )


def _index_frequent_codes(
    lines: DataFrame, giant_invoices: list[str], min_baskets: int
) -> KeySummary:
    """Assign each frequent code an ID (``number``) and a bitmask of giant baskets containing it."""
    bits = [
        when(col("invoice_no") == invoice, 1 << i)
        for i, invoice in enumerate(giant_invoices)
    ]
    codes = (
        lines.groupBy("stock_code")
        .agg(
            count("*").alias("n_lines"), bit_or(coalesce(*bits, lit(0))).alias("giants")
        )
        .filter(col("n_lines") >= min_baskets)
    )
    ranked = with_running_total(codes, [], [desc("n_lines"), "stock_code"], lit(1))
    indexed = ranked.select(*codes.columns, col("running").cast("int").alias("number"))
    return store_summary(indexed, ["stock_code"], "n_lines")


def _decode_pairs(counts: DataFrame, codes: DataFrame) -> DataFrame:
    """Map code IDs back to stock codes and add the counts from the deferred giant baskets."""
    code_counts = counts.filter("x = y").selectExpr("x AS number", "shared")
    code_lookup = codes.join(code_counts, "number").selectExpr(
        "number", "struct(stock_code, shared + bit_count(giants) AS baskets, giants)"
    )
    return (
        counts.join(code_lookup.toDF("x", "code_x"), "x")
        .join(code_lookup.toDF("y", "code_y"), "y")
        .withColumns(
            {"a": F.least("code_x", "code_y"), "b": greatest("code_x", "code_y")}
        )
        .selectExpr(
            "a.stock_code AS code_a",
            "b.stock_code AS code_b",
            "shared + bit_count(a.giants & b.giants) AS baskets",
            "a.baskets AS baskets_a",
            "b.baskets AS baskets_b",
        )
    )
