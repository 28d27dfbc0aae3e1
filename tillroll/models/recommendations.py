"""Recommend products that a customer has not bought yet."""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tillroll.baskets.items import build_baskets
from tillroll.baskets.pairs import count_cooccurrences
from tillroll.concurrency import core_count, run_concurrently, shuffle_partition_count
from tillroll.functions.arrays import chunks, spans, start_offsets, sum_by_key
from tillroll.functions.lines import all_not_null
from tillroll.operators import skew
from tillroll.operators.ordering import top_k_per_group, with_running_total
from tillroll.storage.scratch import run_with_metrics, spool

# A rule's minimum support (shared baskets) and minimum increase in its target's probability.
MIN_BASKETS = 5
MIN_GAIN = 0.05
# Customers are scored in groups with about this many candidates ("leads"), including duplicates.
LEADS_PER_GROUP = 80_000_000
# Smoothing term added to the source code's basket count, so that rare codes give weaker rules.
_CAUTION = 10
# Gains are summed as integer millionths, so that scores do not depend on summation order.
_GAIN_UNIT = 1e-6
# Sentinel that outweighs any sum of gains, marking codes the customer has already bought.
_OWNED = -(2**60)


def recommend(
    sales: DataFrame,
    k: int = 10,
    min_baskets: int = MIN_BASKETS,
    min_gain: float = MIN_GAIN,
) -> DataFrame:
    """Return the top ``k`` codes for each customer, among those bought only by other customers.

    A code's ``score`` is the fraction of customers who bought it, plus the gain of every rule that
    targets it from a code the customer has bought. The top codes are therefore either rule targets
    or among the most popular, which avoids a cross join of customers with the whole catalogue.
    During scoring, codes are identified by their ``position`` in the popularity ranking.
    ``min_baskets`` and ``min_gain`` are the thresholds passed to :func:`association_rules`.
    """
    history = sales.filter(all_not_null("customer_id", "stock_code"))
    owned = spool(history.select("customer_id", "stock_code").distinct())
    customers = skew.store_summary(
        owned.groupBy("customer_id").count(), ["customer_id"], "count"
    )
    popularity, rules = run_concurrently(
        sales.sparkSession,
        [
            lambda: _rank_by_popularity(owned, customers.count),
            lambda: association_rules(history, min_baskets, min_gain),
        ],
    )

    candidates, (max_candidates, mean_candidates) = run_with_metrics(
        lambda df: skew.store_summary(df, ["position"], "buyers"),
        _candidates_by_code(rules, popularity.rows),
        F.max(size("leads")),
        avg(size("leads")),
    )
    # Score a customer in a single task to avoid a shuffle, but only if their candidates fit in one.
    max_codes = skew.ROWS_PER_PIECE // (1 + (max_candidates or 0))
    n_groups = math.ceil(
        customers.total * (1 + (mean_candidates or 0)) / LEADS_PER_GROUP
    )
    score_in_groups = partial(
        _top_k_in_groups, leads=candidates, k=k, groups=max(n_groups, core_count(owned))
    )
    if customers.largest <= max_codes:
        top_k = score_in_groups(owned)
    else:
        large_customers = spool(customers.rows.filter(col("count") > max_codes))
        seeds = (
            popularity.join_onto(
                owned.join(large_customers, "customer_id", "left_semi")
            )
            .selectExpr("customer_id", "position", "true AS is_owned")
            .unionByName(_top_popularity_positions(large_customers, k))
        )
        top_k = score_in_groups(
            owned.join(large_customers, "customer_id", "left_anti")
        ).unionByName(_top_k_across_tasks(seeds, candidates, k))
    recommendations = replace(popularity, keys=["position"]).join_onto(top_k)
    return recommendations.select("customer_id", "place", "stock_code", "score")


def association_rules(
    sales: DataFrame, min_baskets: int = MIN_BASKETS, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return the ``gain`` in probability of ``stock_code`` given a ``source`` code in the basket.

    Rules with fewer than ``min_baskets`` shared baskets or a gain below ``min_gain`` are dropped as
    noise. Pass 1 and 0 to keep every rule with a non-negative gain.
    """
    baskets = build_baskets(sales)
    directed_pairs = count_cooccurrences(baskets, min_baskets).selectExpr(
        "baskets",
        "stack(2, code_a, baskets_a, code_b, baskets_b, code_b, baskets_b, code_a, baskets_a) "
        "AS (source, with_source, stock_code, with_target)",
    )
    confidence = col("baskets") / (col("with_source") + _CAUTION)
    gain = confidence - col("with_target") / max(baskets.count, 1)
    return directed_pairs.filter(gain >= min_gain).select(
        "source", "stock_code", gain.alias("gain")
    )


def _rank_by_popularity(owned: DataFrame, n_customers: int) -> skew.KeySummary:
    buyer_counts = owned.groupBy("stock_code").agg(count("*").alias("buyers"))
    ranked = with_running_total(
        buyer_counts, [], [desc("buyers"), "stock_code"], lit(1)
    ).select(
        *buyer_counts.columns,
        col("running").alias("position"),
        (col("buyers") / max(n_customers, 1)).alias("share"),
    )
    return skew.store_summary(ranked, ["stock_code"], "buyers")


def _candidates_by_code(rules: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return each code with the candidates (``leads``) that its rules recommend."""
    gain = (col("gain") / _GAIN_UNIT).cast("bigint")
    candidate = struct(
        "position", "share", gain.alias("gain"), lit(False).alias("is_owned")
    )
    candidates = (
        rules.join(popularity, "stock_code")
        .groupBy(col("source").alias("stock_code"))
        .agg(collect_list(candidate).alias("leads"))
    )
    return popularity.join(candidates, "stock_code", "left").selectExpr(
        "stock_code", "position", "share", "buyers", "nvl(leads, array()) AS leads"
    )


def _top_k_in_groups(
    owned: DataFrame, leads: skew.KeySummary, k: int, groups: int
) -> DataFrame:
    """Score each customer in one task, sending a code's candidates once per group with a buyer."""
    # Share is a step function of rank with few steps: n distinct buyer counts need n^2 / 2 purchases.
    steps = leads.rows.groupBy("share").agg(F.min("position").alias("first")).toArrow()
    candidate_lists = leads.rows.selectExpr(
        "stock_code",
        "position",
        "cast(leads.position AS array<int>) AS targets",
        "cast(leads.gain AS array<int>) AS gains",
    )
    group = pmod(xxhash64("customer_id"), groups).cast("int").alias("group")
    customer_id_type = owned.schema["customer_id"].dataType.simpleString()
    return (
        owned.groupBy("stock_code", group)
        .agg(collect_list("customer_id").alias("owners"))
        .join(candidate_lists, "stock_code")
        .drop("stock_code")
        .repartitionById(groups, "group")
        .mapInArrow(
            partial(_score_group, k, leads.count, steps.sort_by("first")),
            f"customer_id {customer_id_type}, position long, score double, place int",
        )
    )


def _score_group(
    k: int, n_codes: int, steps: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (buffered_batches := list(batches)):
        return
    codes = pa.Table.from_batches(buffered_batches)
    owners, targets, gains = (
        pc.list_flatten(codes[c]) for c in ("owners", "targets", "gains")
    )
    n_owners, n_targets = (
        pc.list_value_length(codes[c]).to_numpy() for c in ("owners", "targets")
    )
    positions, targets, gains = (
        array.to_numpy() for array in (codes["position"], targets, gains)
    )
    customer_ids = owners.unique()
    target_offsets = start_offsets(n_targets)
    owner_idx = pc.index_in(owners, customer_ids).to_numpy().astype(np.int64)
    code_idx = np.repeat(np.arange(len(codes)), n_owners)
    owner_idx, code_idx = np.divmod(np.sort(owner_idx << 32 | code_idx), 2**32)
    n_popular = np.minimum(np.bincount(owner_idx) + k, n_codes)

    for chunk in chunks(np.bincount(owner_idx, n_targets[code_idx]) + 2 * n_popular):
        row_slice = slice(*owner_idx.searchsorted([chunk.start, chunk.stop]))
        owner_prefix = owner_idx[row_slice] << 32
        owned_idx = code_idx[row_slice]
        target_idx = spans(target_offsets[owned_idx], n_targets[owned_idx])
        popular_prefix = np.repeat(
            np.arange(chunk.start, chunk.stop) << 32, n_popular[chunk]
        )
        keys, gain = sum_by_key(
            (
                np.repeat(owner_prefix, n_targets[owned_idx]) | targets[target_idx],
                gains[target_idx],
            ),
            (
                popular_prefix | spans(1, n_popular[chunk]),
                np.zeros_like(popular_prefix),
            ),
            (owner_prefix | positions[owned_idx], np.full_like(owner_prefix, _OWNED)),
        )
        is_new = gain > _OWNED // 2
        customer_idx, position = np.divmod(keys[is_new], 2**32)
        step_idx = steps["first"].to_numpy().searchsorted(position, "right") - 1
        score = steps["share"].to_numpy()[step_idx] + gain[is_new] * _GAIN_UNIT
        rank = spans(1, np.bincount(customer_idx - chunk.start)).astype(np.int32)
        top_idx = np.lexsort((-score, customer_idx))[rank <= k]
        yield pa.record_batch(
            [
                customer_ids.take(customer_idx[top_idx]),
                position[top_idx],
                score[top_idx],
                rank[rank <= k],
            ],
            names=["customer_id", "position", "score", "place"],
        )


def _top_k_across_tasks(seeds: DataFrame, leads: skew.KeySummary, k: int) -> DataFrame:
    """Score customers with too many codes for one task by shuffling their candidates."""
    self_candidate = "struct(position, share, 0L AS gain, is_owned)"
    scores = (
        leads.join_onto(seeds.repartition(shuffle_partition_count(seeds)))
        .selectExpr(
            "customer_id",
            f"inline(array_append(if(is_owned, leads, array()), {self_candidate}))",
        )
        .groupBy("customer_id", "position")
        .agg(
            (F.max("share") + F.sum("gain") * _GAIN_UNIT).alias("score"),
            bool_or("is_owned").alias("is_owned"),
        )
        .filter("NOT is_owned")
    )
    return top_k_per_group(
        scores.drop("is_owned"), "customer_id", "score", ["position"], k
    )


def _top_popularity_positions(customers: DataFrame, k: int) -> DataFrame:
    """Return enough top popularity positions to include ``k`` codes a customer has not bought."""
    last_position = col("count") + k
    chunk_size = lit(skew.ROWS_PER_PIECE)
    positions = sequence("first", least(col("first") + chunk_size - 1, last_position))
    return (
        customers.withColumn(
            "first", explode(sequence(lit(1), last_position, chunk_size))
        )
        .repartition("customer_id", "first")
        .select(
            "customer_id",
            explode(positions).alias("position"),
            lit(False).alias("is_owned"),
        )
    )
