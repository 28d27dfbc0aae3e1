"""Cluster similar items that share buckets, avoiding all-pairs comparison within large clusters.

Uses only joins and aggregations; edges, labels and buckets are never collected in one place.
"""

import itertools
import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.concurrency import shuffle_partition_count
from tillroll.llm.sieve import prefilter_by_key_hash
from tillroll.operators import skew
from tillroll.operators.sieve import split_by_bloom_filter
from tillroll.session import settings
from tillroll.storage.scratch import run_with_metrics, release_shuffles, spool

# Pivot rounds continue while the number of remaining pairs per member exceeds this threshold.
# The threshold doubles after each round that makes little progress.
PAIRS_PER_MEMBER = 200
# A bucket's remaining pairs are compared in tiles with this many members per side.
TILE_ROWS = 500
# To skip repeated comparisons, each member tracks this many of its largest buckets, plus the same
# number of buckets ranked just above the current one by size.
KNOWN_BUCKETS = 8
# Maximum text length inlined into any tile, and into the tiles of a home bucket, respectively.
SHORT_CONTENT, LONG_CONTENT = 160, 4_000
# A home bucket is the largest bucket of at least HOME_MEMBERS texts longer than SHORT_CONTENT,
# which must also make up at least 1 / HOME_SHARE of its members.
HOME_MEMBERS, HOME_SHARE = 16, 8
# The content of an item with more pairs than this is replicated across several tasks.
PAIRS_PER_PIECE = 2_000
# Large inputs are pruned in sequential slices, so that only one slice is on disk at a time.
MAX_SLICES = 6
MIN_SLICE_ENTRIES = 3_000_000
# Approximate number of a slice's entries held in memory per task, at about 100 bytes each.
TASK_ENTRIES = 300_000

# Avoid another shuffle when rows are already partitioned by one of the join keys.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

PairPredicate = Callable[[Column, Column], Column]


class RefinementFilter(NamedTuple):
    """A filter more precise than sketch comparison, for members left unmerged by pivot rounds.

    ``describe`` maps rows of ``node`` and ``content`` to ``node`` and ``detail``. A cheap predicate
    allows tile sides to be scaled by ``tile_scale``, which reduces member replication and the
    number of pivot rounds. ``settle`` performs the exact comparison of two texts, returns null if
    either is null, and requires ``describe`` to preserve ``content``. Pairs that fail it within
    their tile are neither materialised nor shuffled.
    """

    describe: Callable[[DataFrame], DataFrame]
    plausible: PairPredicate
    tile_scale: int = 1
    settle: PairPredicate | None = None


def cluster_similar_items(
    items: DataFrame,
    contents: DataFrame,
    plausible: PairPredicate,
    verify_pairs: Callable[[DataFrame], DataFrame],
    refinement: RefinementFilter | None = None,
) -> DataFrame:
    """Label each linked ``node`` with the smallest node in its ``component``, omitting that node.

    ``items`` holds materialised rows with a unique integer ``node``, its number of ``copies``, a
    small ``sketch`` and an array of ``buckets``. ``contents`` holds each node's full ``content``.
    Two items are linked if they share a bucket, their sketches satisfy ``plausible``, and
    ``verify_pairs`` keeps their row of ``a``, ``b``, ``content_a``, ``content_b``.

    Each bucket's members are first compared with a single pivot, which merges most of a cluster of
    near-duplicates in linear time. After that, only members of different components need to be
    compared. The result is therefore equivalent to comparing all pairs in every bucket.
    """
    members = _members_of_shared_buckets(items)
    member_nodes = members.select("node").distinct()
    contents = spool(
        prefilter_by_key_hash(contents, members, "node")
        .dropDuplicates(["node"])
        .join(member_nodes, "node")
    )
    release_shuffles(items.sparkSession)

    scale = refinement.tile_scale if refinement else 1
    labels = None
    prev_n_pairs = math.inf
    threshold = PAIRS_PER_MEMBER * scale
    for iteration in itertools.count():
        buckets, n_pairs = _find_unresolved_buckets(members, iteration)
        if not n_pairs:
            return (
                members.select("node", "component").limit(0)
                if labels is None
                else labels
            )
        members = buckets.join_onto(members)
        threshold *= 2 if n_pairs > 0.8 * prev_n_pairs else 1
        is_last = iteration > 0 and n_pairs <= threshold * buckets.total
        if not is_last:
            pairs = _pivot_pairs(members, plausible)
        elif refinement:
            pairs = _non_leader_pairs(
                *_with_details(members, contents, plausible, refinement)
            )
        else:
            pairs = _non_leader_pairs(
                members.withColumn("side", lit(TILE_ROWS)), plausible
            )
        new_labels = connected_components(verify_pairs(_with_contents(pairs, contents)))
        labels = (
            new_labels
            if labels is None
            else spool(_relabel(labels, new_labels).union(new_labels))
        )
        if is_last:
            return labels
        remaining = members.filter("node != pivot.node").drop("size", "leader", "pivot")
        members = spool(_relabel(remaining, new_labels))
        prev_n_pairs = n_pairs


def find_candidate_buckets(entries: DataFrame, plausible: PairPredicate) -> DataFrame:
    """Return each node's candidate ``buckets``, given rows of ``node``, ``sketch`` and ``bucket``.

    Items with dozens of keys share most buckets by chance, or repeatedly with the same
    near-duplicate. A member is therefore dropped from buckets where it has no ``plausible`` match,
    and buckets left with identical members are merged. No candidate pair is lost. Large buckets are
    left intact for the pivot and tile comparisons in :func:`cluster_similar_items`. They are
    detected by sampling, which does not affect the resulting links.

    A row with a ``parts`` array represents one bucket per element, keyed by ``bucket`` and part.
    These are shuffled as a single row, unless that would put too many entries in one task.
    """
    spark = entries.sparkSession
    sample_factor = max(TILE_ROWS // 10, 1)
    if "parts" not in entries.columns:
        entries = entries.withColumn("parts", array(lit(0)))
    sample = _explode_parts(entries.filter(xxhash64("node") % sample_factor == 0))
    sizes = spool(
        sample.groupBy("bucket", "part").agg(
            expr(f"count(*) * {sample_factor} AS size"),
            expr(f"count_if(at = 0) * {sample_factor} AS n_rows"),
        )
    )
    buckets = sizes.groupBy("bucket").agg(
        expr(f"max(size) > {TILE_ROWS} OR sum(size) > {TASK_ENTRIES // 4} AS is_large"),
        *(F.sum(name).alias(name) for name in ("size", "n_rows")),
    )
    large_buckets, totals = run_with_metrics(
        lambda df: spool(df.filter("is_large")),
        buckets,
        F.sum("size"),
        expr("sum(if(is_large, size, n_rows))"),
    )
    skewed_entries, regular_entries = split_by_bloom_filter(
        entries, large_buckets, ["bucket"]
    )
    passthrough, to_prune = split_by_bloom_filter(
        _explode_parts(spool(skewed_entries)),
        sizes.filter(col("size") > TILE_ROWS),
        ["bucket", "part"],
    )
    to_prune = to_prune.withColumns(
        {"bucket": F.hash("bucket", "part"), "parts": array("part")}
    )
    to_prune = regular_entries.unionByName(to_prune.drop("at", "part"))

    candidates = passthrough.select("node", xxhash64("bucket", "part").alias("bucket"))
    n_entries, n_rows = (total or 1 for total in totals)
    n_slices = min(
        1 + n_entries // MIN_SLICE_ENTRIES, math.ceil(MAX_SLICES * n_rows / n_entries)
    )
    n_partitions = max(
        n_entries // (n_slices * TASK_ENTRIES) + 1, shuffle_partition_count(entries)
    )
    for index in range(n_slices):
        slice_entries = to_prune.filter(pmod("bucket", n_slices) == index).repartition(
            n_partitions, "bucket"
        )
        with settings(spark, _JOIN_IN_PLACE):
            candidates = candidates.union(
                spool(_with_partners(_explode_parts(slice_entries), plausible))
            )
        release_shuffles(spark)
    return candidates.groupBy("node").agg(collect_set("bucket").alias("buckets"))


def connected_components(links: DataFrame) -> DataFrame:
    """Compute the connected components of the graph with edges ``a``, ``b``.

    Each ``node`` is labelled with the smallest node in its ``component``, which is itself omitted.
    Large-star and small-star steps alternate until only stars remain (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). Joins on high-degree nodes are split to handle skew.
    """
    edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    for is_large_star in itertools.cycle((True, False)):
        edges = spool(edges.toDF("node", "other").distinct())
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        node_stats, [n_unconverged] = run_with_metrics(
            partial(skew.store_summary, keys=["node"], size="degree"),
            symmetric_edges.groupBy("node").agg(
                expr("least(node, min(other)) AS smallest"), count("*").alias("degree")
            ),
            expr("count_if(smallest < node AND degree > 1)"),
        )
        if not n_unconverged:
            return edges.toDF("node", "component")
        if is_large_star:
            edges = node_stats.join_onto(edges.toDF("greater", "node")).select(
                "greater", "smallest"
            )
        else:
            edges = node_stats.join_onto(edges).selectExpr(
                "if(other = smallest, node, other)", "smallest"
            )


def _explode_parts(entries: DataFrame) -> DataFrame:
    return entries.select(
        "node", "sketch", "bucket", posexplode("parts").alias("at", "part")
    )


def _with_partners(entries: DataFrame, plausible: PairPredicate) -> DataFrame:
    """Keep nodes with a candidate match and rekey each ``bucket`` by its remaining members."""
    left = entries.alias("own")
    right = entries.alias("other").hint("shuffle_hash")
    shares_bucket = expr(
        "own.bucket = other.bucket AND own.part = other.part AND own.node != other.node"
    )
    join_condition = shares_bucket & plausible(col("own.sketch"), col("other.sketch"))
    window = Window.partitionBy("bucket", "part")
    digest = F.sum(shiftright(xxhash64("node"), 20)).over(window)
    return (
        left.join(right, join_condition, "left_semi")
        .select("node", xxhash64(F.min("node").over(window), digest).alias("bucket"))
        .distinct()
    )


def _members_of_shared_buckets(items: DataFrame) -> DataFrame:
    entries = items.select(
        explode_outer("buckets").alias("bucket"), "node", "copies", "sketch"
    )
    shared = skew.store_summary(
        entries.groupBy("bucket").count().filter("count > 1"), ["bucket"], "count"
    )
    members = shared.join_onto(prefilter_by_key_hash(entries, shared.rows, "bucket"))
    return spool(members.drop("count").withColumn("component", col("node")))


def _find_unresolved_buckets(
    members: DataFrame, iteration: int
) -> tuple[skew.KeySummary, float | None]:
    """Return the buckets with multiple components and an estimated count of cross-component pairs.

    The ``leader`` is a bucket's largest component. The ``pivot`` is the member of its smallest
    component with the most copies, since the original in a cluster of near-duplicates also tends to
    have the most exact copies. Ties are broken by smallest node in the first ``iteration`` and
    pseudorandomly in later ones.
    """
    tiebreaker = f"xxhash64(node, {iteration})" if iteration else "0"
    pivot_candidate = (
        f"min(struct(-copies, {tiebreaker}, node, component, sketch)) AS choice"
    )
    components = members.groupBy("bucket", "component").agg(
        count("*").alias("n"), expr(pivot_candidate)
    )
    buckets = components.groupBy("bucket").agg(
        F.sum("n").alias("size"),
        expr("max(struct(n, component)) AS leader"),
        expr("min(struct(n, choice)).choice AS pivot"),
    )
    summary, [n_pairs] = run_with_metrics(
        partial(skew.store_summary, keys=["bucket"], size="size"),
        buckets.filter("leader.n < size"),
        expr("sum(double(size - leader.n) * size)"),
    )
    return summary, n_pairs


def _pivot_pairs(members: DataFrame, plausible: PairPredicate) -> DataFrame:
    is_unmerged = col("component") != col("pivot.component")
    return members.filter(
        is_unmerged & plausible(col("pivot.sketch"), col("sketch"))
    ).selectExpr(
        "pivot.node AS node_a",
        "node AS node_b",
        "pivot.component AS a",
        "component AS b",
    )


def _non_leader_pairs(members: DataFrame, plausible: PairPredicate) -> DataFrame:
    """Return candidate pairs between a bucket's non-leader members and all its other components.

    Each bucket is split into chunks of about ``side`` members, and each pair of chunks is compared
    in only one tile. The first leader chunk is also the last non-leader chunk, so a small bucket
    fits in a single tile.
    """
    n_other_chunks, n_leader_chunks = (
        expr(f"ceil(({n}) / side)") for n in ("size - leader.n", "leader.n")
    )
    in_leader = expr("component = leader.component")
    node_hash = xxhash64("node")
    chunk = when(
        in_leader, n_other_chunks - 1 + pmod(node_hash, n_leader_chunks)
    ).otherwise(pmod(node_hash, n_other_chunks))

    def build_join_side(
        rows: DataFrame, side: str, tile_row: Column, tile_column: Column
    ) -> DataFrame:
        return rows.select(
            "bucket",
            tile_row.alias("tile_row"),
            tile_column.alias("tile_column"),
            col("node").alias(f"node_{side}"),
            col("component").alias(side),
            col("sketch").alias(f"sketch_{side}"),
            in_leader.alias(f"leads_{side}"),
        )

    tile_columns = explode(sequence(chunk, n_other_chunks + n_leader_chunks - 2))
    tile_rows = explode(sequence(lit(0), least(chunk, n_other_chunks - 1)))
    should_compare = expr("leads_b OR a < b OR (a > b AND tile_row < tile_column)")
    return (
        build_join_side(members.filter(~in_leader), "a", chunk, tile_columns)
        .join(
            build_join_side(members, "b", tile_rows, chunk).hint("merge"),
            ["bucket", "tile_row", "tile_column"],
        )
        .filter(should_compare & plausible(col("sketch_a"), col("sketch_b")))
        .select("node_a", "node_b", "a", "b")
    )


def _with_details(
    members: DataFrame,
    contents: DataFrame,
    plausible: PairPredicate,
    refinement: RefinementFilter,
) -> tuple[DataFrame, PairPredicate]:
    """Return the members with details added to their sketches, and a predicate that checks both.

    The predicate also rejects pairs whose members list the same larger bucket. A pair that shares
    dozens of buckets therefore passes roughly once, and always passes in the largest of them.
    """
    sorted_buckets = sort_array(
        collect_list(struct("size", "bucket", "leader")), asc=False
    )
    nodes = spool(
        members.groupBy("node", "component", "sketch").agg(
            sorted_buckets.alias("places")
        )
    )
    details = refinement.describe(contents.join(nodes, "node", "left_semi"))
    nodes = spool(
        nodes.join(details, "node").withColumn("buckets", col("places.bucket"))
    )
    largest = f"slice(buckets, 1, least(at, {KNOWN_BUCKETS}))"
    offset = f"least(at, greatest(at - {KNOWN_BUCKETS}, {KNOWN_BUCKETS}))"
    members = (
        nodes.selectExpr("*", "posexplode(places) AS (at, place)")
        .select("*", "place.*", lit(TILE_ROWS * refinement.tile_scale).alias("side"))
        .withColumn(
            "larger", expr(f"{largest} || slice(buckets, {offset} + 1, at - {offset})")
        )
    )
    fields = ["sketch", "detail", "larger"]
    if refinement.settle:
        members = _with_inline_contents(members)
        fields = [*fields, "content"]

    def refined_predicate(a: Column, b: Column) -> Column:
        is_candidate = (
            plausible(a["sketch"], b["sketch"])
            & refinement.plausible(a["detail"], b["detail"])
            & ~arrays_overlap(a["larger"], b["larger"])
        )
        if refinement.settle:
            return is_candidate & coalesce(
                refinement.settle(a["content"], b["content"]), lit(True)
            )
        return is_candidate

    return members.withColumn("sketch", struct(*fields)), refined_predicate


def _with_inline_contents(members: DataFrame) -> DataFrame:
    """Set ``content`` to null wherever it is not worth replicating into the tiles.

    Longer texts that share a passage have dozens of buckets in common, but usually the same largest
    one. They are inlined only in these home buckets, which together have at most ``HOME_SHARE``
    members per text. Home buckets use small tiles because their pairs are expensive to compare. For
    a text shorter than a list of ``larger`` buckets, the list is cleared, since repeating the
    comparison is cheaper than shuffling it.
    """

    def content_up_to(max_length: int) -> Column:
        return when(length("content") <= max_length, col("content"))

    home_buckets = (
        members.filter((col("at") == 0) & (length("content") > SHORT_CONTENT))
        .groupBy("bucket", "size")
        .count()
        .filter(f"count >= {HOME_MEMBERS} AND count * {HOME_SHARE} >= size")
    )
    is_tiny = octet_length("content") <= 8 * KNOWN_BUCKETS
    members = members.withColumn(
        "larger", when(is_tiny, array()).otherwise(col("larger"))
    )
    home_members, other_members = split_by_bloom_filter(
        members, spool(home_buckets), ["bucket"]
    )
    return home_members.withColumns(
        {"content": content_up_to(LONG_CONTENT), "side": lit(math.ceil(TILE_ROWS / 2))}
    ).union(other_members.withColumn("content", content_up_to(SHORT_CONTENT)))


def _with_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Deduplicate the pairs and join in the content of both nodes."""
    pairs = spool(pairs.distinct())
    pair_counts = (
        pairs.selectExpr("stack(2, node_a, node_b) AS node").groupBy("node").count()
    )
    lookup = skew.store_summary(
        contents.join(pair_counts, "node"), ["node"], "count", PAIRS_PER_PIECE
    )
    for side in "ab":
        pairs = lookup.join_onto(pairs.withColumnRenamed(f"node_{side}", "node"))
        pairs = pairs.withColumnRenamed("content", f"content_{side}").drop(
            "node", "count"
        )
    return pairs


def _relabel(rows: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Replace each ``component`` with the component it was merged into, if any.

    Both join sides are materialised, so adaptive query execution can split skewed components.
    """
    joined = rows.join(new_labels.toDF("component", "merged_into"), "component", "left")
    return joined.withColumn("component", coalesce("merged_into", "component")).select(
        rows.columns
    )
