"""Connected components and PageRank of undirected graphs, given as edges ``a``, ``b``."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillroll.concurrency import core_count
from tillroll.operators import skew
from tillroll.session import with_settings
from tillroll.storage.scratch import cached, checkpoint, run_with_metrics, spool

# Number of PageRank iterations between convergence checks.
CONVERGENCE_CHECK_INTERVAL = 4
# Approximate bounds on the number of links per PageRank tile.
MIN_TILE_LINKS = 250_000
MAX_TILE_LINKS = 2_000_000

_VECTOR_COLUMNS = ("strength", "score", "previous", "implied", "flow")
_STATE_SCHEMA = "block int, miss double, " + ", ".join(
    f"{name} array<double>" for name in _VECTOR_COLUMNS
)
_EDGE_DTYPE = np.dtype([("slot_a", "<i4"), ("slot_b", "<i4"), ("weight", "<f8")])
_TILE_KEYS = ["block_a", "block_b"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that is linked to another with the smallest node in its ``component``.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), after contracting the components within each partition. The edge count never
    grows, and long chains converge in few iterations. Each edge points from its larger endpoint,
    ``node``, to its smaller endpoint, ``other``.
    """
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    while not _is_star_forest(edges := _contract_local_components(edges)):
        edges = _small_star(checkpoint(_large_star(edges)))
    roots = edges.select(col("other").alias("node"), "other").distinct()
    return edges.unionByName(roots).withColumnRenamed("other", "component")


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Replace the edges in each partition with one star per local connected component."""
    stars = edges.hint("rebalance", "other").mapInArrow(_local_stars, edges.schema)
    return checkpoint(stars.distinct())


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (buffered := list(batches)):
        return
    edges = pa.Table.from_batches(buffered)
    nodes = (
        pa.chunked_array([*edges["node"].chunks, *edges["other"].chunks])
        .unique()
        .sort()
    )
    a, b = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    stars = pa.record_batch({"node": nodes, "other": nodes.take(root)})
    yield stars.filter(root != np.arange(len(nodes)))


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("other"), col("node")).alias("smallest"), count("*").alias("degree")
    )
    return skew.lookup_join(edges, min_neighbours, ["node"], "degree")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_smallest_neighbour(edges.union(edges.select("other", "node")))
    larger_neighbours = neighbours.filter(col("other") > col("node"))
    return (
        larger_neighbours.select("other", "smallest").toDF("node", "other").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    neighbours = _with_smallest_neighbour(edges)
    return neighbours.select(source, "smallest").toDF("node", "other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("other", lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``node`` with its degree (``links``) and weighted PageRank ``score``.

    Edges must have a ``weight``. Scores sum to 1, each with a relative error within ``tolerance``.
    This holds once no residual exceeds ``tolerance`` times the base score. Chebyshev acceleration,
    valid because the graph is undirected, needs a third as many steps as plain power iteration.

    Nodes are hash-partitioned into blocks, and the edges between two blocks form a tile, which also
    spreads out the edges of hub nodes. Each iteration sends whole blocks of scores to the tiles, so
    edges are not processed as individual rows.
    """
    edges = spool(edges.selectExpr("a", "b", "double(weight) AS weight"))
    degrees, (n_nodes, n_links, total_strength) = run_with_metrics(
        spool,
        edges.selectExpr("stack(2, a, b) AS node", "weight")
        .groupBy("node")
        .agg(count("*").alias("links"), F.sum("weight").alias("strength")),
        count("*"),
        F.sum("links"),
        F.sum("strength"),
    )
    if not n_nodes:
        return degrees.withColumnRenamed("strength", "score")
    parallelism = min(core_count(edges), math.ceil(n_links / MIN_TILE_LINKS))
    n_partitions = max(2, parallelism, math.ceil(n_links / MAX_TILE_LINKS))
    n_blocks = math.ceil(math.sqrt(2 * n_partitions))
    base = (1 - damping) / n_nodes
    block = pmod(xxhash64("node"), n_blocks).cast("int")
    slot = row_number().over(Window.partitionBy("block").orderBy("node")) - 1
    indexed_nodes = degrees.withColumn("block", block).withColumn("slot", slot)
    nodes = skew.store_summary(indexed_nodes, ["node"], "links")

    # Fixed partitioning co-locates scores with their tiles. Rows are large, so use one per batch.
    spark_conf = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        "spark.sql.inMemoryColumnarStorage.batchSize": "1",
        "spark.sql.parquet.columnarReaderBatchSize": "1",
    }
    scores = spool(_initialize_scores(nodes.rows, base, damping / total_strength))
    with cached(
        with_settings(spool(_build_edge_tiles(edges, nodes)), spark_conf).repartition(
            *_TILE_KEYS
        )
    ) as tiles:
        iteration, residual = 0, math.inf
        while iteration % CONVERGENCE_CHECK_INTERVAL or residual > tolerance * base:
            update_fn = partial(
                _update_scores, base, damping, _chebyshev_step_size(iteration, damping)
            )
            updated_scores = (
                _inflows(tiles, scores, n_blocks)
                .unionByName(scores.drop("implied", "flow"), allowMissingColumns=True)
                .repartition(n_blocks, "block")
                .sortWithinPartitions("block")
                .mapInArrow(update_fn, _STATE_SCHEMA)
            )
            scores, [residual] = run_with_metrics(spool, updated_scores, F.max("miss"))
            iteration += 1
    final_scores = scores.select("block", posexplode("implied").alias("slot", "score"))
    return nodes.rows.join(final_scores, ["block", "slot"]).select(
        "node", "links", "score"
    )


def _initialize_scores(
    nodes: DataFrame, base: float, score_per_strength: float
) -> DataFrame:
    """Build one row of state arrays per block. ``flow`` is a node's score per unit of weight."""
    strengths_by_slot = sort_array(collect_list(struct("slot", "strength")))["strength"]
    initial_scores = transform(
        "strength", lambda strength: base + score_per_strength * strength
    )
    return (
        nodes.groupBy("block")
        .agg(strengths_by_slot.alias("strength"))
        .withColumns({"score": initial_scores, "previous": initial_scores})
        .withColumn(
            "flow",
            zip_with("score", "strength", lambda score, strength: score / strength),
        )
    )


def _build_edge_tiles(edges: DataFrame, nodes: skew.KeySummary) -> DataFrame:
    """Pack the ``edges`` of each block pair (``block_a <= block_b``) into one binary value."""
    for endpoint in "ab":
        joined = nodes.join_onto(edges.withColumnRenamed(endpoint, "node"))
        edges = joined.withColumn(
            endpoint, F.expr("shiftleft(bigint(block), 32) + slot")
        ).select(edges.columns)
    endpoints = {"a": "least(a, b)", "b": "greatest(a, b)"}
    return (
        edges.selectExpr(
            *(
                f"int({expr} >> 32) AS block_{endpoint}"
                for endpoint, expr in endpoints.items()
            ),
            *(
                f"int({expr} % {2**32}) AS slot_{endpoint}"
                for endpoint, expr in endpoints.items()
            ),
            "weight",
        )
        .groupBy(*_TILE_KEYS)
        .applyInArrow(_pack_tile, "block_a int, block_b int, edges binary")
    )


def _pack_tile(edges: pa.Table) -> pa.Table:
    packed = np.rec.fromarrays(
        [edges[name].to_numpy() for name in _EDGE_DTYPE.names], _EDGE_DTYPE
    )
    return (
        edges.select(_TILE_KEYS)
        .slice(0, 1)
        .append_column("edges", pa.array([packed.tobytes()]))
    )


def _inflows(tiles: DataFrame, scores: DataFrame, n_blocks: int) -> DataFrame:
    """Compute each tile's ``inflow`` contribution to the nodes of each ``block``."""
    flows = (
        scores.selectExpr(
            "block", "flow", f"explode(sequence(0, {n_blocks - 1})) AS other"
        )
        .selectExpr(
            "*", "least(block, other) AS block_a", "greatest(block, other) AS block_b"
        )
        .groupBy(*_TILE_KEYS)
        .agg(
            min_by("flow", "block").alias("flow_a"),
            max_by("flow", "block").alias("flow_b"),
        )
    )
    return tiles.join(flows.hint("shuffle_hash"), _TILE_KEYS).mapInArrow(
        _compute_tile_inflows, "block int, inflow array<double>"
    )


def _compute_tile_inflows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for tile in _iter_rows(batches):
        edges = np.frombuffer(tile["edges"].as_buffer(), _EDGE_DTYPE)
        for source, target in ("ab", "ba"):
            flow = tile[f"flow_{source}"].values.to_numpy()[edges[f"slot_{source}"]]
            block_size = len(tile[f"flow_{target}"])
            inflow = np.bincount(
                edges[f"slot_{target}"], flow * edges["weight"], block_size
            )
            yield pa.record_batch(
                {"block": [tile[f"block_{target}"]], "inflow": [inflow]}
            )


def _update_scores(
    base: float, damping: float, length: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the power iteration update (``implied``), then extrapolate by step ``length``."""
    for block, rows in groupby(_iter_rows(batches), lambda row: row["block"]):
        inflow = 0.0
        for row in rows:
            if row["inflow"].is_valid:
                inflow = inflow + row["inflow"].values.to_numpy()
            else:
                strength, score, previous = (
                    row[name].values.to_numpy() for name in _VECTOR_COLUMNS[:3]
                )
        implied = base + damping * inflow
        next_score = previous + length * (implied - previous)
        vectors = zip(
            _VECTOR_COLUMNS,
            (strength, next_score, score, implied, next_score / strength),
        )
        state = {"block": block, "miss": np.abs(implied - score).max(), **dict(vectors)}
        yield pa.record_batch({name: [value] for name, value in state.items()})


def _chebyshev_step_size(iteration: int, damping: float) -> float:
    """Return the step size of the Chebyshev semi-iterative method (Golub and Varga, 1961)."""
    rate = (1 - math.sqrt(1 - damping**2)) / (1 + math.sqrt(1 - damping**2))
    return (
        (1 + rate) * (1 + rate**iteration) / (1 + rate ** (iteration + 1))
        if iteration
        else 1.0
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())
