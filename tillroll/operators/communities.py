"""Community detection in weighted graphs, using label propagation to optimise modularity.

Each node adopts the label whose edge weight most exceeds the weight expected by chance (Barber and
Clark, 2009). After convergence, the process repeats on whole communities, as in the Louvain method.
The numbers of nodes and communities are unbounded and need not be known in advance.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from tillroll.storage.scratch import run_with_metrics, spool

# Stop once nodes with a better label available account for at most this share of the total weight.
CONVERGENCE_THRESHOLD = 0.005
MAX_ITERATIONS = 30
# Merge a community into another only if their link has at least this share of its internal weight.
# With many small communities, expected weights are so low that modularity alone would merge them
# over a few spurious links.
MIN_CLOSENESS = 0.1
# Percentage of nodes updated per iteration. Updating all at once would make labels oscillate.
_UPDATE_PERCENT = 75


def detect_communities(links: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each ``node`` with its community ``label`` and weighted ``degree``.

    ``links`` has ``node``, ``other`` and an integer ``weight``, with each link in both directions.
    Nodes are grouped if their link weight exceeds ``resolution`` times that expected by chance.
    """
    links, [total] = run_with_metrics(spool, links, F.sum("weight"))
    propagate = partial(_propagate_labels, total=total or 1, resolution=resolution)
    labels, n_communities = propagate(links, _initialize_labels(links))
    while True:
        community_links = spool(
            weight_to_labels(links, labels)
            .withColumnRenamed("label", "other")
            .join(labels, "node")
            .groupBy(col("label").alias("node"), "other")
            .agg(F.sum("weight").alias("weight"))
        )
        internal_weights = community_links.filter("node = other").selectExpr(
            "node", "weight AS inner_weight"
        )
        strong_links = community_links.join(internal_weights, "node", "left").filter(
            col("weight") >= MIN_CLOSENESS * zeroifnull("inner_weight")
        )
        merges, n_after_merge = propagate(
            strong_links.drop("inner_weight"), _initialize_labels(community_links)
        )
        if n_after_merge >= n_communities:
            return labels
        merged = labels.join(
            merges.selectExpr("node AS label", "label AS united"), "label"
        )
        labels, n_communities = propagate(
            links, merged.selectExpr("node", "united AS label", "degree")
        )


def weight_to_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum the ``weight`` from each ``node`` to each ``label``. AQE handles skew from hub nodes."""
    labelled = links.join(labels.selectExpr("node AS other", "label"), "other")
    return labelled.groupBy("node", "label").agg(F.sum("weight").alias("weight"))


def _initialize_labels(links: DataFrame) -> DataFrame:
    degrees = links.groupBy("node").agg(F.sum("weight").alias("degree"))
    return spool(degrees.selectExpr("node", "node AS label", "degree"))


def _propagate_labels(
    links: DataFrame, labels: DataFrame, total: int, resolution: float
) -> tuple[DataFrame, int]:
    """Run label propagation and return the final labels and their distinct count."""
    for iteration in range(MAX_ITERATIONS):
        volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
        candidates = (
            links.filter("node <> other")
            .union(labels.selectExpr("node", "node", "0L"))
            .transform(weight_to_labels, labels)
            .join(volumes, "label")
            .join(labels.selectExpr("node", "label AS own", "degree"), "node")
        )
        gain = f"weight - degree / {total} * {resolution} * (volume - if(label = own, degree, 0))"
        next_label = (
            f"if(pmod(xxhash64(node, {iteration}), 100) < {_UPDATE_PERCENT}, best, own)"
        )
        labels, [unconverged_weight] = run_with_metrics(
            lambda df: spool(
                df.selectExpr("node", f"{next_label} AS label", "degree", "best")
            ),
            candidates.groupBy("node", "own", "degree").agg(
                expr(f"max_by(label, struct({gain}, label = own, label)) AS best")
            ),
            expr("zeroifnull(sum(if(best = own, 0, degree)))"),
        )
        if unconverged_weight <= CONVERGENCE_THRESHOLD * total:
            # This is the last iteration, so apply the few deferred label updates now.
            labels = labels.withColumn("label", col("best"))
            break
    return labels.drop("best"), labels.select("label").distinct().count()
