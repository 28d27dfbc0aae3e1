"""Connected components and centrality on the product co-purchase graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, least, lit

from tillroll.baskets.items import Baskets
from tillroll.baskets.pairs import count_cooccurrences
from tillroll.operators.graph import connected_components, page_rank
from tillroll.operators.skew import lookup_join


def product_families(
    baskets: Baskets, min_baskets: int = 5, overlap_divisor: int = 3
) -> DataFrame:
    """Group all stock codes into families (connected components), labeled by their smallest code.

    Two codes share an edge if they co-occur in at least ``min_baskets`` baskets and in at least
    ``1 / overlap_divisor`` of the baskets containing the less frequent code.
    """
    edges = (
        count_cooccurrences(baskets, min_baskets)
        .filter(col("baskets") * overlap_divisor >= least("baskets_a", "baskets_b"))
        .select(col("code_a").alias("a"), col("code_b").alias("b"))
    )
    components = connected_components(edges).toDF("stock_code", "family")
    sizes = components.groupBy("family").agg(count("*").alias("family_size"))
    return (
        baskets.lines.select("stock_code")
        .distinct()
        .join(
            lookup_join(components, sizes, ["family"], "family_size"),
            "stock_code",
            "left",
        )
        .select(
            "stock_code",
            coalesce("family", "stock_code").alias("family"),
            coalesce("family_size", lit(1)).alias("family_size"),
        )
    )


def product_centrality(baskets: Baskets, min_baskets: int = 5) -> DataFrame:
    """Return each connected code's PageRank ``score``, weighting edges by shared basket count."""
    edges = count_cooccurrences(baskets, min_baskets).select(
        col("code_a").alias("a"),
        col("code_b").alias("b"),
        col("baskets").alias("weight"),
    )
    return page_rank(edges).withColumnRenamed("node", "stock_code")
