"""Frequent itemset mining.

Starting from the frequent pairs, itemsets grow by one stock code per iteration. The working table
holds *projected baskets*: a frequent prefix (``codes``), the later codes in a basket that could
extend it (``rest``), and the number of baskets with that projection (``weight``). Infrequent
extensions are pruned, so projections quickly shrink and merge. Unlike FP-growth, no task has to
hold all the baskets containing a given code.
"""

import functools
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillroll.baskets.items import Baskets
from tillroll.baskets.pairs import count_cooccurrences
from tillroll.functions.money import ratio
from tillroll.operators.skew import KeySummary, lookup_join, store_summary
from tillroll.storage.scratch import checkpoint


def frequent_itemsets(
    baskets: Baskets, min_support: float = 0.005, min_baskets: int = 10
) -> DataFrame:
    """Return all itemsets, of any size, that meet both ``min_support`` and ``min_baskets``."""
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * baskets.count))
    cooccurrences = checkpoint(
        count_cooccurrences(baskets, min_count, with_itself=True)
    )
    pairs = cooccurrences.filter("code_a <> code_b")
    itemset_dfs = [
        cooccurrences.filter("code_a = code_b").selectExpr(
            "array(code_a) AS codes", "baskets"
        )
    ]

    # At most (mean basket size / min_support) codes can be frequent, bounding the size of `rest`.
    paired_codes = pairs.selectExpr(
        "stack(2, code_a, baskets_a, code_b, baskets_b) AS (stock_code, n)"
    )
    projections = (
        lookup_join(baskets.lines, paired_codes.distinct(), ["stock_code"], "n")
        .groupBy("invoice_no")
        .agg(sort_array(collect_set("stock_code")).alias("rest"))
        .select(
            array().cast("array<string>").alias("codes"), "rest", lit(1).alias("weight")
        )
    )
    frequent_extensions = _group_extensions_by_itemset(
        pairs.selectExpr("array(code_a) AS codes", "code_b AS code", "baskets")
    )
    while frequent_extensions.count:
        extension_rows = frequent_extensions.rows.selectExpr(
            "codes", "inline(extensions)"
        )
        itemset_dfs.append(
            extension_rows.selectExpr("array_append(codes, code) AS codes", "baskets")
        )
        projections = checkpoint(
            _prune(_extend_itemsets(projections), frequent_extensions)
        )
        frequent_extensions = _group_extensions_by_itemset(
            _extend_itemsets(projections)
            .withColumn("code", explode("rest"))
            .groupBy("codes", "code")
            .agg(F.sum("weight").alias("baskets"))
            .filter(col("baskets") >= min_count)
        )

    return functools.reduce(DataFrame.unionByName, itemset_dfs).select(
        "codes",
        size("codes").alias("n_codes"),
        "baskets",
        ratio(col("baskets"), lit(baskets.count)).alias("support"),
    )


def _extend_itemsets(projections: DataFrame) -> DataFrame:
    """Emit an extended itemset per code in ``rest`` except the last, keeping the codes after it."""
    suffix_size = size("rest")
    return projections.select(
        "*", posexplode(F.slice("rest", 1, suffix_size - 1)).alias("at", "code")
    ).select(
        array_append("codes", col("code")).alias("codes"),
        F.slice("rest", col("at") + 2, suffix_size).alias("rest"),
        "weight",
    )


def _group_extensions_by_itemset(extensions: DataFrame) -> KeySummary:
    """Collect each itemset's frequent single-code extensions into an ``extensions`` array."""
    itemsets = extensions.groupBy("codes").agg(
        collect_list(struct("code", "baskets")).alias("extensions"),
        F.sum("baskets").alias("baskets"),
    )
    return store_summary(itemsets, ["codes"], "baskets")


def _prune(projections: DataFrame, frequent_extensions: KeySummary) -> DataFrame:
    """Keep only frequent extensions in ``rest`` and merge the resulting duplicate projections."""
    return (
        frequent_extensions.join_onto(projections.filter("size(rest) > 1"))
        .withColumn("rest", sort_array(array_intersect("rest", "extensions.code")))
        .filter("size(rest) > 1")
        .groupBy("codes", "rest")
        .agg(F.sum("weight").alias("weight"))
    )
