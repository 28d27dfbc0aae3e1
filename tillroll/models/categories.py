"""Product categories learned from descriptions and baskets.

Descriptions alone would cluster products by colour or material. Basket co-occurrence identifies the
relevant words: words from one category appear in the same baskets on different products. The words
form a sparse graph whose communities are the categories, with no fixed number of either. Each
product is then assigned to the category best supported by the words in its description.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    nvl,
    regexp_extract_all,
    sort_array,
    struct,
    upper,
    zeroifnull,
)

from tillroll.baskets.items import build_baskets
from tillroll.baskets.words import build_word_edges
from tillroll.functions.lines import product_code
from tillroll.functions.money import rounded_sum
from tillroll.operators import skew
from tillroll.operators.communities import detect_communities, weight_to_labels
from tillroll.operators.ordering import top_k_per_group
from tillroll.operators.products import product_catalog
from tillroll.schema import PERIOD_COLUMNS
from tillroll.storage.scratch import run_with_metrics, spool

UNCATEGORISED = "uncategorised"

_WORD = r"\p{L}{3,}"
_WORDS_IN_NAME = 3


def categorize_products(sales: DataFrame, min_lift: float = 1.5) -> DataFrame:
    """Return each product code with its usual description, ``category`` and ``confidence``.

    A category is named after its most distinctive words. ``confidence`` is its share of the total
    evidence in the description. A product is uncategorised only if none of its words ever
    co-occurred with another product in a basket.

    Each product pair in a basket has a weight of 1 / (basket size - 1), so every line contributes
    equally and large baskets do not dominate.
    Words in a category co-occur at least ``min_lift`` times as often as expected by chance.
    """
    words = regexp_extract_all(upper(nvl("description", lit(""))), lit(_WORD), 0)
    products = skew.store_summary(
        product_catalog(sales).withColumns(
            {"words": array_distinct(words), "number": monotonically_increasing_id()}
        ),
        ["product_code"],
        "n_lines",
    )
    edges = build_word_edges(
        build_baskets(sales.withColumn("stock_code", product_code())), products
    )
    evidence = col("evidence")
    assignments = (
        products.rows.select("product_code", explode("words").alias("node"))
        .join(_word_categories(edges, min_lift), "node")
        .groupBy("product_code", "category")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy("product_code")
        .agg(
            max_by("category", struct(evidence, "category")).alias("category"),
            (F.max(evidence) / F.sum(evidence)).alias("confidence"),
        )
    )
    return products.rows.join(assignments, "product_code", "left").select(
        "product_code",
        "description",
        coalesce("category", lit(UNCATEGORISED)).alias("category"),
        "confidence",
    )


def category_revenue(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate products, units and revenue by category and month, including sales with no code."""
    monthly_sales = sales.groupBy(
        product_code().alias("product_code"), *PERIOD_COLUMNS
    ).agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    return (
        monthly_sales.join(categories, "product_code", "left")
        .groupBy(
            coalesce("category", lit(UNCATEGORISED)).alias("category"), *PERIOD_COLUMNS
        )
        .agg(
            count("product_code").alias("products"),
            F.sum("units").alias("units"),
            rounded_sum("revenue").alias("total_revenue"),
        )
    )


def _word_categories(edges: DataFrame, min_lift: float) -> DataFrame:
    """Return each word's ``category`` and ``evidence``, its above-chance affinity to it."""
    edges, [total_weight] = run_with_metrics(spool, edges, F.sum("weight"))
    labels = detect_communities(edges, min_lift)
    expected_share = col("volume") / (total_weight or 1)
    excess_weight = zeroifnull("weight") - col("degree") * expected_share
    words = spool(
        labels.join(weight_to_labels(edges, labels), ["node", "label"], "left")
        .join(labels.groupBy("label").agg(F.sum("degree").alias("volume")), "label")
        .withColumn(
            "evidence", greatest(ceil(1e6 * excess_weight / col("degree")), lit(1))
        )
        .withColumn("telling", col("evidence") * excess_weight)
    )
    ranked_words = sort_array(collect_list(struct("place", "node")))["node"]
    category_names = (
        top_k_per_group(words, "label", "telling", ["node"], _WORDS_IN_NAME)
        .groupBy("label")
        .agg(array_join(ranked_words, " / ").alias("category"))
    )
    return spool(
        words.join(category_names, "label").select("node", "category", "evidence")
    )
