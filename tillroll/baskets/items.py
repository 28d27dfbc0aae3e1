"""Basket construction. A basket is the set of stock codes sold under a non-null invoice number."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr

from tillroll.functions.lines import all_not_null
from tillroll.operators.ordering import sort_by_measure_desc
from tillroll.storage.scratch import checkpoint, run_with_metrics

GIANT_BASKET_SIZE = 2_500
# Each giant basket needs one bit in a long bitmask. Any beyond this limit are counted in tiles.
MAX_GIANTS = 63
_SIZE_ERROR = 0.2


@dataclass(frozen=True)
class Baskets:
    """Basket lines and the size statistics used to partition work.

    Attributes:
        lines: ``invoice_no`` and ``stock_code`` rows, not deduplicated.
        count: Exact number of baskets.
        large: Estimated ``size`` of each basket above ``GIANT_BASKET_SIZE``.
        giants: Invoice numbers of the largest baskets in ``large``, by descending size.
        pairs: Estimated total number of stock code pairs across all baskets.
    """

    lines: DataFrame
    count: int
    large: DataFrame
    giants: list[str]
    pairs: float


def basket_lines(sales: DataFrame) -> DataFrame:
    """Select ``invoice_no`` and ``stock_code`` from sales where both are non-null."""
    return sales.filter(all_not_null("invoice_no", "stock_code")).select(
        "invoice_no", "stock_code"
    )


def build_baskets(sales: DataFrame) -> Baskets:
    """Compute basket statistics from sales without collecting each basket's items."""
    lines = basket_lines(sales)
    approx_size = approx_count_distinct("stock_code", _SIZE_ERROR)
    large_baskets, (n_baskets, max_size, n_pairs) = run_with_metrics(
        lambda sizes: checkpoint(sizes.filter(col("size") > GIANT_BASKET_SIZE)),
        lines.groupBy("invoice_no").agg(approx_size.alias("size")),
        F.count("*"),
        F.max("size"),
        expr("sum(size / 2 * (size + 1))"),
    )
    has_giant_baskets = (max_size or 0) > GIANT_BASKET_SIZE
    largest_baskets = (
        sort_by_measure_desc(large_baskets, "size", ["invoice_no"]).take(MAX_GIANTS)
        if has_giant_baskets
        else []
    )
    return Baskets(
        lines,
        n_baskets,
        large_baskets,
        [invoice_no for invoice_no, _ in largest_baskets],
        n_pairs or 0.0,
    )
