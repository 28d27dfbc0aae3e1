"""Fragments of DuckDB SQL that the statements beside the queries share."""

from tillroll.schema import SOURCE_COLUMNS

SOURCE_SELECT_LIST = ", ".join(SOURCE_COLUMNS)

LINES = """(
    SELECT *, quantity * unit_price::DECIMAL(28, 4) AS amount,
        month(invoice_date)::INT AS invoice_month, year(invoice_date)::INT AS invoice_year,
        coalesce(quantity > 0 AND unit_price > 0, false) AS is_sale,
        coalesce(starts_with(invoice_no, 'C'), false) AS is_return
    FROM invoice_lines
)"""
SALES = f"(SELECT * FROM {LINES} WHERE is_sale)"
SOURCE_OUTPUT_SELECT_LIST = SOURCE_SELECT_LIST.replace(
    "unit_price", "unit_price::DOUBLE AS unit_price"
)
MONEY_TOTAL = "round(sum(amount), 2)::DOUBLE"


def exact_mean(total: str, count: str) -> str:
    """A non-negative mean rounded half up to two decimals, in integer arithmetic."""
    return f"(((({total}) * 10000)::HUGEINT + 50 * {count}) // nullif(100 * {count}, 0) / 100)"


def exact_percentage(part: str, whole: str) -> str:
    """A percentage rounded half to even to two decimals, in integer arithmetic."""
    whole = f"nullif({whole}, 0)"
    quotient = f"(10000 * {part} // {whole})"
    remainder = f"(10000 * {part} % {whole})"
    return f"(({quotient} + (2 * {remainder} + {quotient} % 2 > {whole})::INT) / 100)"
