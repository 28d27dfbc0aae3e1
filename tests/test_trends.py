"""Tests for time-series reports, with expected values computed by hand or with NumPy."""

from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from tests import plain
from tests.support import make_lines_df, line, rows, read_table_rows
from tillroll.operators.customers import customer_movements
from tillroll.operators.lines import filter_sales
from tillroll.operators.quality import invoice_number_gaps, month_completeness
from tillroll.operators.trends import yoy_revenue_bridge
from tillroll.queries.products import price_elasticity


def test_completeness_is_null_for_open_month(spark):
    lines = [
        line(price="3", at="2024-10-05", received_at=datetime(2024, 10, 6)),
        line(at="2024-10-30", received_at=datetime(2024, 11, 5)),
        line(at="2024-11-30", received_at=datetime(2024, 12, 1)),
        line(at="2024-11-30", received_at=datetime(2024, 12, 8)),
        line(at="2024-12-08", received_at=datetime(2024, 12, 9)),
    ]
    assert sorted(
        rows(month_completeness(filter_sales(make_lines_df(spark, lines))))
    ) == [
        (date(2024, 10, 1), 4, 0.75, 1, 1, 5),
        (date(2024, 11, 1), 2, 0.5, 0.5, None, None),
        (date(2024, 12, 1), 1, None, None, None, None),
    ]


def test_customers_lapse_in_month_without_sales(spark):
    lines = [
        line(at=day, customer_id=n)
        for n in (1, 2)
        for day in ("2024-01-10", "2024-04-10")
    ]
    assert sorted(
        rows(customer_movements(filter_sales(make_lines_df(spark, lines))))
    ) == [
        (date(2024, 1, 1), 2, 2, 0, 0, 0, 2, 0, 0),
        (date(2024, 2, 1), 0, 0, 0, 0, 2, 0, 0, 0),
        (date(2024, 3, 1), 0, 0, 0, 0, 0, 0, 0, 0),
        (date(2024, 4, 1), 2, 0, 0, 2, 0, 0, 0, 2),
    ]


def test_revenue_bridge_keeps_months_missing_sales_in_either_year(spark):
    lines = [
        line(price="5", at="2023-01-10"),
        line(quantity=2, price="3", at="2023-04-10"),
        line(price="7", at="2024-03-10"),
        line(quantity=3, price="4", at="2024-04-10"),
    ]
    assert sorted(
        rows(yoy_revenue_bridge(filter_sales(make_lines_df(spark, lines))))
    ) == [
        (date(2024, 1, 1), 5, 0, 0, 0, -5, 0),
        (date(2024, 2, 1), 0, 0, 0, 0, 0, 0),
        (date(2024, 3, 1), 0, 0, 0, 7, 0, 7),
        (date(2024, 4, 1), 6, 3, 3, 0, 0, 12),
    ]


def test_detects_invoice_number_gaps(spark, as_on_a_cluster):
    invoice_numbers = [
        "7",
        "8",
        "8",
        "C10",
        "11",
        "A20",
        "99",
        "0100",
        "unnumbered",
        None,
    ]
    gaps = invoice_number_gaps(
        make_lines_df(spark, [line(number) for number in invoice_numbers])
    )
    assert sorted(rows(gaps)) == [(9, 9, 1), (12, 19, 8), (21, 98, 78)]


def fit_reference_trend(weekly_totals):
    units = [quantity for quantity, _ in weekly_totals]
    prices = [
        (revenue / quantity).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for quantity, revenue in weekly_totals
    ]
    if len(units) < 3 or len(set(prices)) == 1:
        return len(units), None, None
    if len(set(units)) == 1:
        return len(units), 0, 0
    x, y = np.log(np.double(prices)), np.log(units)
    return len(units), np.polyfit(x - x.mean(), y, 1)[0], np.corrcoef(x, y)[0, 1] ** 2


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir", "empty_dir"])
def test_price_elasticity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    totals_by_code = defaultdict(dict)
    for row in filter(plain.is_sale, read_table_rows(data_dir)):
        if row["stock_code"] is not None and (ts := row["invoice_date"]):
            totals = totals_by_code[row["stock_code"]].setdefault(
                ts.isocalendar()[:2], [0, 0]
            )
            totals[0] += row["quantity"]
            totals[1] += row["quantity"] * row["unit_price"]
    actual = {
        code: tuple(stats) for code, *stats in rows(price_elasticity(spark, data_dir))
    }
    assert actual.keys() == totals_by_code.keys()
    for code, weekly_totals in totals_by_code.items():
        assert actual[code] == pytest.approx(
            fit_reference_trend(weekly_totals.values()), abs=1e-5
        )
