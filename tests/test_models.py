"""Evaluate models on post-cutoff holdout data and check for data leakage."""

import itertools
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests import plain
from tests.support import (
    make_lines_df,
    line,
    rows,
    run_sql,
    read_table_rows,
    write_tables,
)
from tillroll.models import categories
from tillroll.models.anomalies import score_invoices
from tillroll.models.categories import UNCATEGORISED, categorize_products
from tillroll.operators.lines import filter_sales
from tillroll.queries import models
from tillroll.queries.sql import LINES, SALES
from tillroll.queries.trends import CUSTOMER_RFM_SQL

CUTOFF = datetime(2024, 10, 1)
DEMAND_CUTOFF = datetime(2024, 11, 4)

NEXT_SPEND_SQL = f"""
SELECT customer_id, coalesce(round(sum(amount) FILTER (
    invoice_date >= '{CUTOFF}' AND invoice_date < '{CUTOFF + timedelta(90)}'), 2), 0)::DOUBLE,
    count(*) FILTER (invoice_date >= '{CUTOFF}' AND invoice_date < '{CUTOFF + timedelta(90)}') = 0
FROM {SALES} WHERE customer_id IS NOT NULL GROUP BY 1 HAVING min(invoice_date) < '{CUTOFF}'
"""
RETURNED_ORDERS_SQL = f"""
WITH items AS (
    SELECT invoice_no, customer_id, stock_code,
        min(invoice_date) OVER (PARTITION BY invoice_no, customer_id) AS ordered
    FROM {SALES}
    WHERE NOT is_return AND invoice_no || customer_id || stock_code || invoice_date IS NOT NULL
)
SELECT i.invoice_no, i.customer_id, count(r.invoice_no) > 0
FROM items AS i LEFT JOIN (FROM {LINES} WHERE is_return AND quantity < 0) AS r
    ON r.customer_id = i.customer_id AND r.stock_code = i.stock_code
        AND r.invoice_date BETWEEN ordered AND ordered + INTERVAL 720 HOUR
WHERE ordered >= '{CUTOFF}' GROUP BY 1, 2
"""


@pytest.fixture(params=["data_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(df):
    return df.toArrow().to_pandas()


def dated_sales(folder):
    return [
        row
        for row in read_table_rows(folder)
        if plain.is_sale(row) and row["invoice_date"]
    ]


def pairwise_auc(labels, scores):
    """Return ROC AUC: the probability that a positive outscores a negative (ties count as half)."""
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / n_pos / n_neg


def test_churn(spark, folder, data_dir):
    actual = table(models.churn_prediction(spark, folder))
    expected = [
        (customer, churned)
        for customer, _, churned in run_sql(folder, NEXT_SPEND_SQL)[1]
    ]
    assert sorted(zip(actual.customer_id, actual.churned)) == sorted(expected)
    assert actual.churn_probability.between(0, 1).all()
    if folder == data_dir:
        assert pairwise_auc(actual.churned, actual.churn_probability) >= 0.8
        assert actual.churn_probability.mean() == pytest.approx(
            actual.churned.mean(), abs=0.1
        )


def test_customer_value(spark, folder, data_dir):
    actual = table(models.customer_value_forecast(spark, folder))
    expected = [row[:2] for row in run_sql(folder, NEXT_SPEND_SQL)[1]]
    assert sorted(zip(actual.customer_id, actual.actual_spend)) == sorted(expected)
    assert actual.predicted_spend.between(0, np.inf, inclusive="left").all()
    if folder == data_dir:
        assert actual.predicted_spend.rank().corr(actual.actual_spend.rank()) >= 0.5
        assert 0.5 <= actual.predicted_spend.sum() / actual.actual_spend.sum() <= 2


def test_demand(spark, folder, data_dir):
    weekly_units = {}
    for sale in dated_sales(folder):
        if sale["stock_code"] is not None:
            key = sale["stock_code"], (sale["invoice_date"] - DEMAND_CUTOFF).days // 7
            weekly_units[key] = weekly_units.get(key, 0) + sale["quantity"]
    actual = table(models.demand_forecast(spark, folder))
    assert sorted(zip(actual.stock_code, actual.week_start, actual.actual_units)) == [
        (
            code,
            DEMAND_CUTOFF.date() + timedelta(weeks=week),
            weekly_units.get((code, week), 0),
        )
        for code in sorted({code for code, week in weekly_units if week < 0})
        for week in range(4)
    ]
    assert actual.forecast_units.between(0, np.inf, inclusive="left").all()
    if folder == data_dir:
        naive_forecast = actual.stock_code.map(
            lambda code: weekly_units.get((code, -1), 0)
        )
        error = (actual.forecast_units - actual.actual_units).abs().sum()
        assert error <= 0.9 * (naive_forecast - actual.actual_units).abs().sum()
        assert 0.5 <= actual.forecast_units.sum() / actual.actual_units.sum() <= 2


def test_dominant_product_is_not_treated_as_outlier(spark, tmp_path):
    weekly_units = {"best seller": 5_000, **{f"S{n}": 2 for n in range(1_500)}}
    weeks = [DEMAND_CUTOFF - timedelta(weeks=n) for n in range(1, 25)]
    lines = [
        line("1", code, units, at=week)
        for code, units in weekly_units.items()
        for week in weeks
    ]
    actual = table(models.demand_forecast(spark, write_tables(tmp_path, lines)))
    assert actual.forecast_units.sum() == pytest.approx(
        4 * sum(weekly_units.values()), rel=0.2
    )


def test_return_risk(spark, folder, data_dir):
    actual = table(models.return_risk(spark, folder))
    expected = run_sql(folder, RETURNED_ORDERS_SQL)[1]
    assert sorted(
        zip(actual.invoice_no, actual.customer_id, actual.returned)
    ) == sorted(expected)
    assert actual.return_probability.between(0, 1).all()
    if folder == data_dir:
        assert pairwise_auc(actual.returned, actual.return_probability) >= 0.7


def test_return_window_bounds_are_inclusive(spark, tmp_path):
    ordered_at = datetime(2024, 10, 20, 9)
    lines = []
    for customer, minutes in enumerate([-1, 0, 720 * 60, 720 * 60 + 1]):
        returned_at = ordered_at + timedelta(minutes=minutes)
        lines.append(line("1", at=ordered_at, customer_id=customer))
        lines.append(line("C1", quantity=-1, at=returned_at, customer_id=customer))
    actual_df = models.return_risk(spark, write_tables(tmp_path, lines)).orderBy(
        "customer_id"
    )
    assert table(actual_df).returned.tolist() == [False, True, True, False]


def test_recommendations(spark, folder, data_dir):
    purchase_history, holdout_purchases = {}, set()
    for sale in dated_sales(folder):
        customer, code = sale["customer_id"], sale["stock_code"]
        if sale["invoice_date"] >= CUTOFF:
            holdout_purchases.add((customer, code))
        elif None not in (customer, code):
            purchase_history.setdefault(customer, set()).add(code)
    buyer_counts = pd.Series(
        [code for codes in purchase_history.values() for code in codes]
    ).value_counts()
    codes_by_popularity = sorted(
        buyer_counts.index, key=lambda code: (-buyer_counts[code], code)
    )

    actual = table(models.product_recommendations(spark, folder)).sort_values("place")
    assert set(actual.customer_id) <= purchase_history.keys()
    baseline_hits = 0
    for customer, codes in purchase_history.items():
        candidates = [code for code in codes_by_popularity if code not in codes]
        customer_recs = actual[actual.customer_id == customer]
        assert customer_recs.place.tolist() == list(range(1, len(candidates[:10]) + 1))
        assert customer_recs.stock_code.is_unique and set(
            customer_recs.stock_code
        ) <= set(candidates)
        assert customer_recs.score.is_monotonic_decreasing
        baseline_hits += sum(
            (customer, code) in holdout_purchases for code in candidates[:10]
        )
    if folder == data_dir:
        assert (
            len(holdout_purchases & set(zip(actual.customer_id, actual.stock_code)))
            >= 1.1 * baseline_hits
        )


@pytest.mark.parametrize(
    ("query", "cutoff", "columns"),
    [
        (models.churn_prediction, CUTOFF, ["customer_id", "churn_probability"]),
        (models.customer_value_forecast, CUTOFF, ["customer_id", "predicted_spend"]),
        (
            models.product_recommendations,
            CUTOFF,
            ["customer_id", "place", "stock_code", "score"],
        ),
        (
            models.demand_forecast,
            DEMAND_CUTOFF,
            ["stock_code", "week_start", "forecast_units"],
        ),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, small_dir, tmp_path, query, cutoff, columns
):
    pre_cutoff_lines = [
        row
        for row in read_table_rows(small_dir)
        if (row["invoice_date"] or cutoff) < cutoff
    ]
    with_future, without_future = (
        sorted(rows(query(spark, folder).select(columns)))
        for folder in (small_dir, write_tables(tmp_path, pre_cutoff_lines))
    )
    assert [row[:-1] for row in with_future] == [row[:-1] for row in without_future]
    assert [row[-1] for row in with_future] == pytest.approx(
        [row[-1] for row in without_future]
    )


def test_return_risk_ignores_other_post_cutoff_invoices(spark, small_dir, tmp_path):
    risks = {row[:2]: row[2] for row in rows(models.return_risk(spark, small_dir))}
    selected_invoices = {invoice_no for invoice_no, _ in sorted(risks)[::2]}
    lines = [
        row
        for row in read_table_rows(small_dir)
        if (row["invoice_date"] or CUTOFF) < CUTOFF
        or row["invoice_no"] in selected_invoices
    ]
    subset_dir = write_tables(tmp_path, lines)
    subset_risks = {
        row[:2]: row[2] for row in rows(models.return_risk(spark, subset_dir))
    }
    assert subset_risks == pytest.approx(
        {key: risk for key, risk in risks.items() if key[0] in selected_invoices}
    )


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans_cost(points, seed):
    initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
    for _ in range(50):
        distances = squared_distances(points, distances.argmin(axis=1))
    return distances.min(axis=1).sum()


def test_segments(spark, folder, data_dir):
    actual = sorted(rows(models.customer_segments(spark, folder)))
    assert [row[:4] for row in actual] == sorted(
        r[:4] for r in run_sql(folder, CUSTOMER_RFM_SQL)[1]
    )
    if folder == data_dir:
        log_rfm = np.log1p([row[1:4] for row in actual])
        labels = np.array([row[4] for row in actual])
        points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
        distances = squared_distances(points, labels)
        assert set(labels) == set(range(5))
        assert (distances.argmin(axis=1) == labels).mean() >= 0.97
        cost = distances[np.arange(len(labels)), labels].sum()
        assert cost <= 1.1 * min(
            reference_kmeans_cost(points, seed) for seed in range(20)
        )


def test_identical_customers_share_a_segment(spark, tmp_path):
    folder = write_tables(
        tmp_path, [line(customer_id=customer) for customer in range(7)]
    )
    assert set(table(models.customer_segments(spark, folder)).segment) == {0}


def test_injected_anomalies_are_flagged_with_correct_reasons(spark):
    def make_invoice(invoice_no, customer, codes="ABC", quantity=2, price="3", hour=10):
        timestamp = datetime(2024, 1, 1, hour, rng.randrange(60))
        return [
            line(invoice_no, code, quantity, price, timestamp, customer_id=customer)
            for code in codes
        ]

    rng = random.Random(2)
    lines = [row for n in range(200) for row in make_invoice(f"usual {n}", n % 4)]
    # Large overnight orders are normal for this customer and should not be flagged.
    lines += [
        row
        for n in range(40)
        for row in make_invoice(f"night {n}", 9, quantity=500, hour=2)
    ]
    anomalies = {
        "quantity": make_invoice("quantity", 0, "AB")
        + make_invoice("quantity", 0, "C", quantity=500),
        "price": make_invoice("price", 1, "AB")
        + make_invoice("price", 1, "C", price="0.03"),
        "timing": make_invoice("timing", 2, hour=2),
        "products": make_invoice("products", 3, "XYZ"),
    }
    scored_df = score_invoices(
        filter_sales(
            make_lines_df(spark, [*lines, *itertools.chain(*anomalies.values())])
        )
    )
    flagged = rows(scored_df.where("needs_review").select("invoice_no", "main_reason"))
    assert sorted(flagged) == sorted((reason, reason) for reason in anomalies)


def test_all_invoices_are_scored_and_few_need_review(spark, folder, data_dir):
    scored_df = models.invoice_anomalies(spark, folder)
    sql = f"SELECT DISTINCT invoice_no, customer_id FROM {SALES} WHERE invoice_no IS NOT NULL"
    keys = rows(scored_df.select("invoice_no", "customer_id"))
    assert sorted(keys, key=str) == sorted(run_sql(folder, sql)[1], key=str)
    assert np.isfinite(table(scored_df).anomaly_score).all()
    if folder == data_dir:
        assert 0 < table(scored_df).needs_review.mean() < 0.03


def test_categories_are_based_on_cooccurrence_not_colour(spark):
    rng = random.Random(3)
    product_groups = [
        ["SPADE", "RAKE", "HOSE", "SEEDS", "TROWEL"],
        ["WHISK", "LADLE", "SIEVE", "GRATER", "PEELER"],
        ["KITE", "PUZZLE", "DOLL", "MARBLES", "TRAIN"],
    ]
    colours = ["RED", "BLUE", "GREEN", "PINK"]
    lines = [
        line("0", "FEE", description=None),
        line(None, "NEW", description="gold kite"),
    ]
    for invoice_no in range(600):
        for item in rng.sample(rng.choice(product_groups), 3):
            name = f"{rng.choice(colours)} {item}"
            lines.append(line(str(invoice_no), name, description=name))

    actual = dict(
        rows(
            categorize_products(filter_sales(make_lines_df(spark, lines))).select(
                "product_code", "category"
            )
        )
    )
    learned_categories = [
        {actual[f"{c} {item}"] for c in colours for item in items}
        for items in product_groups
    ]
    for category_names, items in zip(learned_categories, product_groups):
        assert len(category_names) == 1 and set(
            min(category_names).split(" / ")
        ) <= set(items)
    assert (actual["FEE"], actual["NEW"]) == (UNCATEGORISED, actual["RED KITE"])


@pytest.mark.parametrize(("n_categories", "n_words"), [(60, 600), (10, 3_000)])
def test_recovers_categories_for_varying_category_and_word_counts(
    spark, n_categories, n_words
):
    rng = random.Random(4)
    words = ["".join(w) for w in itertools.product("BCDFGHJKLMNPQRS", repeat=3)][
        :n_words
    ]
    product_groups = [
        [
            f"{colour} {word}"
            for word in words[i::n_categories]
            for colour in ("RED", "BLUE")
        ]
        for i in range(n_categories)
    ]
    lines = [
        line(None, name, description=name) for names in product_groups for name in names
    ]
    for invoice_no in range(4 * n_words):
        basket = [
            *rng.sample(rng.choice(product_groups), 5),
            rng.choice(rng.choice(product_groups)),
        ]
        lines += [line(str(invoice_no), name, description=name) for name in basket]

    actual = dict(
        rows(
            categorize_products(filter_sales(make_lines_df(spark, lines))).select(
                "product_code", "category"
            )
        )
    )
    assert all(len({actual[name] for name in names}) == 1 for names in product_groups)
    assert len(set(actual.values()) - {UNCATEGORISED}) == n_categories


@pytest.mark.parametrize("in_tiles", [False, True])
def test_every_basket_pair_contributes_to_word_graph(
    spark, request, monkeypatch, in_tiles
):
    if in_tiles:
        request.getfixturevalue("as_on_a_cluster")
    words = ["".join(w) for w in itertools.product("BCDF", repeat=3)]
    baskets = [words[:41], words[:3], words[:3], words[39:45], words[50:51]]
    lines = [
        line(str(n), w, description=w)
        for n, basket in enumerate(baskets)
        for w in basket + basket[:1]
    ]
    expected, actual = {}, {}
    for basket in baskets:
        for pair in itertools.permutations(basket, 2):
            expected[pair] = expected.get(pair, 0) + 1_000_000 / (len(basket) - 1)

    def capture_edges(edges_df, min_lift):
        actual.update(
            {(node, neighbour): weight for node, neighbour, weight in rows(edges_df)}
        )
        return edges_df.selectExpr("node", "other AS category", "weight AS evidence")

    monkeypatch.setattr(categories, "_word_categories", capture_edges)
    categorize_products(filter_sales(make_lines_df(spark, lines)))
    assert actual.keys() == expected.keys()
    assert actual == expected


def test_product_categories_on_test_tables(spark, data_dir):
    actual = table(models.product_categories(spark, data_dir))
    patterns = [
        "WHISK|SIEVE|LOAF",
        "TROWEL|CLOCHE|KNEELER",
        "BANGLE|BROOCH|LOCKET",
        "JIGSAW|PUPPET",
    ]
    distributions = [
        actual.category[actual.description.str.contains(p)].value_counts(True)
        for p in patterns
    ]
    assert all(shares.iloc[0] > 0.8 for shares in distributions)
    assert len({shares.index[0] for shares in distributions}) == len(patterns)
    assert (actual.category == UNCATEGORISED).mean() < 0.01


def test_category_revenue_covers_all_sales(spark, folder):
    actual = table(models.category_revenue(spark, folder))
    lines = read_table_rows(folder)
    assert actual.units.sum() == sum(
        row["quantity"] for row in lines if plain.is_sale(row)
    )
    expected = plain.gross_revenue(lines) or 0
    assert actual.total_revenue.sum() == pytest.approx(expected, abs=0.01 * len(actual))
