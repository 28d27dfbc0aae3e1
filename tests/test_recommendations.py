"""Compare recommendations with brute-force scores for every customer and stock code."""

import random
from collections import Counter

from tests.support import make_lines_df, line, rows
from tillroll.models import recommendations
from tillroll.operators import skew
from tillroll.operators.lines import filter_sales
from tillroll.operators.ordering import top_k_per_group


def test_scores_are_shuffled_only_for_skewed_customers(spark, monkeypatch):
    rng = random.Random(7)
    codes = [f"S{n:02d}" for n in range(30)]
    purchase_history = {
        customer: rng.sample(codes, 1 + customer % 6) for customer in range(40)
    }
    purchase_history[99] = codes[:27]
    rules = [
        (a, b, rng.choice((0.25, 0.5)))
        for a in codes[:25]
        for b in rng.sample(codes, 4)
    ]
    shuffled_customers = set()

    def top_k_spy(scores_df, *args):
        shuffled_customers.update(
            customer for (customer,) in rows(scores_df.select("customer_id"))
        )
        return top_k_per_group(scores_df, *args)

    rules_df = spark.createDataFrame(
        rules, "source string, stock_code string, gain double"
    )
    monkeypatch.setattr(recommendations, "association_rules", lambda *_: rules_df)
    monkeypatch.setattr(recommendations, "top_k_per_group", top_k_spy)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 50)
    monkeypatch.setattr("tillroll.functions.arrays.CHUNK_ENTRIES", 80)
    lines = [
        line("1", code, customer_id=customer)
        for customer, purchased in purchase_history.items()
        for code in purchased
    ]
    actual = sorted(
        rows(recommendations.recommend(filter_sales(make_lines_df(spark, lines)), k=5))
    )

    buyer_counts = Counter(
        code for purchased in purchase_history.values() for code in purchased
    )
    expected = []
    for customer, purchased in purchase_history.items():
        gains = Counter()
        for source, target, gain in rules:
            gains[target] += int(gain / 1e-6) * (source in purchased)
        scores = {
            c: buyer_counts[c] / len(purchase_history) + gains[c] * 1e-6
            for c in buyer_counts
            if c not in purchased
        }
        top_codes = sorted(
            scores, key=lambda code: (-scores[code], -buyer_counts[code], code)
        )[:5]
        expected += [
            (customer, rank, code, scores[code])
            for rank, code in enumerate(top_codes, 1)
        ]
    assert actual == expected
    assert shuffled_customers == {99}
