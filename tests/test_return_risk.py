"""Check which invoice lines the return risk model needs to join."""

from datetime import date

from tests.support import make_lines_df, line, rows
from tillroll.models.return_risk import ORDER_KEYS, predict_returns
from tillroll.operators.skew import KeySummary


def test_order_time_is_joined_only_for_orders_with_multiple_timestamps(
    spark, monkeypatch
):
    original_join_onto = KeySummary.join_onto
    joined_invoices = set()

    def join_onto_spy(summary, facts, how="inner"):
        if summary.keys == ORDER_KEYS:
            joined_invoices.update(rows(facts.select("invoice_no")))
        return original_join_onto(summary, facts, how)

    monkeypatch.setattr(KeySummary, "join_onto", join_onto_spy)
    lines = [
        line("1", "A", at="2024-10-02"),
        line("2", "B", at="2024-10-02"),
        line("3", "D", at="2024-10-02"),
        line("3", "E", at="2024-11-20"),
        line("C4", "A", -1, at="2024-10-05"),
        line("C5", "E", -1, at="2024-11-21"),
    ]
    actual_df = predict_returns(make_lines_df(spark, lines), date(2024, 10, 1)).select(
        "invoice_no", "returned"
    )
    assert sorted(rows(actual_df)) == [("1", True), ("2", False), ("3", False)]
    assert joined_invoices == {("3",)}
