"""Tests for the shuffle behavior of the star schema."""

from datetime import date

from tests.support import row_multiset, make_lines_df, line, get_physical_plan, rows
from tillroll.operators.skew import KeySummary
from tillroll.plans import star


def test_lookup_skips_lines_in_first_dimension_version(spark, tmp_path, monkeypatch):
    original_join_onto = KeySummary.join_onto
    joined_invoices = []

    def spy_join_onto(summary, facts, how="inner"):
        joined_invoices.extend(rows(facts.select("invoice_no")))
        return original_join_onto(summary, facts, how)

    monkeypatch.setattr(KeySummary, "join_onto", spy_join_onto)
    lines = [
        line("1", None, at="2024-01-01", country=None),
        line("2", "MUG", at="2024-01-02", description=None),
        line("3", at="2024-01-03", country=None),
        line("4", at="2024-01-04", country="Spain"),
    ]
    star.publish(make_lines_df(spark, lines), str(tmp_path))
    assert sorted(joined_invoices) == [("1",), ("4",)]

    actual = star.read_joined(spark, str(tmp_path))
    assert get_physical_plan(actual).count("ShuffledHashJoin") == 2
    assert row_multiset(
        actual.select("invoice_no", "stock_code", "description", "valid_from")
    ) == {
        ("1", None, "MUG", None): 1,
        ("2", "MUG", None, date(2024, 1, 2)): 1,
        ("3", "S1", "MUG", date(2024, 1, 2)): 1,
        ("4", "S1", "MUG", date(2024, 1, 4)): 1,
    }
