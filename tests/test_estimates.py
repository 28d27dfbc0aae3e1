"""Tests comparing approximate aggregates and samples with exact results."""

import math
from collections import Counter

import pytest
from tests.support import row_multiset, make_lines_df, line, rows, run_sql
from tillroll.operators.sampling import sample_invoices
from tillroll.plans import summaries
from tillroll.session import settings
from tillroll.sources.tables import read_lines


@pytest.fixture(params=["data_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_counts(counts):
    return pytest.approx(counts, rel=0.05, abs=2)


def test_late_and_duplicate_lines_merge_into_daily_activity(spark, tmp_path):
    for customers in ([1, 2], [2, 3], [2, 3]):
        lines_df = make_lines_df(
            spark, [line(customer_id=customer) for customer in customers]
        )
        summaries.update_activity(lines_df, str(tmp_path))
    active_df = summaries.read_active_customers(spark, str(tmp_path))
    assert rows(active_df.drop("sale_day")) == [(3, 3, 3)]


def assert_valid_best_sellers(actual, exact_units):
    total = sum(exact_units.values())
    reported_codes = {code for code, _, _ in actual}
    assert {
        code for code, units in exact_units.items() if units >= 0.002 * total
    } <= reported_codes
    for code, estimate, total_units in actual:
        assert total_units == total and exact_units[code] >= 0.001 * total
        assert 0 <= exact_units[code] - estimate <= 0.0005 * total


def test_stratified_sample_selects_ten_percent_per_country(spark, folder, tmp_path):
    _, invoices = run_sql(
        folder,
        """SELECT invoice_no, min(country), count(*) FROM invoice_lines
        WHERE invoice_no IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    sample = rows(summaries.write_sample(read_lines(spark, folder), str(tmp_path)))

    stratum_sizes = Counter(country for _, country, _ in invoices)
    quotas = {country: math.ceil(size / 10) for country, size in stratum_sizes.items()}
    assert Counter(row[1] for row in set(sample)) == quotas
    assert set(sample) <= {
        (*row, stratum_sizes[row[1]] / quotas[row[1]]) for row in invoices
    }
    written = row_multiset(
        spark.read.parquet(str(tmp_path)).select("invoice_no", "weight")
    )
    assert written == {
        (invoice_no, weight): n_lines for invoice_no, _, n_lines, weight in sample
    }
    if len(sample) >= 400:
        median_invoice_no = invoices[len(invoices) // 2][0]
        assert (
            0.4
            <= sum(row[0] < median_invoice_no for row in sample) / len(sample)
            <= 0.6
        )


def test_sample_depends_on_seed_not_partitioning(spark, small_dir):
    lines_df = read_lines(spark, small_dir)
    sample = row_multiset(sample_invoices(lines_df))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert row_multiset(sample_invoices(lines_df.repartition(5))) == sample
    assert row_multiset(sample_invoices(lines_df, seed=1)) != sample
