"""Prefilter the large side of a join with a Bloom filter to reduce shuffle size."""

from pyspark.sql import DataFrame

from tillroll.operators.sieve import SIEVE_WORDS, split_by_bloom_filter


def prefilter_by_key_hash(
    rows: DataFrame, lookup_df: DataFrame, *keys: str
) -> DataFrame:
    """Return all rows whose keys appear in ``lookup_df``, plus a few Bloom filter false positives.

    This must be followed by an exact join. With tens of millions of keys the filter saturates and
    the false positive rate rises, but matching rows are never dropped.
    """
    return split_by_bloom_filter(rows, lookup_df, keys, SIEVE_WORDS)[0]
