"""A Bloom filter that identifies rows with no possible join match, without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of 64-bit words in the broadcast bitmap, regardless of the number of keys.
SIEVE_WORDS = 1 << 19


def split_by_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    num_words: int = SIEVE_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows whose keys may be in ``build_df`` and definite non-matches.

    Null is treated as a key. The first result must still go through an exact join: false positives
    become increasingly common at tens of millions of keys, but there are no false negatives.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 6) % num_words
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(
        build_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
    return probe_df.join(bitmap, is_set, "left_semi"), probe_df.join(
        bitmap, is_set, "left_anti"
    )
