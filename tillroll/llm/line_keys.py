"""Blocking keys for near-duplicate lines whose SimHashes differ in every block.

Segment keys and word-pair keys both rely on the pigeonhole principle. The number of keys depends on
the similarity threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    concat,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.texts import let

# Up to this length a few edits can change every word, so lines also get character-level keys.
SHORT_CHARS = 40
# A line gets one word group per 2 ** _GROUP_BAND characters. This only affects work distribution.
_GROUP_BAND = 6


def max_edit_distance(n_chars: Column, similarity: float) -> Column:
    """Return the maximum edit distance allowed when the longer line has ``n_chars`` characters."""
    return (n_chars * (1 - similarity) + 1e-6).cast("int")


def length_bands(n_chars: Column, similarity: float) -> Column:
    """Return a line's overlapping length bands. Two similar lines share the shorter line's band."""
    min_length = greatest(n_chars - max_edit_distance(n_chars, similarity), lit(1))
    return sequence(log2(min_length).cast("int"), log2(n_chars).cast("int"))


def segment_keys(text: Column, similarity: float) -> Column:
    """Return substring hashes as blocking keys for texts of up to ``SHORT_CHARS`` characters.

    Any two similar texts share a key: if the longer is split into ``k + 1`` equal segments, ``k``
    edits leave at least one segment unchanged.
    """
    n_chars = length(text)

    def hash_substrings(width: Column) -> Column:
        starts = sequence(lit(1), greatest(n_chars - width + 1, lit(1)))
        return transform(starts, lambda start: xxhash64(substring(text, start, width)))

    lengths = F.filter(
        sequence(n_chars, lit(SHORT_CHARS)),
        lambda n: n - max_edit_distance(n, similarity) <= n_chars,
    )
    widths = transform(
        lengths, lambda n: (n / (max_edit_distance(n, similarity) + 1)).cast("int")
    )
    keys = array_distinct(flatten(transform(array_distinct(widths), hash_substrings)))
    return when(n_chars <= SHORT_CHARS, keys).otherwise(array())


def word_codes(words: Column) -> Column:
    """Encode each distinct word as ``(length << 32) + hash32``, sorted longest first."""

    def encode_word(word: Column) -> Column:
        length_bits = shiftleft(length(word).cast("long"), 32)
        return length_bits + shiftrightunsigned(xxhash64(word), 32)

    return reverse(sort_array(array_distinct(transform(words, encode_word))))


def anchor_groups(codes: Column, bands: Column, min_overlap: float) -> Column:
    """Hash and group the longest words from :func:`word_codes` for :func:`blocking_keys`.

    This is weighted prefix filtering. A word's weight is its squared length, as in the angle that
    SimHash estimates. Two lines in the same band always share a word pair if their common words
    make up at least ``min_overlap`` of each line's weight: the prefix is extended, longest word
    first, until it must contain more common words than there are groups. If that overlap can be
    reached with no more words than groups, each word is also paired with itself.
    """

    def word_weight(code: Column) -> Column:
        return F.pow(shiftright(code, 32), 2)

    def sum_weights(codes: Column) -> Column:
        return aggregate(codes, lit(0.0), lambda acc, code: acc + word_weight(code))

    def prefix_length(codes: Column, slack: Column) -> Column:
        # Once the slack is exhausted, the accumulator counts the remaining words down from -1.
        def consume_slack(acc: Column, code: Column) -> Column:
            remaining = when(acc < word_weight(code), -1.0).otherwise(
                acc - word_weight(code)
            )
            return when(acc < 0, acc - 1).otherwise(remaining)

        negated_count = least(aggregate(codes, slack, consume_slack), lit(-1.0))
        return size(codes) + 1 + negated_count.cast("int")

    def build_groups(total_weight: Column, band: Column) -> Column:
        bits = greatest(band - _GROUP_BAND, lit(0))
        n_groups = call_function("shiftleft", lit(1), bits)
        slack = (1 - min_overlap) * total_weight

        def hash_prefix(count: Column) -> Column:
            return transform(
                F.slice(codes, 1, count),
                lambda code: shiftrightunsigned(F.hash(code, band), 1),
            )

        anchors = hash_prefix(
            n_groups + prefix_length(F.slice(codes, n_groups + 1, size(codes)), slack)
        )
        groups = let(
            sort_array(anchors), lambda hashes: _group_by_high_bits(hashes, 31 - bits)
        )
        self_pairs = transform(
            hash_prefix(prefix_length(codes, slack)), lambda h: array(h, h)
        )
        needs_self_pairs = (
            sum_weights(F.slice(codes, 1, n_groups)) >= min_overlap * total_weight
        )
        return concat(groups, when(needs_self_pairs, self_pairs).otherwise(array()))

    return let(
        sum_weights(codes),
        lambda total: flatten(transform(bands, lambda band: build_groups(total, band))),
    )


def blocking_keys(lines_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode each line's integer-pair keys into rows of a ``bucket`` and an array of ``parts``.

    Each pair of words within an ``anchors`` group is a key, as are the two 32-bit halves of each
    value in ``buckets``. A placeholder group of nulls represents the latter, so a single scan
    yields both kinds of key.
    """
    halves = [
        f"int(shiftright(shiftleft(buckets[at], {bits}), 32))" for bits in (0, 32)
    ]
    groups = "array_append(anchors, array_repeat(int(NULL), size(buckets)))"
    return (
        lines_df.selectExpr(
            *keep_columns, "buckets", f"explode_outer({groups}) AS words"
        )
        .selectExpr("*", "posexplode(words) AS (at, own)")
        .filter("own IS NULL OR at > 0")
        .selectExpr(
            *keep_columns,
            f"coalesce(own, {halves[0]}) AS bucket",
            f"if(own IS NULL, array({halves[1]}), slice(words, 1, at)) AS parts",
        )
    )


def _group_by_high_bits(hashes: Column, low_bits: Column) -> Column:
    """Split sorted hashes into groups that differ only in their lowest ``low_bits`` bits."""

    def high_bits(i: Column) -> Column:
        return call_function("shiftright", get(hashes, i), low_bits)

    def split_at(offsets: Column) -> Column:
        ends = F.slice(offsets, 2, size(offsets))
        return transform(
            ends, lambda end, i: F.slice(hashes, offsets[i] + 1, end - offsets[i])
        )

    indices = sequence(lit(0), size(hashes))
    return let(
        F.filter(indices, lambda i: ~high_bits(i).eqNullSafe(high_bits(i - 1))),
        split_at,
    )
