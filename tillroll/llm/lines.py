"""Fuzzy line dedup with built-in functions only: SimHash, pigeonhole blocking and edit distance.

Each line is normalised to lowercase words. Its distinct words, weighted by length, form a 128-bit
SimHash (Charikar, 2002), which is indexed by block (Manku, Jain and Das Sarma, 2007). Each word
contributes only to the block selected by its hash. By the pigeonhole principle, two lines therefore
match on a whole block if they differ in fewer than four bits, and also if they differ in fewer than
four words, a case that a dense SimHash of a short line would usually miss.

Less similar lines are matched through the blocking keys in :mod:`tillroll.llm.line_keys`. The
number of keys per line depends on its length and the allowed distance.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    first,
    flatten,
    greatest,
    instr,
    least,
    length,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm import line_keys
from tillroll.llm.linking import (
    RefinementFilter,
    find_candidate_buckets,
    cluster_similar_items,
)
from tillroll.llm.sieve import prefilter_by_key_hash
from tillroll.llm.texts import joined_terms, let, apply_edits, total
from tillroll.operators import skew
from tillroll.operators.sieve import split_by_bloom_filter
from tillroll.storage.scratch import spool, spool_with_cleanup

BLOCKS = 4
BLOCK_BITS = 32

_BOTH_COUNTERS = 1 << 32 | 1
_SEGMENT_CHARS = 250
# Length of the exact substring match used to align two texts.
_MATCH_CHARS = 8
# Characters counted per line. Each group's counts are packed into one long, one byte per character.
_CHAR_GROUPS = ("abcdefg", "hijklmn", "opqrstu", "vwxyz ")


def duplicate_lines(
    documents: DataFrame, similarity: float = 0.8, max_distance: int = 40
) -> DataFrame:
    """Return duplicate lines as ``doc_id``, 0-based ``line_no``, ``kept_doc_id``, ``kept_line_no``.

    Two lines are compared if they match on a non-empty block, if both are short, or if their common
    words make up the fraction of each line's weight implied by ``max_distance`` (56% at 40 bits).
    They are linked if their SimHashes differ in at most ``max_distance`` bits and their normalised
    texts meet the ``similarity`` threshold (1 - Levenshtein distance / longer length). Only the
    first occurrence by id and line number is kept in each connected component, both across and
    within documents.

    Lines are split on line feeds and never truncated. Identical lines are identified by a 64-bit
    hash and processed once. Lines without a letter or digit are always kept, and null texts have no
    lines. A row repeated with the same id is treated as one document, not as its own duplicate.
    """
    return spool_with_cleanup(
        documents.sparkSession,
        lambda: _find_duplicates(documents, similarity, max_distance),
    )


def _find_duplicates(
    documents: DataFrame, similarity: float, max_distance: int
) -> DataFrame:
    occurrences = documents.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "content")
    ).withColumn("node", xxhash64("content"))
    lines = spool(fingerprints(occurrences, similarity, max_distance))

    def is_candidate_pair(a: Column, b: Column) -> Column:
        distance = sum(
            bit_count(a[half].bitwiseXOR(b[half])) for half in ("low", "high")
        )
        max_edits = _max_pair_distance(a["chars"], b["chars"], similarity)
        return (distance <= max_distance) & (
            F.abs(a["chars"] - b["chars"]) <= max_edits
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.filter(_is_similar(col("content_a"), col("content_b"), similarity))

    candidates = find_candidate_buckets(
        line_keys.blocking_keys(lines, "node", "sketch"), is_candidate_pair
    )
    items = spool(lines.select("node", "copies", "sketch").join(candidates, "node"))
    contents = prefilter_by_key_hash(occurrences, items, "node").select(
        "node", joined_terms(col("content")).alias("content")
    )
    labels = cluster_similar_items(
        items,
        contents,
        is_candidate_pair,
        verify_pairs,
        _build_char_count_filter(similarity),
    )
    return _select_duplicate_occurrences(occurrences.drop("content"), lines, labels)


def remove_duplicate_lines(
    documents: DataFrame, similarity: float = 0.8, max_distance: int = 40
) -> DataFrame:
    """Remove the lines found by :func:`duplicate_lines` from ``text``.

    All rows and columns are preserved. A null text stays null, and a text with all its lines
    removed becomes an empty string.
    """

    def drop_lines(text: Column, removed_indices: Column) -> Column:
        def get_remaining_lines(lines: Column) -> Column:
            indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
            return transform(indices, lambda index: lines[index])

        return concat_ws("\n", let(split(text, "\n"), get_remaining_lines))

    duplicates = duplicate_lines(documents, similarity, max_distance)
    edits = duplicates.groupBy("doc_id").agg(collect_set("line_no").alias("edit"))
    if duplicates.count() <= skew.MAX_BROADCAST_ROWS:
        edits = broadcast(edits)
    wrapped = documents.select("doc_id", struct("*").alias("row"))
    candidates, unchanged = (
        df.select("row.*")
        for df in split_by_bloom_filter(wrapped, duplicates, ["doc_id"])
    )
    return apply_edits(candidates, edits, drop_lines).union(unchanged)


def fingerprints(
    occurrences: DataFrame, similarity: float, max_distance: int
) -> DataFrame:
    """Compute the SimHash and blocking keys of each distinct line that contains a word.

    Returns ``node``, ``copies``, ``sketch``, ``buckets`` and ``anchors``.

    The bit weights are summed in the partitions produced by deduplicating the lines, so individual
    words are never shuffled. Each sum packs the counters for two bits, 32 bits apart; no line is
    long enough to overflow them.
    """
    half_bits = BLOCK_BITS // 2
    distinct_lines = (
        occurrences.select("node", joined_terms(col("content")).alias("text"))
        .groupBy("node")
        .agg(F.count("*").alias("copies"), first("text").alias("text"))
        .filter("text != ''")
    )
    words = split("text", " ")
    weighted_hashes = distinct_lines.select(
        "node", "copies", explode(array_distinct(words)).alias("word")
    ).selectExpr("node", "copies", "xxhash64(word) AS hash", "length(word) AS weight")
    counters = (
        expr(f"sum((shiftright(hash, {bit}) & {_BOTH_COUNTERS}) * weight) AS for_{bit}")
        for bit in range(half_bits)
    )
    # Subtracting a counter above half the total weight from this threshold clears bit 31 (low
    # counter) or sets bit 63 (high counter).
    threshold = f"(weight >> 1) * {_BOTH_COUNTERS} + {1 << 31}"
    majority_bits = " | ".join(
        f"((((bar - for_{bit}) >>> 31) & {_BOTH_COUNTERS}) << {bit})"
        for bit in range(half_bits)
    )
    blocks = (
        weighted_hashes.groupBy(
            "node", "copies", expr(f"(hash >>> 48) % {BLOCKS} AS block")
        )
        .agg(F.sum("weight").alias("weight"), *counters)
        .withColumn("bar", expr(threshold))
        .withColumn("signs", expr(majority_bits))
        .withColumn(
            "bits", expr(f"(~signs & {2**half_bits - 1}) | (signs >> {half_bits})")
        )
        .groupBy("node", "copies")
        .agg(
            *(
                expr(f"max(if(block = {block}, bits, NULL)) AS bits_{block}")
                for block in range(BLOCKS)
            )
        )
    )
    low, high = (
        f"zeroifnull(bits_{n}) | (zeroifnull(bits_{n + 1}) << 32)" for n in (0, 2)
    )
    sketch = f"struct(chars, {low} AS low, {high} AS high)"
    bands = line_keys.length_bands(col("chars"), similarity)
    buckets = concat(
        flatten(transform(bands, _block_keys)),
        line_keys.segment_keys(col("text"), similarity),
    )
    # The fraction of differing SimHash bits estimates the angle between two lines, divided by pi.
    min_overlap = math.cos(math.pi * min(max_distance / (BLOCKS * BLOCK_BITS), 0.5))
    return (
        distinct_lines.join(blocks.drop("copies").hint("merge"), "node")
        .withColumns({"chars": length("text"), "codes": line_keys.word_codes(words)})
        .select(
            "node",
            "copies",
            expr(sketch).alias("sketch"),
            buckets.alias("buckets"),
            line_keys.anchor_groups(col("codes"), bands, min_overlap).alias("anchors"),
        )
    )


def _block_keys(band: Column) -> Column:
    """Return a blocking key for each non-empty SimHash block within one length band."""
    blocks = enumerate(col(f"bits_{block}") for block in range(BLOCKS))
    keys = (when(bits.isNotNull(), xxhash64(band, lit(n), bits)) for n, bits in blocks)
    return array_compact(array(*keys))


def _build_char_count_filter(similarity: float) -> RefinementFilter:
    """Build a filter that rejects unrelated lines bucketed together by a common word.

    The filter has no false negatives. An edit changes at most two values among a line's length and
    character counts, each by one. Each count is encoded as a byte that flips one bit per occurrence
    (a Johnson counter), so the Hamming distance is a lower bound on the difference between counts.
    The remaining pairs in large buckets are then verified in place by edit distance.

    The predicate runs for every pair in a tile. It must remain a short expression, because the JVM
    interprets long generated methods instead of JIT-compiling them.
    """

    def compute_char_counts(lines: DataFrame) -> DataFrame:
        def pack_counts(counts: list[str]) -> str:
            return " | ".join(
                f"shiftleft(shiftright({0xFF00}L, ({count}) & 15) & 255, {8 * index})"
                for index, count in enumerate(counts)
            )

        counts = [
            [
                f"octet_length(text) - octet_length(replace(text, '{letter}'))"
                for letter in letters
            ]
            for letters in _CHAR_GROUPS
        ]
        counts[-1].append(
            f"length(regexp_replace(text, '[{''.join(_CHAR_GROUPS)}]+', ''))"
        )
        fields = ", ".join(
            f"{pack_counts(group)} AS counts_{n}" for n, group in enumerate(counts)
        )
        texts = lines.withColumn("text", col("content"))
        return texts.selectExpr(
            "node", "content", f"struct(length(text) chars, {fields}) detail"
        )

    def has_similar_counts(a: Column, b: Column) -> Column:
        max_edits = _max_pair_distance(a["chars"], b["chars"], similarity)
        diffs = (
            a[f"counts_{n}"].bitwiseXOR(b[f"counts_{n}"])
            for n in range(len(_CHAR_GROUPS))
        )
        return (
            sum(map(bit_count, diffs), F.abs(a["chars"] - b["chars"])) <= 2 * max_edits
        )

    def verify_pair(a: Column, b: Column) -> Column:
        max_edits = _max_pair_distance(length(a), length(b), similarity)
        return _may_be_similar(a, b, similarity) & _is_within(a, b, max_edits)

    return RefinementFilter(
        compute_char_counts, has_similar_counts, tile_scale=4, settle=verify_pair
    )


def _max_pair_distance(length_a: Column, length_b: Column, similarity: float) -> Column:
    return line_keys.max_edit_distance(greatest(length_a, length_b), similarity)


def _is_within(a: Column, b: Column, max_edits: Column) -> Column:
    return call_function("levenshtein", a, b, max_edits) >= 0


def _may_be_similar(a: Column, b: Column, similarity: float) -> Column:
    """Prefilter a pair of texts by the edit distance of their prefixes and suffixes.

    Trimming the same number of characters from one end of both texts never increases their
    distance. This rejects most unrelated pairs, and most that share only a passage. The trim length
    is based on unrelated texts differing in more than two thirds of their characters.
    """
    max_length = greatest(length(a), length(b))
    trim_length = (max_length * max(1 - 1.55 * (1 - similarity), 0)).cast("int")
    max_edits = line_keys.max_edit_distance(max_length, similarity)
    prefixes = (substring(text, 1, length(text) - trim_length) for text in (a, b))
    suffixes = (substr(text, trim_length + 1) for text in (a, b))
    return _is_within(*prefixes, max_edits) & _is_within(*suffixes, max_edits)


def _is_similar(a: Column, b: Column, similarity: float) -> Column:
    """Check whether two texts meet the edit similarity threshold.

    Cheap upper bounds accept most duplicates without computing the full quadratic edit distance.
    """
    max_edits = _max_pair_distance(length(a), length(b), similarity)

    def sum_segment_costs(pattern: str) -> Column:
        def edit_cost(x: Column, y: Column) -> Column:
            distance = coalesce(levenshtein(x, y), length(x), length(y))
            return when(x == y, 0).otherwise(distance)

        segments = (regexp_extract_all(text, lit(pattern), 0) for text in (a, b))
        return total(zip_with(*segments, edit_cost))

    is_long = length(a) > 100 * _SEGMENT_CHARS
    pair = struct(a.alias("a"), b.alias("b"), max_edits.alias("edits"))
    words_similar = sum_segment_costs(f" ?[^ ]{{1,{_SEGMENT_CHARS}}}| ") <= max_edits
    return (
        (_word_replacement_cost(a, b) <= max_edits)
        | let(pair, lambda args: _lines_up(args["a"], args["b"], args["edits"]))
        | (
            is_long
            & (
                words_similar
                | (sum_segment_costs(f".{{1,{_SEGMENT_CHARS}}}") <= max_edits)
            )
        )
        | (
            _may_be_similar(a, b, similarity)
            & (words_similar | _is_within(a, b, max_edits))
        )
    )


def _word_replacement_cost(a: Column, b: Column) -> Column:
    """Return the edit cost of fully replacing each word that differs at the same position."""

    def edit_cost(x: Column, y: Column) -> Column:
        max_length = greatest(length(x), length(y))
        return when(x == y, 0).when(x != y, max_length).otherwise(max_length + 1)

    return total(zip_with(split(a, " "), split(b, " "), edit_cost))


def _lines_up(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether a greedy segment-by-segment alignment costs at most ``max_edits``.

    Each step takes a short substring of ``a`` and searches for it near the last aligned offset in
    ``b``, so an inserted or deleted word does not misalign the rest of the text. The search stops
    once the edit budget is exhausted.
    """

    def make_state(offset_a: Column, offset_b: Column, cost: Column) -> Column:
        return struct(offset_a.alias("a"), offset_b.alias("b"), cost.alias("spent"))

    def extend(state: Column, len_a: Column, len_b: Column) -> Column:
        def edit_cost(segments: Column) -> Column:
            return (
                when(segments[0] == segments[1], 0)
                .when(
                    least(len_a, len_b) <= 3 * step,
                    levenshtein(segments[0], segments[1]),
                )
                .otherwise(greatest(len_a, len_b))
            )

        segments = array(
            a.substr(state["a"] + 1, len_a), b.substr(state["b"] + 1, len_b)
        )
        return make_state(
            state["a"] + len_a,
            state["b"] + len_b,
            state["spent"] + let(segments, edit_cost),
        )

    def advance(state: Column, offset: Column) -> Column:
        gap = offset - state["a"]
        width = lit(_MATCH_CHARS)

        def find_match(texts: Column) -> Column:
            probe, window = texts[0], texts[1]
            is_aligned = window.substr(gap + 1, width) == probe
            return when(is_aligned, gap).otherwise(instr(window, probe) - 1)

        match_offset = let(
            array(a.substr(offset + 1, width), b.substr(state["b"] + 1, 3 * gap)),
            find_match,
        )
        next_state = let(
            match_offset,
            lambda len_b: when(len_b < 0, state).otherwise(extend(state, gap, len_b)),
        )
        return when(
            state["spent"] + gap > 2 * max_edits + 8 * _MATCH_CHARS, state
        ).otherwise(next_state)

    def is_within_budget(state: Column) -> Column:
        return (
            extend(state, length(a) - state["a"], length(b) - state["b"])["spent"]
            <= max_edits
        )

    step = greatest(sqrt(2 * length(a)).cast("int"), lit(4 * _MATCH_CHARS))
    offsets = sequence(lit(0), greatest(length(a) - _MATCH_CHARS, lit(0)), step)
    return aggregate(
        offsets, make_state(lit(0), lit(0), lit(0)), advance, is_within_budget
    )


def _select_duplicate_occurrences(
    occurrences: DataFrame, lines: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return all but the first occurrence in each cluster of similar or identical lines."""
    near_duplicates = labels.selectExpr(
        "stack(2, node, component) AS node", "component", "1L AS copies"
    )
    exact_duplicates = lines.filter("copies > 1").selectExpr(
        "node", "node AS component", "copies"
    )
    clusters = skew.store_summary(
        near_duplicates.union(exact_duplicates)
        .groupBy("node")
        .agg(F.min("component").alias("component"), F.max("copies").alias("copies")),
        ["node"],
        "copies",
    )
    clustered = spool(
        clusters.join_onto(
            prefilter_by_key_hash(occurrences, clusters.rows, "node")
        ).drop("node", "copies")
    )
    first_occurrences = clustered.groupBy("component").agg(
        F.min(struct("doc_id", "line_no")).alias("first"), F.count("*").alias("size")
    )
    return (
        skew.lookup_join(clustered, first_occurrences, ["component"], "size")
        .filter(struct("doc_id", "line_no") != col("first"))
        .selectExpr(
            "doc_id",
            "line_no",
            "first.doc_id AS kept_doc_id",
            "first.line_no AS kept_line_no",
        )
    )
