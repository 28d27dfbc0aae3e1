import itertools
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, rows, read_table_rows
from tillroll.llm import cutting, packing, queries


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(queries.word_vocabulary().definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def validate_and_collect_sequences(packed_df, capacity):
    """Assert that chunks are contiguous and within capacity; return each sequence's token count."""
    token_counts = Counter()
    for sequence_id, offset, length in sorted(
        rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert (
        list(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= capacity
    )
    return list(token_counts.values())


@pytest.mark.parametrize("seed", range(6))
def test_lp_relaxation_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(5, 20), 3, replace=False))
    demands = rng.integers(1, 900, 3)
    feasible_patterns = [
        p for p in itertools.product(range(5), repeat=3) if 0 < sizes @ p <= 24
    ]
    bases = (np.array(b).T for b in itertools.combinations(feasible_patterns, 3))
    solutions = (
        np.linalg.solve(basis, demands)
        for basis in bases
        if abs(np.linalg.det(basis)) > 0.5
    )
    optimum = min(solution.sum() for solution in solutions if solution.min() > -1e-9)
    assert cutting.solve_lp_relaxation(sizes, demands, 24)[1].sum() == pytest.approx(
        optimum, rel=cutting.OPTIMALITY_GAP
    )
    assert (
        sum(pattern.copies for pattern in cutting.plan_patterns(sizes, demands, 24))
        <= optimum + 3
    )


def test_plan_meets_demand_exactly_and_beats_first_fit_at_scale():
    # First-fit decreasing needs 11 sequences for every 9 in the optimal packing of this input.
    sizes = np.array([23, 26, 27, 51])
    demands = np.array([12, 6, 6, 6]) * 10**10
    patterns = cutting.plan_patterns(sizes, demands, 100)
    assert (sum(counts * copies for counts, copies in patterns) == demands).all()
    assert all(sizes @ counts <= 100 for counts, _ in patterns)
    assert sum(copies for _, copies in patterns) == pytest.approx(
        9 * 10**10, rel=cutting.OPTIMALITY_GAP
    )


@pytest.mark.parametrize("by_words", [True, False])
def test_documents_round_trip_through_packed_sequences(
    spark, ids_of, as_on_a_cluster, by_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 127,
        prose(9_000, 1),
        *[prose(7, 2)] * 40,
    ]
    texts += [prose(n, n) for n in range(60)]
    vocabulary = replace(queries.word_vocabulary(), by_words=by_words)
    chunks_df = packing.tokenize_and_split(
        documents(spark, texts), vocabulary, 64, "<u2"
    )
    packed_df = packing.pack(with_conflicting_columns(chunks_df), 64, max_sizes=9)
    sequences_df = packing.build_sequences(packed_df, 64, "<u2", pad_id=7).orderBy(
        "sequence_id"
    )
    sequences = [
        np.frombuffer(ids, "<u2").tolist()
        for (ids,) in rows(sequences_df.select("ids"))
    ]
    assert all(
        ids[n:] == [7] * (64 - n)
        for ids, n in zip(sequences, validate_and_collect_sequences(packed_df, 64))
    )

    tokens_by_doc = defaultdict(list)
    placements = rows(
        packed_df.select("doc_id", "start", "sequence_id", "offset", "length")
    )
    for doc_id, _, sequence_id, offset, length in sorted(placements):
        tokens_by_doc[doc_id] += sequences[sequence_id][offset : offset + length]
    assert list(tokens_by_doc.values()) == list(map(ids_of, texts))


def test_pack_handles_duplicate_rows_and_is_independent_of_partitioning(spark):
    chunks_df = spark.range(300).selectExpr(
        "id % 150 AS doc_id", "0L AS start", "id % 3 + 3 AS length"
    )
    packed_df = packing.pack(chunks_df, 12)
    assert validate_and_collect_sequences(packed_df, 12) == [12] * 100
    assert row_multiset(packed_df) == row_multiset(
        packing.pack(chunks_df.repartition(5), 12)
    )
    with pytest.raises(ValueError, match="100 pieces"):
        packing.pack(chunks_df, 4)


@pytest.mark.parametrize(
    "histogram",
    [
        {1025: 10**9},
        {683: 5_000},
        {1900: 5_000, 7: 3},
        dict.fromkeys(range(1100, 1500), 100),
        dict.fromkeys(range(1, 300), 200) | {1200: 30_000},
    ],
)
def test_lengths_that_pack_poorly_are_split_to_meet_padding_limit(histogram):
    layout, splits = cutting.plan_layout_with_splits(histogram, 2048, 256, 0.02)
    assert splits and all(
        sum(part_lengths) == length for length, part_lengths in splits.items()
    )
    n_tokens = sum(length * count for length, count in histogram.items())
    assert sum(copies for _, copies in layout.patterns) < n_tokens / (0.98 * 2048) + 1


def test_lengths_that_pack_well_are_not_split():
    assert (
        cutting.plan_layout_with_splits({1025: 500, 1023: 500}, 2048, 256, 0.02)[1]
        == {}
    )


@pytest.mark.parametrize("id_type", ["<u2", "<u4"])
def test_identical_chunks_just_over_half_capacity_are_packed_tightly(
    spark, ids_of, id_type
):
    texts = [*EDGE_CASE_TEXTS, *[" ".join("abcdefghijklmnopqrstuvwxyz" * 4)] * 200]
    chunks_df = packing.tokenize_and_split(
        documents(spark, texts), queries.word_vocabulary(), 64, id_type
    )
    packed_df = packing.pack_tightly(with_conflicting_columns(chunks_df), 64)
    assert (
        np.mean(validate_and_collect_sequences(packing.pack(chunks_df, 64), 64))
        < 0.85 * 64
    )
    assert np.mean(validate_and_collect_sequences(packed_df, 64)) > 0.975 * 64

    tokens_by_doc = defaultdict(list)
    for doc_id, start, length, ids in sorted(
        rows(packed_df["doc_id", "start", "length", "ids"])
    ):
        assert start == len(tokens_by_doc[doc_id])
        tokens_by_doc[doc_id] += np.frombuffer(ids, id_type).tolist()
        assert start + length == len(tokens_by_doc[doc_id])
    assert list(tokens_by_doc.values()) == list(map(ids_of, texts))


@pytest.mark.parametrize("pack", [packing.pack, packing.pack_tightly])
def test_handles_empty_input(spark, pack):
    assert (
        rows(
            pack(
                packing.tokenize_and_split(
                    documents(spark, []), queries.word_vocabulary()
                )
            )
        )
        == []
    )


def test_packs_entire_documents_table_with_low_padding(spark, data_dir, ids_of):
    packed_df = queries.packed_pieces(spark, data_dir)
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        ids = np.array(ids_of(row["text"]), "<u4")
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append(
                (row["doc_id"], start, len(chunk), zlib.crc32(chunk), len(ids))
            )
    assert sorted(rows(packed_df.drop("sequence_id", "offset"))) == sorted(expected)
    assert np.mean(validate_and_collect_sequences(packed_df, 2048)) > 0.985 * 2048
