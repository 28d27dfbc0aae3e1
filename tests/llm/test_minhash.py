import itertools

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    replace_random_words,
    prose,
    split_on_whitespace,
)
from tests.support import row_multiset, rows, read_table_rows
from tillroll.llm import minhash, queries


def brute_force(texts, size):
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_on_whitespace(text)]
        starts = range(max(len(words) - size + 1, 1)) if words else []
        shingles[doc_id] = {b" ".join(words[start : start + size]) for start in starts}
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if (shared := len(shingles[a] & shingles[b]))
        and 9 * shared >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    return sorted(
        (node, len(shingles[node]), root, root == node)
        for node, root in reference_components(shingles, edges).items()
    )


def test_groups_match_brute_force(spark, small_tiles):
    base_text = prose(150, 1)
    long_text = prose(30_000, 2)
    words = prose(400, 3).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "a " * 9,
        "a " * 20,
    ]
    texts += [replace_random_words(base_text, n % 6, n) for n in range(50)] + [
        long_text,
        replace_random_words(long_text, 300, 1),
    ]
    # A chain of texts with adjacent pairs exactly at the Jaccard threshold, plus one just below it.
    texts += [" ".join(words[start : start + 94]) for start in (30, 0, 20, 10, 41)]
    result_df = minhash.near_duplicates(documents(spark, texts))
    assert sorted(rows(result_df)) == brute_force(dict(enumerate(texts)), 5)


def test_groups_in_documents_table_match_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    assert sorted(rows(queries.near_duplicate_groups(spark, data_dir))) == brute_force(
        texts, 4
    )


@pytest.mark.parametrize("shared", [500, 800, 900, 1_000])
def test_odd_sketches_estimate_high_similarities(shared):
    rng, distances = np.random.default_rng(shared), []
    for _ in range(100):
        union, n_exclusive = (
            rng.integers(0, 2**63, 1_000, np.uint64),
            (1_000 - shared) // 2,
        )
        signatures = [
            minhash.min_hashes(hashes)
            for hashes in (union[n_exclusive:], union[: 1_000 - n_exclusive])
        ]
        a, b = minhash.odd_sketches(np.array(signatures, np.uint64)).view(np.uint64)
        distances.append(int(np.bitwise_count(a ^ b).sum()))
    estimates = list(map(minhash.estimated_similarity, distances))
    assert np.mean(estimates) == pytest.approx(shared / 1_000, abs=0.03)
    pass_rate = np.mean(np.array(distances) <= minhash.max_sketch_distance(0.8))
    assert (
        (pass_rate == 1 and np.std(estimates) < 0.03)
        if shared >= 800
        else pass_rate < 0.02
    )


def test_keeps_all_rows_and_columns_of_one_document_per_group(spark):
    docs_df = documents(
        spark, [prose(90, 1), replace_random_words(prose(90, 1), 1, 1), None]
    )
    duplicated_df = docs_df.union(docs_df)
    assert row_multiset(minhash.remove_near_duplicates(duplicated_df)) == row_multiset(
        duplicated_df.filter("doc_id <> 1")
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    result_df = minhash.near_duplicates(documents(spark, texts))
    assert sorted(rows(result_df)) == [(n, 0, n, True) for n in range(len(texts))]


def test_only_duplicate_ids_remain_on_disk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "tillroll.storage.scratch.shared_folder", lambda _: str(tmp_path)
    )
    deduplicated_df = minhash.remove_near_duplicates(
        documents(spark, [prose(30, 1), prose(30, 2), prose(30, 1)])
    )
    assert sorted(rows(deduplicated_df.select("doc_id"))) == [(0,), (1,)]
    assert [rows(spark.read.parquet(str(folder))) for folder in tmp_path.iterdir()] == [
        [(2,)]
    ]
