import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import rows, read_table_rows
from tillroll.llm import queries
from tillroll.llm.search import ApproximationFile, build_approximation_files, top_k


def brute_force(vectors, query_ids, k=5):
    results = []
    for query_id in sorted(query_ids):
        scores = (
            (
                -min(sum(x * y for x, y in zip(vectors[query_id], vector)), 2**63 - 1),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, i + 1, vec_id, -s)
            for i, (s, vec_id) in enumerate(sorted(scores)[:k])
        ]
    return results


@pytest.mark.parametrize("bits", [1, 6])
def test_top_k_handles_ties_and_duplicates_across_files_and_blocks(
    spark, as_on_a_cluster, bits
):
    rng = np.random.default_rng(1)
    vectors = {
        n - 20: [3, -2, 3, 1] if n % 3 else rng.integers(-3, 4, 4).tolist()
        for n in range(200)
    }
    vectors |= {
        210: [],
        217: [2],
        300: [0] * 5 + [9],
        301: [2**30, 2**30 + 1],
        302: [2**30] * 2,
    }
    vectors |= {322: [2**40], 323: [2**41, 1], 324: [-(2**41)], 325: [2**42]}
    invalid_vectors = {308: None, 315: [1, None]}
    all_vectors = vectors | invalid_vectors
    columns = {"vec_id": [*all_vectors], "vector": [*all_vectors.values()]}
    vectors_df = with_conflicting_columns(spark.createDataFrame(pa.table(columns)))
    files = build_approximation_files(vectors_df, bits, file_rows=17)
    result_df = top_k(files, vectors_df.filter("vec_id % 7 = 0"), block_rows=8)
    assert sorted(rows(result_df)) == brute_force(
        vectors, [n for n in vectors if n % 7 == 0]
    )


def test_bounds_contain_scores_and_prune_most_vectors():
    vectors = np.random.default_rng(2).integers(-128, 128, (4_000, 32))
    file = ApproximationFile.build(np.arange(4_000), vectors, bits=6)
    [(lower, upper)] = file.bounds(vectors[:1])
    scores = vectors @ vectors[0]
    assert (lower <= scores).all() and (scores <= upper).all()
    # Vectors outside the top 100 by upper bound are never read, so corrupting them has no effect.
    file.vectors[np.argsort(-upper)[100:]] = 9 * vectors[0]
    assert file.refine(vectors[0], 0, lower, upper, 5)[0].tolist() == [
        *np.argsort(-scores)[1:6]
    ]


@pytest.mark.parametrize("table", ["test table", "odd rows", "no rows"])
def test_nearest_vectors_query_matches_brute_force(spark, data_dir, tmp_path, table):
    edge_cases = {
        0: [0.5, -0.001],
        1: [1, 1],
        2: [math.nan, 1],
        3: [None, 1],
        50: None,
        100: [math.inf],
    }
    if table != "test table":
        data = edge_cases if table == "odd rows" else {}
        columns = [
            pa.array(data.keys(), pa.int64()),
            pa.array(data.values(), pa.list_(pa.float32())),
        ]
        pq.write_table(
            pa.table(columns, ["vec_id", "embedding"]), tmp_path / "embeddings.parquet"
        )
        data_dir = str(tmp_path)
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in read_table_rows(data_dir, "embeddings")
        if row["embedding"]
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }
    expected = brute_force(vectors, [n for n in vectors if n % 50 == 0])
    assert sorted(rows(queries.nearest_vectors(spark, data_dir))) == expected
