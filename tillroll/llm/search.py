"""Exact top-k inner product search using vector-approximation files (VA-files).

Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods
in High-Dimensional Spaces", 1998. Each component is quantised to a cell. A query scans the cells to
bound every score, then reads exact vectors in descending order of upper bound until no remaining
candidate can reach the k-th best score. Distance is the negated score.

Vectors are stored in bounded-size files and queries in bounded-size blocks. Each block is searched
against one file at a time, so neither side is ever broadcast or collected.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillroll.concurrency import core_count
from tillroll.storage.scratch import run_with_metrics, spool

MAX_SCORE = 2**63 - 1
FILES_PER_TASK = 16
QUERIES_PER_SCAN = 128

_FILE_SCHEMA = (
    "first_id long, ids binary, n_marks int, marks binary, cells binary, vectors binary"
)


def build_approximation_files(
    vectors: DataFrame, bits: int = 6, file_rows: int = 8_192
) -> DataFrame:
    """Build rows of up to ``file_rows`` vectors each, with ``2 ** bits`` quantile cells per axis."""
    if not 1 <= bits <= 8:
        raise ValueError("bits must be between 1 and 8")
    return _filter_valid_vectors(vectors).mapInArrow(
        partial(_build_files, bits, file_rows), _FILE_SCHEMA
    )


def top_k(
    files: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 4_096
) -> DataFrame:
    """Return up to ``k`` highest-scoring matches per query: ``query_id, rank, vec_id, score``.

    Vectors and queries each have a unique ``vec_id`` and an integer array ``vector``. A query never
    matches its own id. Ties, including duplicate vectors, are broken by the smaller id. Shorter
    vectors are zero-padded. Rows with a null id, vector or component are ignored. Scores that
    overflow 64 bits are clamped.
    """
    files, [n_files] = run_with_metrics(spool, files, count("*"))
    queries, [n_queries] = run_with_metrics(
        spool, _filter_valid_vectors(queries), count("*")
    )
    n_blocks = max(1, math.ceil(n_queries / block_rows))
    n_buckets = max(
        1, min(n_files, core_count(files)), math.ceil(n_files / FILES_PER_TASK)
    )
    query_blocks = (
        queries.groupBy(
            pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int").alias("block")
        )
        .agg(collect_list(struct("vec_id", "vector")).alias("queries"))
        .withColumn("lane", explode(sequence(lit(0), lit(n_buckets - 1))))
    )
    bucketed_files = files.withColumn(
        "lane", pmod(xxhash64("first_id"), lit(n_buckets)).cast("int")
    ).withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        bucketed_files.join(query_blocks.hint("merge"), ["block", "lane"])
        .mapInArrow(partial(_search, k), "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


class ApproximationFile:
    """A VA-file of vectors sorted by id. On each axis, cell ``c`` spans marks ``c`` to ``c + 1``."""

    def __init__(
        self, ids: np.ndarray, marks: np.ndarray, cells: np.ndarray, vectors: np.ndarray
    ):
        self.ids = ids
        self.marks = marks
        self.cells = cells
        self.vectors = vectors

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, bits: int
    ) -> "ApproximationFile":
        """Build a VA-file using the vectors' per-axis quantiles as cell boundaries."""
        order = np.argsort(ids)
        ids, vectors = ids[order], vectors[order]
        marks = np.sort(vectors, axis=0)[
            np.linspace(0, len(ids) - 1, 2**bits + 1).astype(int)
        ]
        cells = np.zeros(vectors.shape, np.uint8)
        for axis in range(vectors.shape[1]):
            cells[:, axis] = np.searchsorted(marks[1:-1, axis], vectors[:, axis])
        return cls(ids, marks, cells, vectors)

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield lower and upper score bounds derived from each vector's cells."""
        marks = self.marks.astype(float)
        axes = np.arange(self.cells.shape[1])
        centres = ((marks[1:] + marks[:-1]) / 2)[self.cells, axes]
        # Widen the cells slightly to allow for floating-point summation error.
        radii = (np.diff(marks, axis=0) / 2 + 1e-9 * np.abs(marks).max(axis=0))[
            self.cells, axes
        ]
        for offset in range(0, len(queries), QUERIES_PER_SCAN):
            query_batch = queries[offset : offset + QUERIES_PER_SCAN].astype(float)
            estimate, margin = query_batch @ centres.T, np.abs(query_batch) @ radii.T
            yield from zip(
                *(
                    np.clip(estimate + delta, -MAX_SCORE, MAX_SCORE)
                    for delta in (-margin, margin)
                )
            )

    def refine(
        self,
        query: np.ndarray,
        query_id: int,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and exact scores, using the score bounds to prune candidates."""
        candidates = np.flatnonzero(self.ids != query_id)
        if len(candidates) > k:
            candidates = candidates[
                upper[candidates] >= np.partition(lower[candidates], -k)[-k]
            ]
        candidates = candidates[np.argsort(-upper[candidates])]
        indices = scores = np.empty(0, np.int64)
        batch_size = k
        while len(candidates) and (
            len(indices) < k or upper[candidates[0]] >= scores[-1]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            indices = np.append(indices, batch)
            scores = np.append(scores, self._scores(batch, query))
            best = np.lexsort((indices, -scores))[:k]
            indices, scores = indices[best], scores[best]
        return self.ids[indices], scores

    def _scores(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        vectors = self.vectors[indices]
        approx_scores = vectors @ query.astype(float)
        saturated_scores = np.where(approx_scores > 0, MAX_SCORE, -MAX_SCORE)
        return np.where(
            np.abs(approx_scores) < 2.0**63, vectors @ query, saturated_scores
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the longest vector)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _build_files(
    bits: int, file_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), file_rows):
            rows = batch.slice(offset, file_rows)
            file = ApproximationFile.build(
                rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]), bits
            )
            yield pa.record_batch(
                {
                    "first_id": file.ids[:1],
                    "ids": [file.ids.tobytes()],
                    "n_marks": pa.array([len(file.marks)], pa.int32()),
                    "marks": [file.marks.tobytes()],
                    "cells": [file.cells.tobytes()],
                    "vectors": [file.vectors.tobytes()],
                }
            )


def _deserialize_file(batch: pa.RecordBatch, row_index: int) -> ApproximationFile:
    def read_matrix(column: str, dtype: type, n_rows: int) -> np.ndarray:
        values = np.frombuffer(batch[column][row_index].as_py(), dtype)
        return values.reshape(n_rows, len(values) // n_rows)

    ids = np.frombuffer(batch["ids"][row_index].as_py(), np.int64)
    marks = read_matrix("marks", np.int64, batch["n_marks"][row_index].as_py())
    cells = read_matrix("cells", np.uint8, len(ids))
    vectors = read_matrix("vectors", np.int64, len(ids))
    return ApproximationFile(ids, marks, cells, vectors)


def _search(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            file = _deserialize_file(batch, row_index)
            query_ids, vectors = batch["queries"][row_index].values.flatten()
            query_ids, queries = query_ids.to_numpy(), _to_matrix(
                vectors, file.vectors.shape[1]
            )
            ids, scores = zip(
                *(
                    file.refine(query, query_id, *bounds, k)
                    for query, query_id, bounds in zip(
                        queries, query_ids, file.bounds(queries)
                    )
                )
            )
            yield pa.record_batch(
                {
                    "query_id": np.repeat(
                        query_ids, [len(match_ids) for match_ids in ids]
                    ),
                    "vec_id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }
            )
