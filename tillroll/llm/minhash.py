"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

Documents that match on a band of their MinHash signatures are candidates. Each signature is also
compressed into a parity bitmap called an odd sketch (Mitzenmacher, Pagh and Pham, "Efficient
Estimation for High Similarities using Odd Sketches", 2014). Shared MinHash values cancel in the XOR
of two sketches, so its population count estimates similarity from 128 bytes per document. Texts are
fetched and compared on full shingle sets only for candidates that pass this sketch filter.

A document just below the threshold for a large cluster passes the filter against most of its
members. Documents still unlinked after the first comparisons therefore get a second parity bitmap,
built from all their shingles. The XOR of two such bitmaps gives a lower bound on the number of
differing shingles, which prunes these candidates without introducing false negatives.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    count,
    first,
    get,
    greatest,
    least,
    lit,
    sequence,
    zeroifnull,
)

from tillroll.llm.batches import (
    lengths_to_offsets,
    strings_to_bytes,
    to_list_array,
    slice_batches,
    split_words,
)
from tillroll.llm.linking import RefinementFilter, cluster_similar_items
from tillroll.llm.texts import select_id_and_text
from tillroll.operators import skew
from tillroll.storage.scratch import spool, spool_with_cleanup

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1_024
# Maximum probability that a pair at the threshold shares no band. It drops steeply above that.
MAX_BAND_MISS_RATE = 1e-5
# A pair passes the sketch filter if its sketches differ by at most this many standard deviations
# more than those of a pair at the threshold.
SKETCH_MARGIN = 5

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, sketch array<long>, buckets array<long>"
_PARITY_SCHEMA = "node long, detail struct<size: long, words: array<long>>"
_SHINGLE_BATCH_SIZE = 256
_BITS_PER_SHINGLE = 8


def near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its
    distinct n-grams of ``shingle_words`` words, or its whole word sequence if it has fewer.
    Documents are linked if the Jaccard similarity of their sets is at least ``threshold``. Each
    connected component is identified by its smallest document id, and that document is kept.

    Texts that are null or contain no words are never linked. Long texts are not truncated.
    Identical sets are deduplicated by a 128-bit digest before clustering. Duplicate rows with the
    same id all get the same result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must lie in (0, 1] and shingle_words be at least 1")
    texts = select_id_and_text(documents)
    compute_signatures = partial(
        _compute_signatures, shingle_words, rows_per_band(threshold)
    )
    signatures = spool(texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA))
    distinct_sets = spool(
        signatures.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            first("sketch").alias("sketch"),
            first("buckets").alias("buckets"),
        )
    )
    labels = cluster_similar_items(
        distinct_sets,
        texts.toDF("node", "content"),
        lambda a, b: sketch_distance(a, b) <= max_sketch_distance(threshold),
        lambda pairs: pairs.mapInArrow(
            partial(_verify_candidates, shingle_words, threshold), "a long, b long"
        ),
        RefinementFilter(
            lambda contents: contents.mapInArrow(
                partial(_compute_parity_bitmaps, shingle_words), _PARITY_SCHEMA
            ),
            partial(_may_reach_threshold, threshold),
        ),
    )
    components = distinct_sets.join(labels, "node", "left").select(
        "digest", "copies", coalesce("component", "node").alias("component")
    )
    shingle_counts = signatures.select("doc_id", "n_shingles", "digest")
    component_id = coalesce("component", "doc_id")
    return skew.lookup_join(
        shingle_counts, components, ["digest"], "copies", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` marks as kept, with all their columns."""

    def find_duplicate_ids() -> DataFrame:
        components = near_duplicates(documents, shingle_words, threshold)
        return components.filter("NOT kept").select("doc_id")

    duplicate_ids = spool_with_cleanup(documents.sparkSession, find_duplicate_ids)
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def rows_per_band(threshold: float) -> int:
    """Return the largest band size that ``MAX_BAND_MISS_RATE`` allows, to limit false positives."""
    valid_sizes = (
        r
        for r in range(1, NUM_PERMUTATIONS + 1)
        if (1 - threshold**r) ** (NUM_PERMUTATIONS // r) <= MAX_BAND_MISS_RATE
    )
    return max(valid_sizes, default=1)


def sketch_distance(a: Column, b: Column) -> Column:
    """Return the Hamming distance between two odd sketches."""
    return sum(
        bit_count(a[word].bitwiseXOR(b[word])) for word in range(SKETCH_BITS // 64)
    )


def estimated_similarity(distance: float) -> float:
    """Estimate Jaccard similarity from a :func:`sketch_distance`."""
    if 2 * distance >= SKETCH_BITS:
        return 0.0
    return max(
        0.0,
        1
        + SKETCH_BITS
        / (4 * NUM_PERMUTATIONS)
        * math.log(1 - 2 * distance / SKETCH_BITS),
    )


def max_sketch_distance(threshold: float) -> int:
    """Return the largest distance whose estimated similarity is within the margin of the threshold.

    The estimate's variance comes from MinHash sampling and from bit collisions in the sketch.
    """
    load_factor = 2 * NUM_PERMUTATIONS * (1 - threshold) / SKETCH_BITS
    sampling_variance = threshold * (1 - threshold) / NUM_PERMUTATIONS
    collision_variance = (
        SKETCH_BITS
        * (math.expm1(4 * load_factor) - 4 * load_factor)
        / (4 * NUM_PERMUTATIONS) ** 2
    )
    min_similarity = threshold - SKETCH_MARGIN * math.sqrt(
        sampling_variance + collision_variance
    )
    return max(
        d for d in range(SKETCH_BITS + 1) if estimated_similarity(d) >= min_similarity
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build an odd sketch per signature by flipping the bit that each MinHash value hashes to."""
    indexed_values = signatures | np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << 32
    bit_indices = (_mix64(indexed_values) % SKETCH_BITS).astype(np.int64)
    bit_indices += np.arange(len(signatures))[:, None] * SKETCH_BITS
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=len(signatures) * SKETCH_BITS
    )
    return (
        np.packbits(flip_counts.astype(np.uint8) & 1)
        .view(np.int64)
        .reshape(len(signatures), -1)
    )


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a non-empty set of shingle hashes."""
    odd_hashes = shingles.astype(np.uint32)[:, None] | 1
    signature = np.full(NUM_PERMUTATIONS, 2**32 - 1, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
        permuted = odd_hashes[start : start + _SHINGLE_BATCH_SIZE] * _PERMUTATIONS
        np.minimum(signature, permuted.min(axis=0), out=signature)
    return signature


def _compute_signatures(
    shingle_words: int, rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        signatures = np.zeros((len(batch), NUM_PERMUTATIONS), np.uint64)
        shingle_counts = np.zeros(len(batch), np.int64)
        digests = [None] * len(batch)
        for row, shingles in enumerate(_shingle_sets(batch["text"], shingle_words)):
            if len(shingles):
                signatures[row], shingle_counts[row] = min_hashes(shingles), len(
                    shingles
                )
                digests[row] = xxhash.xxh3_128_digest(shingles)
        bands = (signatures * _WEIGHTS)[:, : NUM_PERMUTATIONS // rows * rows].reshape(
            len(batch), -1, rows
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_counts,
                "digest": pa.array(digests, pa.binary()),
                "sketch": _matrix_to_list_array(odd_sketches(signatures)),
                "buckets": _matrix_to_list_array(
                    _mix64(bands.sum(axis=2)).view(np.int64)
                ),
            }
        )


def _compute_parity_bitmaps(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_bitmap(shingles: np.ndarray) -> dict:
        n_bits = max(64, 1 << (_BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
        flip_counts = np.bincount(
            (shingles % n_bits).astype(np.int64), minlength=n_bits
        )
        return {
            "size": len(shingles),
            "words": np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64),
        }

    for batch in slice_batches(batches, "content"):
        bitmaps = list(
            map(build_bitmap, _shingle_sets(batch["content"], shingle_words))
        )
        yield pa.record_batch({"node": batch["node"], "detail": bitmaps})


def _may_reach_threshold(threshold: float, a: Column, b: Column) -> Column:
    """Return false only if two sets' parity bitmaps prove their similarity is below the threshold.

    Bitmap lengths are powers of two. If one is twice as long as the other, its halves are XORed.
    """
    lengths = F.size(a["words"]), F.size(b["words"])
    min_length = least(*lengths)

    def add_word_distance(acc: Column, index: Column) -> Column:
        word_a, word_b = (
            w[index].bitwiseXOR(zeroifnull(get(w, index + min_length)))
            for w in (a["words"], b["words"])
        )
        return acc + bit_count(word_a.bitwiseXOR(word_b))

    distance = aggregate(sequence(lit(0), min_length - 1), lit(0), add_word_distance)
    max_distance = (a["size"] + b["size"]) * ((1 - threshold) / (1 + threshold)) + 1e-3
    return (greatest(*lengths) > 2 * min_length) | (distance <= max_distance)


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text, in ascending order."""
    shingles, offsets = _shingle_hashes(texts, size)
    for start, end in pairwise(offsets):
        hashes = np.sort(shingles[start:end])
        yield np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and each text's offsets into it."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(word_offsets)
    shingle_counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    offsets = lengths_to_offsets(shingle_counts)
    # Zero-pad each text so that one shorter than the shingle size still yields one full shingle.
    padded = np.insert(_word_hashes(words), np.repeat(word_offsets[1:], size), 0)
    hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for shift in range(size):
        hashes = _mix64(hashes + padded[shift : shift + len(hashes)])
    padded_starts = word_offsets[:-1] + size * np.arange(len(texts))
    return (
        hashes[
            np.arange(offsets[-1])
            + np.repeat(padded_starts - offsets[:-1], shingle_counts)
        ],
        offsets,
    )


def _word_hashes(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading it in eight-byte chunks."""
    data, byte_offsets = strings_to_bytes(words)
    chunk_counts = (np.diff(byte_offsets) + 7) // 8
    chunk_offsets = lengths_to_offsets(chunk_counts)
    positions = 8 * np.arange(chunk_offsets[-1]) + np.repeat(
        byte_offsets[:-1] - 8 * chunk_offsets[:-1], chunk_counts
    )
    bytes_left = (np.repeat(byte_offsets[1:], chunk_counts) - positions).astype(
        np.uint64
    )
    sliding_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    chunks = sliding_windows[positions] << 8 * (8 - np.minimum(bytes_left, 8))
    return np.add.reduceat(_mix64(_mix64(chunks) + bytes_left), chunk_offsets[:-1])


def _verify_candidates(
    size: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def build_shingle_set(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[shift:] for shift in range(min(size, len(words))))))

    def meets_threshold(text_a: bytes, text_b: bytes) -> bool:
        a = build_shingle_set(text_a)
        b = build_shingle_set(text_b)
        intersection_size = len(a & b)
        return denominator * intersection_size >= numerator * (
            len(a) + len(b) - intersection_size
        )

    for batch in slice_batches(batches, "content_a"):
        texts = (
            batch[f"content_{side}"].cast(pa.binary()).to_pylist() for side in "ab"
        )
        yield batch.select(["a", "b"]).filter(list(map(meets_threshold, *texts)))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


_WEIGHTS = _mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | 1
_PERMUTATIONS = (_WEIGHTS >> 32).astype(np.uint32) | 1
