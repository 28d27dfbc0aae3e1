"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A text is assigned to the language whose tree compresses
it best (Teahan and Harper, "Using Compression-Based Language Models for Text Categorization",
2003). Escapes follow Moffat's method C with full exclusion. The trees are not updated during
scoring, so a text's code length is exact and independent of other texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    desc,
    lit,
    row_number,
    xxhash64,
)

from tillroll.llm.batches import find, strings_to_bytes, slice_batches
from tillroll.llm.texts import select_id_and_text, sanitize_text

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_LANGUAGES = 1_000

# Pads the context at the start of a text. This byte never occurs in UTF-8.
_PAD = 0xFF
_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for all contexts of one length.

    An n-gram is a context and its next byte, packed into an integer. For each context, ``totals``
    is its frequency and ``escapes`` is the number of distinct bytes that followed it. ``ruled_out``
    is the exclusion count: the total count of those bytes in the context that is one byte shorter.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    ruled_out: np.ndarray


class ContextTree:
    """One language's statistics for contexts of 0 to ``order`` bytes, from its longest n-grams."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            keys, inverse = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            sums = np.bincount(inverse, counts)
            contexts, starts, escapes = np.unique(
                keys >> 8, return_index=True, return_counts=True
            )
            parent_counts = np.ones(len(keys))
            if length:
                parent = self.levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _last_bytes(keys, length))
                ]
            totals = np.add.reduceat(sums, starts)
            excluded = np.add.reduceat(parent_counts, starts)
            self.levels.append(
                _ContextLevel(keys, sums, contexts, totals, escapes, excluded)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escape costs."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        uncoded = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            keys = _last_bytes(ngrams[uncoded], length + 1)
            node, has_context = find(level.contexts, keys >> 8)
            rows = uncoded[has_context]
            node = node[has_context]
            leaf, is_coded = find(level.grams, keys[has_context])
            count = np.where(is_coded, level.counts[leaf], level.escapes[node])
            total = level.totals[node] - excluded[rows] + level.escapes[node]
            bits[rows] += np.log2(total / count)
            excluded[rows] = level.ruled_out[node]
            uncoded = np.concatenate([uncoded[~has_context], rows[~is_coded]])
        bits[uncoded] += np.log2(256 - excluded[uncoded])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        non_empty = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            byte_costs = tree.code_lengths(unique)[inverse]
            bits[non_empty, column] = np.add.reduceat(byte_costs, offsets[non_empty])
        return bits


def train(
    labelled_df: DataFrame,
    order: int = 3,
    texts_per_language: int = 5_000,
    grams_per_language: int = 250_000,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    At most ``texts_per_language`` distinct, untruncated texts per language are sampled by hash.
    Each tree is pruned to its ``grams_per_language`` most frequent leaves to bound the size of the
    model sent to tasks; pruned bytes are coded through escapes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    sample_df = _sample_per_language(
        labelled_df.select("lang", sanitize_text().alias("text")), texts_per_language
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    top_ngrams = (
        sample_df.mapInArrow(
            partial(_count_ngrams, order), "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= grams_per_language)
        .drop("place")
        .toArrow()
    )
    trees = {}
    for language in sorted(top_ngrams["lang"].unique().to_pylist()):
        ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], language))
        trees[language] = ContextTree(
            ngrams["gram"].to_numpy(), ngrams["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (its probability) and ``bits_per_byte`` per row.

    Texts are scored in full, without a shuffle. Ties are broken by language name. Null texts and
    texts with no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Duplicate rows are scored independently.
    """
    texts_df = select_id_and_text(documents).withColumn(
        "has_letter", col("text").rlike(r"\p{L}")
    )
    if not model.trees:
        default_columns = lit(UNDETERMINED), lit(0.0), lit(None).cast("double")
        return texts_df.select("doc_id", *default_columns).toDF(
            "doc_id", "lang_pred", "score", "bits_per_byte"
        )
    return texts_df.mapInArrow(partial(_predict, model), _PREDICTION_SCHEMA)


def _sample_per_language(labelled_df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct texts per language.

    A hash filter at the scan keeps only slightly more texts than needed, limiting the shuffle.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not counts:
        return valid_df
    rates = create_map(
        *(lit(x) for lang, count in counts for x in (lang, 1.2 * size / count))
    )
    sample_window = Window.partitionBy("lang").orderBy("draw", "text")
    return (
        valid_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
        .filter(col("draw") <= rates[col("lang")])
        .distinct()
        .withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= size)
        .select("lang", "text")
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = np.unique(
                _extract_ngrams(texts, order)[0], return_counts=True
            )
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "gram": ngrams, "count": counts})


def _predict(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    langs = pa.array([*model.trees, UNDETERMINED])
    for batch in slice_batches(batches, "text"):
        bits = model.code_lengths(batch["text"])
        min_bits = bits.min(axis=1)
        probability = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        n_bytes = np.maximum(pc.binary_length(batch["text"]).to_numpy(), 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": langs.take(
                    np.where(has_letter, bits.argmin(axis=1), len(langs) - 1)
                ),
                "score": np.where(has_letter, probability, 0.0),
                "bits_per_byte": pa.array(min_bits / n_bytes, mask=~has_letter),
            }
        )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return packed n-grams (each byte and the ``order`` bytes before it) and per-text offsets."""
    data, offsets = strings_to_bytes(texts)
    starts = offsets[:-1][np.diff(offsets) > 0]
    packed = np.zeros((len(data), 8), np.uint8)
    for lag in range(order + 1):
        packed[:, lag] = data
        data = np.roll(data, 1)
        data[starts] = _PAD
    return packed.view("<i8").ravel(), offsets


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)
