"""Pack tokenised documents into training sequences with little padding.

Documents are split into pieces that fit in a sequence. Only the length histogram, at most
``capacity`` rows, is collected to plan the layout (see :mod:`tillroll.llm.cutting`). Spark then
ranks the pieces of each size, and a piece's rank determines its slot in the planned patterns.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from tokenizers import Encoding, Tokenizer

from tillroll.llm import cutting
from tillroll.llm.batches import (
    SLICE_SIZE,
    lengths_to_offsets,
    to_list_array,
    slice_batches,
    split_words,
)
from tillroll.llm.texts import select_id_and_text
from tillroll.storage.scratch import run_with_metrics, spool

CAPACITY = 2_048
# Pieces of each size are ranked in hash buckets to avoid skew when one size dominates.
MIN_BUCKETS = 32
ROWS_PER_BUCKET = 2_000_000
# A task clears its cache of encoded words once it exceeds this many entries.
WORD_CACHE_SIZE = 1_000_000

_WORDS_PER_CALL = 512
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and its end-of-document token id.

    Set ``by_words`` only if whitespace just separates words and is not encoded in the token ids.
    Each task then encodes every distinct word once, which is several times faster.
    """

    definition: str
    end_id: int
    by_words: bool = False

    @classmethod
    def read(cls, path: str, end_id: int, by_words: bool = False) -> "Vocabulary":
        """Read a tokenizer file on the driver, so executors do not need a copy."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_words)

    def greatest_id(self) -> int:
        """Return the largest token id.

        Parses the definition, since building a tokenizer here would retain tens of megabytes.
        """
        definition = json.loads(self.definition)
        entries = definition["model"]["vocab"]
        ids = entries.values() if isinstance(entries, dict) else range(len(entries))
        added_ids = (token["id"] for token in definition.get("added_tokens", []))
        return max([self.end_id, *ids, *added_ids])


def tokenize_and_split(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    id_type: str = "<u4",
) -> DataFrame:
    """Tokenise rows into pieces with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    Each text's tokens plus the end id are split into pieces of ``capacity`` ids and a remainder, so
    a document that fits in a sequence is never split. A null or empty text yields only the end id.
    Rows are not deduplicated. ``ids`` holds the bytes of a NumPy array of ``id_type``.
    """
    if vocabulary.greatest_id() > np.iinfo(id_type).max:
        raise ValueError(f"The vocabulary's ids do not fit {id_type}")
    return select_id_and_text(documents).mapInArrow(
        partial(_tokenize_and_split_batches, vocabulary, capacity, id_type),
        _PIECE_SCHEMA,
    )


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, max_sizes: int = 256
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    Pieces need ``doc_id``, ``start`` and ``length``; other columns are passed through. The plan
    uses at most ``max_sizes`` distinct sizes and rounds other lengths up to the next size. Pieces
    of the same size are ranked by hash and then by id, so the result does not depend on
    partitioning. Empty input returns no rows.
    """
    spooled, histogram = _store(pieces, capacity)
    return _assign_slots(
        spooled, histogram, cutting.plan_layout(histogram, capacity, max_sizes)
    )


def pack_tightly(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    max_sizes: int = 256,
    max_padding: float = 0.02,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Like :func:`pack`, but split pieces from :func:`tokenize_and_split` if they pack poorly.

    Many copies of a document just over half a sequence long would need nearly 50% padding. Nothing
    is split if the padding ratio is about ``max_padding`` or less; otherwise the pieces are read a
    second time. Only the ``columns`` of each final piece are stored and shuffled; they must include
    ``doc_id``, ``start`` and ``length``.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding must lie in [0, 1)")
    spooled, histogram = _store(pieces.select(*columns), capacity)
    layout, splits = cutting.plan_layout_with_splits(
        histogram, capacity, max_sizes, max_padding
    )
    if splits:
        spooled, histogram = _store(
            _split_pieces(pieces, splits).select(*columns), capacity
        )
    return _assign_slots(spooled, histogram, layout)


def build_sequences(
    packed: DataFrame, capacity: int = CAPACITY, id_type: str = "<u4", pad_id: int = 0
) -> DataFrame:
    """Build each sequence's padded ``ids``, with ``doc_ids`` and ``offsets`` for attention masks."""
    padding = np.array([pad_id], id_type).tobytes()
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            rpad(concatenated_ids, capacity * len(padding), lit(padding)).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _store(pieces: DataFrame, capacity: int) -> tuple[DataFrame, dict[int, int]]:
    """Spool the pieces as a ``piece`` struct column and return them with their length histogram."""
    pieces = pieces.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    length = col("piece.length")
    is_invalid = ~coalesce(length.between(1, capacity), lit(False))
    pieces, [n_invalid] = run_with_metrics(spool, pieces, count_if(is_invalid))
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length between 1 and {capacity}")
    return pieces, dict(pieces.groupBy(length).count().collect())


def _split_pieces(pieces: DataFrame, splits: dict[int, list[int]]) -> DataFrame:
    """Split each piece whose length is in ``splits`` into parts of the listed lengths.

    ``splits`` has fewer than ``capacity`` entries, so it is safe to broadcast.
    """
    split_lookup = [
        {"whole": length, "skip": int(part_offset), "part": part_length}
        for length, part_lengths in splits.items()
        for part_offset, part_length in zip(
            lengths_to_offsets(part_lengths), part_lengths
        )
    ]
    split_lookup = broadcast(
        pieces.sparkSession.createDataFrame(pa.Table.from_pylist(split_lookup))
    )
    piece = col("piece")
    part_offset = zeroifnull("skip")
    part_length = coalesce("part", "piece.length")
    bytes_per_id = expr("octet_length(piece.ids) DIV piece.length")
    ids = piece["ids"].substr(
        (part_offset * bytes_per_id + 1).cast("int"),
        (part_length * bytes_per_id).cast("int"),
    )
    part = piece.withField("start", piece["start"] + part_offset).withField(
        "length", part_length
    )
    return (
        pieces.select(struct("*").alias("piece"))
        .join(split_lookup, piece["length"] == col("whole"), "left")
        .select(part.withField("ids", ids).alias("piece"))
        .select("piece.*")
    )


def _assign_slots(
    pieces: DataFrame, histogram: dict[int, int], layout: cutting.Layout
) -> DataFrame:
    """Assign each spooled piece to a layout slot by its rank among pieces of the same size."""
    spark = pieces.sparkSession
    length = col("piece.length")
    n_pieces = sum(histogram.values())
    lengths = np.array(sorted(histogram), np.int64)
    size_lookup = pa.table({"length": lengths, "size": layout.size_of(lengths)})

    # Both broadcast tables are bounded by capacity and max_sizes, regardless of the piece count.
    sized = pieces.join(
        broadcast(spark.createDataFrame(size_lookup)), length == col("length")
    )
    assigned = (
        _rank_within_size(
            sized, max(MIN_BUCKETS, math.ceil(n_pieces / ROWS_PER_BUCKET))
        )
        .join(broadcast(spark.createDataFrame(_build_slot_ranges(*layout))), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        )
    )
    cumulative_window = (
        Window.partitionBy("sequence_id")
        .orderBy("piece.doc_id", "piece.start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return assigned.withColumn(
        "offset", F.sum(length).over(cumulative_window) - length
    ).select("piece.*", "sequence_id", "offset")


def _rank_within_size(pieces: DataFrame, n_buckets: int) -> DataFrame:
    """Rank the pieces of each ``size`` from 0, as bucket offset plus position within the bucket."""
    key_columns = ["piece.doc_id", "piece.start"]
    pieces = pieces.withColumn("lane", pmod(xxhash64(*key_columns), lit(n_buckets)))
    running_count = F.sum("count").over(Window.partitionBy("size").orderBy("lane"))
    bucket_offsets = (
        pieces.groupBy("size", "lane")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("size", "lane").orderBy(*key_columns)
    )
    return pieces.join(bucket_offsets.hint("merge"), ["size", "lane"]).select(
        "piece", "size", (col("before") + rank_in_bucket - 1).alias("rank")
    )


def _build_slot_ranges(sizes: np.ndarray, patterns: list[cutting.Pattern]) -> pa.Table:
    """Build a table of the rank range that fills the slots of each size in each pattern."""
    ranges = []
    next_rank = np.zeros(len(sizes), np.int64)
    next_sequence = 0
    for slot_counts, n_sequences in patterns:
        end_ranks = next_rank + slot_counts * n_sequences
        for i in np.flatnonzero(slot_counts):
            ranges.append(
                (sizes[i], next_rank[i], end_ranks[i], next_sequence, slot_counts[i])
            )
        next_rank = end_ranks
        next_sequence = next_sequence + n_sequences
    names = ["size", "first_rank", "end_rank", "first_sequence", "per_sequence"]
    return pa.table(list(np.array(ranges, np.int64).reshape(-1, len(names)).T), names)


class _Encoder:
    """A per-task tokenizer with a cache of token ids by word."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.by_words = vocabulary.by_words
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and each text's offsets into it."""
        if not self.by_words:
            id_lists = [
                np.array(self._encoding(text.as_py()).ids, np.uint32) for text in texts
            ]
            return np.concatenate(id_lists), lengths_to_offsets(
                [len(ids) for ids in id_lists]
            )
        if len(self.words) > WORD_CACHE_SIZE:
            self._forget()
        words, word_offsets = split_words(texts)
        n_cached = len(self.words)
        dict_encoded = pa.concat_arrays(
            [self.words, words.cast(pa.string())]
        ).dictionary_encode()
        self.words = dict_encoded.dictionary
        self.ids = pa.concat_arrays(
            [self.ids, self._encode_words(self.words[n_cached:])]
        )
        id_lists = self.ids.take(dict_encoded.indices[n_cached:])
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[word_offsets]

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _encoding(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in space-joined batches, then group the ids by word using token offsets."""
        ids = [np.empty(0, np.uint32)]
        token_counts = [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._encoding(
                " ".join(word_batch.to_numpy(zero_copy_only=False))
            )
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            word_starts = lengths_to_offsets(pc.utf8_length(word_batch).to_numpy() + 1)
            ids.append(np.array(encoding.ids, np.uint32))
            token_counts.append(np.diff(np.searchsorted(token_starts, word_starts)))
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(token_counts))
        )


def _tokenize_and_split_batches(
    vocabulary: Vocabulary,
    capacity: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_batches(batches, "text", 2 * SLICE_SIZE):
        encoder = encoder or _Encoder(vocabulary)
        ids, token_offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, token_offsets[1:], vocabulary.end_id).astype(id_type)
        doc_tokens = np.diff(token_offsets).astype(np.int64) + 1
        n_pieces = -(-doc_tokens // capacity)
        row_indices = np.repeat(np.arange(len(batch)), n_pieces)
        starts = (
            np.arange(len(row_indices)) - lengths_to_offsets(n_pieces)[row_indices]
        ) * capacity
        lengths = np.minimum(doc_tokens[row_indices] - starts, capacity)
        byte_offsets = pa.py_buffer(
            (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[row_indices],
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(row_indices),
                    [None, byte_offsets, pa.py_buffer(ids)],
                ),
            }
        )
