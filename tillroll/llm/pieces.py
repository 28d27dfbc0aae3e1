"""SentencePiece BPE encoding and decoding on flat NumPy arrays.

The sentencepiece library is used only when loading the vocabulary. Each task flattens the distinct
words of a batch of texts into one symbol array. Each pass finds every word's best pair with a
segmented minimum, merges the leftmost such pair in all words at once, and compacts the array, until
no mergeable pair remains.
"""

import heapq
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.llm.batches import (
    lengths_to_offsets,
    find,
    strings_to_bytes,
    to_list_array,
    slice_batches,
    bytes_to_strings,
)
from tillroll.llm.texts import select_id_and_text

# A word needs about one pass per symbol. Words longer than this, such as a long run of one
# character, apply the same merges using a heap to avoid quadratic runtime.
LONG_WORD = 128

_SPACE = "▁"
_SYMBOL_BITS = 22
_NO_RANK = 1 << 30
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceModel:
    """A BPE model with byte fallback and no text normalisation other than a leading space.

    A symbol is a piece id or, for an out-of-vocabulary character, ``size`` plus its code point.
    """

    def __init__(self, path: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = processor.get_piece_size()
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_to_id = {
            processor.id_to_piece(id_).replace(_SPACE, " "): id_
            for id_ in range(self.size)
            if not any(check(id_) for check in special_token_checks)
        }
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        characters = sorted(
            (ord(piece), id_) for piece, id_ in piece_to_id.items() if len(piece) == 1
        )
        self.characters, self.character_ids = np.array(characters).T.copy()
        self._index_merges(
            piece_to_id, [processor.get_score(id_) for id_ in range(self.size)]
        )
        self._index_surfaces(piece_to_id, processor)
        probe = "  Two  spaces,\tﬁ Ⅷ \U0010fffd\n"
        if self.encode(pa.array([probe])).to_pylist() != [processor.encode(probe)]:
            raise ValueError(
                f"{path} is no BPE model with byte fallback that keeps text as it is"
            )

    def _index_merges(self, piece_to_id: dict[str, int], scores: list[float]) -> None:
        """Index every symbol pair that concatenates to a piece. Equal scores share a rank."""

        def to_symbol(text: str) -> int | None:
            return piece_to_id.get(
                text, self.size + ord(text) if len(text) == 1 else None
            )

        merges = []
        for piece, id_ in piece_to_id.items():
            for split_pos in range(1, len(piece)):
                left = to_symbol(piece[:split_pos])
                right = to_symbol(piece[split_pos:])
                if left is not None and right is not None:
                    merges.append((left << _SYMBOL_BITS | right, id_))
        self.pairs, self.merged = np.array(sorted(merges)).T.copy()
        self.ranks = np.unique(-np.array(scores), return_inverse=True)[1][self.merged]

    def _index_surfaces(self, piece_to_id: dict[str, int], processor) -> None:
        """Build the decoding table: the bytes of each id, then their start-of-text variants."""
        self.unknown_id = processor.unk_id()
        surfaces = [b""] * self.size
        for byte, id_ in enumerate(self.byte_ids):
            surfaces[id_] = bytes([byte])
        surfaces[self.unknown_id] = processor.decode([self.unknown_id]).encode()
        start_surfaces = surfaces.copy()
        for piece, id_ in piece_to_id.items():
            surfaces[id_], start_surfaces[id_] = (
                piece.encode(),
                piece.removeprefix(" ").encode(),
            )
        self.is_visible = np.array([bool(surface) for surface in surfaces])
        self.surfaces = pa.array(surfaces + start_surfaces, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = strings_to_bytes(pc.replace_substring(texts, _SPACE, " "))
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        # No piece has a space after a non-space character, so merges never cross that boundary.
        is_word_start = data == ord(" ")
        is_word_start[1:] &= data[:-1] != ord(" ")
        is_word_start[offsets[:-1][is_nonempty]] = True
        word_starts = np.flatnonzero(is_word_start)
        words = bytes_to_strings(
            data, np.append(word_starts, len(data))
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_starts, offsets)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown_id)
        is_visible = self.is_visible[ids]
        visible_offsets = lengths_to_offsets(is_visible)
        text_offsets = visible_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids = ids[is_visible]
        ids[text_offsets[:-1][np.diff(text_offsets) > 0]] += self.size
        data, byte_offsets = strings_to_bytes(self.surfaces.take(ids))
        # Split at control ids so that bytes on either side never combine into one character.
        split_points = np.union1d(text_offsets, visible_offsets[:-1][~is_visible])
        data, segment_offsets = strings_to_bytes(
            _replace_invalid_utf8(bytes_to_strings(data, byte_offsets[split_points]))
        )
        return bytes_to_strings(
            data, segment_offsets[np.searchsorted(split_points, text_offsets)]
        ).cast(pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        utf32_bytes = strings_to_bytes(words)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.int64)
        indices, is_piece = find(self.characters, code_points)
        symbols = np.where(
            is_piece, self.character_ids[indices], self.size + code_points
        )
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)

        is_long = lengths > LONG_WORD
        short_word_positions = np.flatnonzero(np.repeat(~is_long, lengths))
        self._merge_in_passes(symbols, short_word_positions, lengths[~is_long])
        for i in np.flatnonzero(is_long):
            self._merge_from_heap(symbols[offsets[i] : offsets[i + 1]])
        keep_mask = symbols >= 0
        return self._spell_unknown(
            symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]
        )

    def _merge_in_passes(
        self, symbols: np.ndarray, active: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges in place at the ``active`` positions, setting consumed symbols to -1."""
        if not len(active):
            return
        ranks, merged = self._merges(symbols[active], np.roll(symbols[active], -1))
        ranks[np.cumsum(lengths) - 1] = _NO_RANK
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < _NO_RANK
            pos = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[active[pos]], symbols[active[pos + 1]] = merged[pos], -1

            # Only the pairs on either side of a merged symbol change.
            ranks[pos] = _NO_RANK
            pos_with_prev = pos[pos > offsets[:-1][can_merge]]
            pos_with_next = pos[pos + 2 < offsets[1:][can_merge]]
            left = np.append(pos_with_prev - 1, pos_with_next)
            right = np.append(pos_with_prev, pos_with_next + 2)
            ranks[left], merged[left] = self._merges(
                symbols[active[left]], symbols[active[right]]
            )

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[pos + 1] = False
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            merged = merged[keep_mask]
            lengths = lengths[can_merge] - 1

    def _merge_from_heap(self, symbols: np.ndarray) -> None:
        """Apply merges to one word in place, in the same order: lowest rank, then leftmost."""
        n_symbols = len(symbols)
        prev_pos = list(range(-1, n_symbols))
        next_pos = list(range(1, n_symbols + 1))
        ranks, merged = (
            result.tolist() for result in self._merges(symbols, np.roll(symbols, -1))
        )
        ranks[-1] = _NO_RANK
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks))
        while heap and heap[0][0] < _NO_RANK:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            consumed_pos = next_pos[pos]
            symbols[pos], symbols[consumed_pos] = merged[pos], -1
            ranks[pos] = ranks[consumed_pos] = _NO_RANK
            next_pos[pos] = next_pos[consumed_pos]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < n_symbols:
                    result = self._merges(symbols[left], symbols[next_pos[left]])
                    ranks[left], merged[left] = map(int, result)
                    heapq.heappush(heap, (ranks[left], left))

    def _merges(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices, is_pair = find(self.pairs, left << _SYMBOL_BITS | right)
        return np.where(is_pair, self.ranks[indices], _NO_RANK), self.merged[indices]

    def _spell_unknown(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply byte fallback: replace out-of-vocabulary characters with their UTF-8 byte ids."""
        is_unknown = symbols >= self.size
        code_points = symbols[is_unknown] - self.size
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, token_counts).astype(np.int32)
        utf8_bytes = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[ids >= self.size] = self.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return to_list_array(ids, lengths_to_offsets(token_counts)[offsets])


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, without BOS or EOS.

    A null or empty text has no ids. When pairs have equal scores, the leftmost merges first. Rows
    are encoded without a shuffle and are not deduplicated.
    """
    return select_id_and_text(documents).mapInArrow(
        partial(_encode_batches, model), "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids`` with the decoded ``text``.

    A null list decodes to an empty string. Control ids are skipped, null or out-of-range ids decode
    as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    id_lists = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return id_lists.mapInArrow(
        partial(_decode_batches, model), "doc_id long, ids array<int>, text string"
    )


def _replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace each invalid UTF-8 byte with U+FFFD."""
    raw = texts.view(pa.large_binary())
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in raw.to_pylist())
        return pa.array([_ESCAPED_BYTE.sub("\ufffd", text) for text in escaped])


def _encode_batches(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": model.encode(batch["text"])}
        )


def _decode_batches(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids"):
        yield batch.append_column("text", model.decode(batch["ids"]))
