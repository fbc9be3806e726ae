"""SentencePiece BPE encoding and decoding, vectorised over all words in a block of texts.

The distinct words of a block are stored in one flat symbol array. Each round finds every word's
best pair with a segmented minimum, merges the leftmost such pair in all words at once, and compacts
the array. A word is finished when it has no mergeable pairs left. The token ids match those of the
``sentencepiece`` library, which is used only to load the model file.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from starcast.llm import arrays
from starcast.llm.tables import select_id_and_text

_SPACE = "▁"
_NO_PAIR = 2**30
_BLOCK_BYTES = 2**21
_BLOCK_IDS = 2**20
# Merging one pair per word per round is quadratic in word length, so longer words use a heap.
_MAX_ROUNDS = 96
_PROBE_TEXT = "  Thereafter, 12 Ａﬁ\tunbelievably\n naïve  tokenizations \U0001f9ff "


@dataclass(frozen=True)
class PieceModel:
    """Array-backed BPE vocabulary. A symbol is a piece id, or ``~code point`` if there is none."""

    begin_id: int
    end_id: int
    ranks: np.ndarray
    characters: np.ndarray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_pieces: np.ndarray
    neighbour_keys: np.ndarray
    surfaces: pa.Array
    opens_word: np.ndarray

    @staticmethod
    def load(path: str) -> "PieceModel":
        """Load a BPE model that has byte fallback, a dummy prefix and no other normalisation."""
        processor = SentencePieceProcessor(model_file=path)
        model = _build_piece_model(processor)
        ids, _ = model.encode(pa.array([_PROBE_TEXT]))
        if ids.tolist() != processor.encode(_PROBE_TEXT, add_bos=True, add_eos=True):
            raise ValueError(
                f"{path} is not an unnormalised BPE model with byte fallback."
            )
        return model

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, wrapping each text in BOS and EOS ids."""
        words, word_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        piece_ids, piece_offsets = self._encode_words(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        lengths = np.diff(piece_offsets)[word_indices]
        offsets = arrays.lengths_to_offsets(lengths)[word_offsets]
        text_bounds = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
        bos_eos_ids = np.tile([self.begin_id, self.end_id], len(texts))
        ids = np.insert(
            piece_ids[arrays.concat_ranges(piece_offsets[word_indices], lengths)],
            text_bounds,
            bos_eos_ids,
        )
        return ids, offsets + 2 * np.arange(len(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode flat token ids into texts, replacing each invalid UTF-8 byte with U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.opens_word):
            raise ValueError("An id is outside the vocabulary.")
        surface_ids = np.where(
            self._stray_bytes(ids, offsets), len(self.surfaces) - 1, ids
        )
        data, piece_offsets = arrays.flat_bytes(self.surfaces.take(surface_ids))
        text_offsets = piece_offsets[offsets]
        # Strip the dummy prefix: the leading space of each text's first non-empty piece.
        nonempty_starts = text_offsets[:-1][np.diff(text_offsets) > 0]
        prefix_positions = nonempty_starts[
            self.opens_word[
                ids[np.searchsorted(piece_offsets, nonempty_starts, "right") - 1]
            ]
        ]
        text_offsets -= np.searchsorted(prefix_positions, text_offsets)
        return arrays.strings_from_buffers(
            np.delete(data, prefix_positions), text_offsets
        ).cast(pa.string())

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points, offsets = arrays.flat_code_points(words)
        symbols = self.characters.take(code_points, mode="clip")
        symbols = np.where(symbols < 0, ~code_points.astype(np.int32), symbols)
        # Also split between characters that are never adjacent in a piece, as they cannot merge.
        is_word_start = np.ones(len(symbols), bool)
        is_word_start[1:] = (
            arrays.lookup_indices(
                _pair_key(symbols[:-1], symbols[1:]), self.neighbour_keys
            )
            < 0
        )
        is_word_start[offsets[:-1]] = True
        word_bounds = np.append(np.flatnonzero(is_word_start), len(symbols))
        starts = word_bounds[:-1]
        lengths = np.diff(word_bounds)

        keep_mask = np.ones(len(symbols), bool)
        is_short = lengths <= _MAX_ROUNDS
        self._merge_in_rounds(symbols, keep_mask, starts[is_short], lengths[is_short])
        for word_slice in map(slice, starts[~is_short], word_bounds[1:][~is_short]):
            self._merge_with_heap(symbols[word_slice], keep_mask[word_slice])

        # Fall back to byte pieces for out-of-vocabulary characters.
        data, _ = arrays.flat_bytes(words)
        char_offsets = arrays.character_offsets(data)
        token_counts = np.where(symbols < 0, np.diff(char_offsets), keep_mask)
        ids = np.repeat(symbols, token_counts)
        ids[ids < 0] = self.byte_ids[
            data[np.repeat(symbols < 0, np.diff(char_offsets))]
        ]
        return ids, arrays.lengths_to_offsets(token_counts)[offsets]

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        keep_mask: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Merge pairs in place, overwriting the left symbol and masking out the right one."""
        positions = arrays.concat_ranges(starts, lengths)
        merged_ids = self._merged(symbols[positions], np.roll(symbols[positions], -1))
        merged_ids[np.cumsum(lengths) - 1] = -1
        while len(positions):
            offsets = arrays.lengths_to_offsets(lengths)
            rank_position_keys = self.ranks[merged_ids] << 32 | np.arange(
                len(positions)
            )
            best_keys = np.minimum.reduceat(rank_position_keys, offsets[:-1])
            has_merge = best_keys >> 32 < _NO_PAIR
            left = best_keys[has_merge] & 0xFFFFFFFF
            symbols[positions[left]] = merged_ids[left]
            keep_mask[positions[left + 1]] = False

            # Only the pairs on either side of a merged symbol need to be recomputed.
            merged_ids[left] = -1
            next_pairs = left[left + 2 < offsets[1:][has_merge]]
            prev_pairs = left[left > offsets[:-1][has_merge]] - 1
            pair_left = np.append(next_pairs, prev_pairs)
            pair_right = np.append(next_pairs + 2, prev_pairs + 1)
            merged_ids[pair_left] = self._merged(
                symbols[positions[pair_left]], symbols[positions[pair_right]]
            )

            is_active = np.repeat(has_merge, lengths)
            is_active[left + 1] = False
            positions = positions[is_active]
            merged_ids = merged_ids[is_active]
            lengths = lengths[has_merge] - 1

    def _merge_with_heap(self, symbols: np.ndarray, keep_mask: np.ndarray) -> None:
        """Apply the same merges as ``_merge_in_rounds`` to one long word in O(n log n) time."""
        size = len(symbols)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 1))
        merge_cache, heap = {}, []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_index[left] < size:
                pair = symbols.item(left), symbols.item(next_index[left])
                if pair not in merge_cache:
                    merge_cache[pair] = self._merged(*np.array(pair)[:, None]).item()
                if (piece_id := merge_cache[pair]) >= 0:
                    end = next_index[next_index[left]]
                    heapq.heappush(
                        heap, (self.ranks.item(piece_id), left, end, piece_id)
                    )

        for position in range(size):
            push_candidate(position)
        while heap:
            _, left, end, piece_id = heapq.heappop(heap)
            right = next_index[left]
            if keep_mask[left] and right < size and next_index[right] == end:
                symbols[left], keep_mask[right] = piece_id, False
                next_index[left], prev_index[end] = end, left
                push_candidate(prev_index[left])
                push_candidate(left)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or -1 if there is none."""
        keys = _pair_key(left, right)
        indices = np.searchsorted(self.pair_keys[:-1], keys)
        return np.where(self.pair_keys[indices] == keys, self.pair_pieces[indices], -1)

    def _stray_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte pieces that are not part of a valid UTF-8 sequence."""
        byte_values = np.zeros(len(self.opens_word), np.uint8)
        byte_values[self.byte_ids] = np.arange(256)
        delimited = np.insert(byte_values[ids], offsets, 0)
        sanitised = (
            delimited.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace")
        )
        is_invalid = np.frombuffer(sanitised, np.uint8) != delimited
        return np.delete(is_invalid, offsets + np.arange(len(offsets)))


def encode(
    docs: DataFrame, model: PieceModel, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Encode each row as ``doc_id``, ``n_tokens`` and ``ids``, keeping duplicate and null doc ids.

    A null or empty text yields only the BOS and EOS ids. With ``packed``, the ids are serialised as
    little-endian unsigned 32-bit integers in one binary value, ready for a training shard. With
    ``decoded``, the round-trip decoded text is added in the same pass. Requires no shuffle.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches, _BLOCK_BYTES):
            ids, offsets = model.encode(block["text"])
            if packed:
                ids_column = arrays.strings_from_buffers(
                    ids.astype("<u4"), 4 * offsets, pa.large_binary()
                )
                ids_column = ids_column.cast(pa.binary())
            else:
                ids_column = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            columns = {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": ids_column,
            }
            if decoded:
                columns["decoded"] = model.decode(ids, offsets)
            yield pa.record_batch(columns)

    schema = f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return select_id_and_text(docs).mapInArrow(
        encode_blocks, schema + ", decoded string" * decoded
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode (``doc_id``, ``ids``) rows to (``doc_id``, ``text``). Nulls decode to empty text."""

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in arrays.blocks(
                batch, batch["ids"].value_lengths().to_numpy(), _BLOCK_IDS
            ):
                offsets = arrays.lengths_to_offsets(
                    block["ids"].value_lengths().to_numpy()
                )
                texts = model.decode(block["ids"].flatten().to_numpy(), offsets)
                yield pa.record_batch({"doc_id": block["doc_id"], "text": texts})

    ids = array_compact(coalesce("ids", array())).cast("array<int>")
    ids_df = encoded.select(col("doc_id").cast("long"), ids.alias("ids"))
    return ids_df.mapInArrow(decode_blocks, "doc_id long, text string")


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.asarray(left, np.int64) << 32 | right


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Add the dummy prefix and split before each run of spaces. Return words and text offsets."""
    data, offsets = arrays.flat_bytes(pc.replace_substring(texts, _SPACE, " "))
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + arrays.lengths_to_offsets(is_nonempty)
    is_space = data == ord(" ")
    is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
    is_boundary[offsets] = True
    word_bounds = np.flatnonzero(is_boundary)
    return arrays.strings_from_buffers(data, word_bounds), np.searchsorted(
        word_bounds, offsets
    )


def _build_piece_model(processor: SentencePieceProcessor) -> PieceModel:
    all_ids = range(processor.get_piece_size())
    special_checks = processor.is_control, processor.is_unknown, processor.is_byte
    vocab = {
        processor.id_to_piece(i): i
        for i in all_ids
        if not any(check(i) for check in special_checks)
    }
    if any(_SPACE in piece.lstrip(_SPACE) for piece in vocab):
        raise ValueError("Pieces that span several words are not supported.")
    surfaces = [processor.decode([i]).encode() for i in all_ids]
    vocab = {piece.replace(_SPACE, " "): i for piece, i in vocab.items()}
    byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    for value, i in enumerate(byte_ids):
        surfaces[i] = bytes([value])
    is_word_start = np.zeros(len(all_ids), bool)
    for piece, i in vocab.items():
        surfaces[i], is_word_start[i] = piece.encode(), piece.startswith(" ")

    code_point_to_id = {ord(piece): i for piece, i in vocab.items() if len(piece) == 1}
    characters = np.full(max(code_point_to_id) + 2, -1, np.int32)
    characters[list(code_point_to_id)] = list(code_point_to_id.values())
    splits = (
        (piece[:pos], piece[pos:]) for piece in vocab for pos in range(1, len(piece))
    )
    merges = np.array(
        sorted(
            (vocab[a], vocab[b], vocab[a + b])
            for a, b in splits
            if a in vocab and b in vocab
        )
    )
    char_bigrams = np.array(
        list({(vocab[a], vocab[b]) for piece in vocab for a, b in pairwise(piece)})
    )
    # Equal scores get equal ranks, so ties are broken by merging the leftmost pair first.
    _, ranks = np.unique(
        [-processor.get_score(i) for i in all_ids], return_inverse=True
    )
    return PieceModel(
        begin_id=processor.bos_id(),
        end_id=processor.eos_id(),
        ranks=np.append(ranks, _NO_PAIR),
        characters=characters,
        byte_ids=np.array(byte_ids, np.int32),
        pair_keys=_pair_key(merges[:, 0], merges[:, 1]),
        pair_pieces=merges[:, 2].astype(np.int32),
        neighbour_keys=_pair_key(*char_bigrams.T),
        surfaces=pa.array([*surfaces, "�".encode()], pa.large_binary()),
        opens_word=is_word_start,
    )
