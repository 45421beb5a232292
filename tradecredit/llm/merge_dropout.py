"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding.

Encoding starts from single characters. Every adjacent pair that forms a piece is added to a
priority queue, ordered by best score and then leftmost position. A hash of the seed, document,
position and pair decides whether each merge is dropped. Segmentation is therefore randomized but
deterministic across runs, partitionings and task retries.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from tradecredit.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    splitmix64,
    splitmix64_scalar,
    owners,
)
from tradecredit.llm.batches import Columns, with_computed_columns

SPACE_MARKER = "▁"

_NO_PIECE, _ABSORBED = -1, -2
_NO_MERGE_RANK = np.iinfo(np.int32).max
_TABLE_WIDTHS = (4, 8, 12, 16, 32, 64)


class PieceVocabulary:
    """The pieces and merges of a SentencePiece BPE model with byte fallback.

    The model must not normalize text, because normalization is not reversible.
    """

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        self.prefix = " " if model.normalize("a") == f"{SPACE_MARKER}a" else ""
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        probe = "Ａ  ﬁ "
        normalizes = (
            model.normalize(probe).replace(SPACE_MARKER, " ") != self.prefix + probe
        )
        if normalizes or model.unk_id() in self.byte_ids:
            raise ValueError(f"{model_file} normalizes text or has no byte fallback")

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self.size = len(model)
        ids = {
            model.id_to_piece(id_).replace(SPACE_MARKER, " "): id_
            for id_ in range(self.size)
            if not any(check(id_) for check in special_checks)
        }
        bytes_by_id = {id_: piece.encode() for piece, id_ in ids.items()}
        bytes_by_id |= {id_: bytes([byte]) for byte, id_ in enumerate(self.byte_ids)}
        self.spellings = pa.array(
            [bytes_by_id.get(id_, b"") for id_ in range(self.size)]
        )

        self.character_ids = np.full(0x110000, _NO_PIECE, np.int32)
        for piece in filter(lambda piece: len(piece) == 1, ids):
            self.character_ids[ord(piece)] = ids[piece]
        merges = {
            self.pair(ids[piece[:split]], ids[piece[split:]]): id_
            for piece, id_ in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.merges = pd.Index(list(merges), np.int64)
        self.merged_ids = np.array(list(merges.values()), np.int32)
        scores = [-model.get_score(id_) for id_ in merges.values()]
        # Append a sentinel rank for index -1, which the lookup returns for a pair with no merge.
        self.ranks = np.r_[
            np.unique(scores, return_inverse=True)[1], _NO_MERGE_RANK
        ].astype(np.int32)
        bigrams = {
            bigram
            for piece in ids
            for bigram in zip(piece, piece[1:])
            if set(bigram) <= ids.keys()
        }
        self.neighbours = pd.Index(
            sorted(self.pair(ids[a], ids[b]) for a, b in bigrams), np.int64
        )

    def pair(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        """Pack two piece ids into one integer key. Either id may be ``_NO_PIECE``."""
        return (left + 1) * np.int64(self.size + 1) + right + 1

    @cached_property
    def merge_of(self) -> dict[tuple[int, int], tuple[int, int, int]]:
        """Map each mergeable pair of ids to its (rank, merge index, merged piece id)."""
        pairs = zip(
            *(np.array(np.divmod(self.merges.to_numpy(), self.size + 1)) - 1).tolist()
        )
        merge_indices = range(len(self.merges))
        return dict(
            zip(
                pairs, zip(self.ranks.tolist(), merge_indices, self.merged_ids.tolist())
            )
        )


@dataclass
class _SymbolBuffer:
    """Symbols merged in place. A merged piece is stored at the position of its first character."""

    vocabulary: PieceVocabulary
    ids: np.ndarray
    keys: np.ndarray
    dropout: float

    def skips(self, places: np.ndarray, merge_indices: np.ndarray) -> np.ndarray:
        """Return a mask of the merges that the keyed hash drops at the given positions."""
        draws = splitmix64(self.keys[places] ^ merge_indices << 32) >> np.uint64(32)
        return draws < np.uint64(self.dropout * 2**32)

    def candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge index for the pieces at each pair of positions, or -1 if none."""
        pairs = self.vocabulary.pair(self.ids[left], self.ids[right])
        return self.vocabulary.merges.get_indexer(pairs)

    def merge_short_runs(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> None:
        """Merge many runs at once. Each run's queue is a table row, popped once per pass."""
        run = owners(pair_offsets := lengths_to_offsets(ends - starts - 1))
        column = np.arange(len(run)) - pair_offsets[run]
        queues = np.full((len(starts), width), _NO_MERGE_RANK, np.int32)
        merge_by_cell = np.empty(queues.size, np.int64)
        next_pos = np.tile(np.arange(1, width + 1, dtype=np.int8), len(starts))
        prev_pos = next_pos - 2

        def enqueue(run: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            cell, run_start = run * width + left, starts[run]
            merge_by_cell[cell] = merge_indices = self.candidates(
                run_start + left, run_start + right
            )
            queues.ravel()[cell] = self.vocabulary.ranks[merge_indices]

        enqueue(run, column, column + 1)
        active = np.arange(len(starts))
        while len(active):
            left = queues[active].argmin(axis=1)
            pending = np.flatnonzero(
                queues.ravel()[active * width + left] != _NO_MERGE_RANK
            )
            active, left = active[pending], left[pending]
            cell = active * width + left
            queues.ravel()[cell] = _NO_MERGE_RANK
            accepted = np.flatnonzero(
                ~self.skips(starts[active] + left, merge_by_cell[cell])
            )
            run, left, cell = active[accepted], left[accepted], cell[accepted]
            row_offset, run_start, right = run * width, starts[run], next_pos[cell]
            self.ids[run_start + left] = self.vocabulary.merged_ids[merge_by_cell[cell]]
            self.ids[run_start + right] = _ABSORBED
            queues.ravel()[row_offset + right] = _NO_MERGE_RANK
            next_pos[cell] = successor = next_pos[row_offset + right]
            in_bounds = np.flatnonzero(run_start + successor < ends[run])
            prev_pos[row_offset[in_bounds] + successor[in_bounds]] = left[in_bounds]
            enqueue(run[in_bounds], left[in_bounds], successor[in_bounds])
            in_bounds = np.flatnonzero(left)
            enqueue(run[in_bounds], prev_pos[cell[in_bounds]], left[in_bounds])

    def merge_long_run(self, start: int, end: int) -> None:
        """Merge one long run using a heap, since scanning a wide row for every pop is quadratic."""
        merge_by_pair, heap = self.vocabulary.merge_of, []
        ids = [*self.ids[start:end].tolist(), _NO_PIECE]
        keys = self.keys[start:end].tolist()
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def enqueue(left: int) -> None:
            if merge := merge_by_pair.get((ids[left], ids[next_pos[left]])):
                heapq.heappush(heap, (merge[0], left, merge))

        for left in range(end - start):
            enqueue(left)
        while heap:
            _, left, merge = heapq.heappop(heap)
            right, (_, merge_index, merged_id) = next_pos[left], merge
            is_stale = merge_by_pair.get((ids[left], ids[right])) is not merge
            if is_stale or splitmix64_scalar(
                keys[left] ^ merge_index << 32
            ) >> 32 < int(self.dropout * 2**32):
                continue
            ids[left], ids[right] = merged_id, _ABSORBED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            enqueue(left)
            if left:
                enqueue(prev_pos[left])
        self.ids[start:end] = ids[:-1]


def with_piece_ids(
    docs: DataFrame, vocabulary: PieceVocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``ids``, the piece ids of ``text``. A null or empty text gives an empty array.

    The hash is keyed by ``seed`` and ``doc_id``, so duplicate rows are segmented identically and
    the same text under another id is segmented independently. Use a new seed for each epoch.
    Without dropout the ids match SentencePiece's, except that a literal space marker in the text
    is encoded as bytes so that it survives a round trip.
    """
    return _with_encoding(docs, vocabulary, dropout, seed, decode=False)


def with_round_trip(
    docs: DataFrame, vocabulary: PieceVocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Apply ``with_piece_ids`` and ``with_decoded_text`` in one step, using one Python worker."""
    return _with_encoding(docs, vocabulary, dropout, seed, decode=True)


def with_decoded_text(rows: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``. A null or empty array gives an empty string.

    Control pieces and null ids produce no text, invalid UTF-8 is replaced with U+FFFD, and an
    out-of-vocabulary id raises an error.
    """
    vocabulary_bc = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(ids: pa.Array) -> Columns:
        return {"decoded": _decode(vocabulary_bc.value, ids)}

    return with_computed_columns(rows, "decoded string", decode, "ids")


def _with_encoding(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    dropout: float,
    seed: int,
    decode: bool,
) -> DataFrame:
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout is a probability, not {dropout}")
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array, keys: pa.Array) -> Columns:
        ids = _encode(vocabulary_bc.value, texts, keys.to_numpy(), dropout)
        return (
            {"ids": ids, "decoded": _decode(vocabulary_bc.value, ids)}
            if decode
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    hash_key = xxhash64(lit(seed).cast("long"), "doc_id")
    return with_computed_columns(docs, schema, encode, "text", hash_key)


def _decode(vocabulary: PieceVocabulary, ids: pa.Array) -> list[str]:
    data, piece_offsets = flatten_bytes(vocabulary.spellings.take(ids.flatten()))
    text_offsets = piece_offsets[
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ]
    texts = (
        chunk.tobytes().decode(errors="replace")
        for chunk in np.split(data, text_offsets[1:-1])
    )
    return [text.removeprefix(vocabulary.prefix) for text in texts]


def _encode(
    vocabulary: PieceVocabulary, texts: pa.Array, keys: np.ndarray, dropout: float
) -> pa.Array:
    prefixed = [vocabulary.prefix + text if text else "" for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.array([len(text) for text in prefixed]))
    code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
    position_keys = np.repeat(keys - offsets[:-1], np.diff(offsets)) + np.arange(
        len(code_points)
    )
    symbols = _SymbolBuffer(
        vocabulary, vocabulary.character_ids[code_points], position_keys, dropout
    )

    # Split into independent runs: no merge can span two characters never adjacent in any piece.
    is_boundary = np.ones(len(code_points) + 1, bool)
    pairs = vocabulary.pair(symbols.ids[:-1], symbols.ids[1:])
    is_boundary[1:-1] = vocabulary.neighbours.get_indexer(pairs) < 0
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    ends = boundaries[1:]
    lengths = np.diff(boundaries)
    for prev_width, width in zip((1, *_TABLE_WIDTHS), _TABLE_WIDTHS):
        run_indices = np.flatnonzero((lengths > prev_width) & (lengths <= width))
        symbols.merge_short_runs(starts[run_indices], ends[run_indices], width)
    is_long = lengths > _TABLE_WIDTHS[-1]
    for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
        symbols.merge_long_run(start, end)

    positions = np.flatnonzero(symbols.ids != _ABSORBED)
    ids = symbols.ids[positions]
    offsets = np.searchsorted(positions, offsets)
    oov_code_points = code_points[positions[ids == _NO_PIECE]]
    token_counts = np.ones(len(ids), np.int64)
    token_counts[ids == _NO_PIECE] += np.searchsorted(
        [0x80, 0x800, 0x10000], oov_code_points, "right"
    )
    ids = np.repeat(ids, token_counts)
    fallback_bytes = oov_code_points.tobytes().decode("utf-32-le").encode()
    ids[ids == _NO_PIECE] = vocabulary.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
    return list_array(ids, lengths_to_offsets(token_counts)[offsets])
