"""Task-side SentencePiece operations: chunk boundary states, transfer matrices, encoding and decoding.

The state at a chunk boundary is the piece that covers the character at that position. Given the states at both
boundaries, the best segmentation of a chunk is independent of the rest of the text:

- A unigram model maximises the sum of its piece scores, so each transfer matrix entry is the maximum such sum.
- A piece sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of its own
  text (Berglund and van der Merwe, 2023). An entry is therefore negative infinity unless the merges preserve
  both boundary pieces, and the only path with a finite score is the model's own segmentation.
"""

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from lendlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    list_offsets,
)
from lendlens.llm.words import WordEncoder, WordSequences

Span = tuple[int, int]

SPACE_MARKER = "▁"
# Appending this protobuf message to a serialised model disables its normaliser: no character map,
# no dummy prefix and no whitespace trimming.
DISABLE_NORMALISER_PROTO = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])
UNKNOWN_PENALTY = 10.0


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _split_before_spaces(texts: pa.Array) -> WordSequences:
    data, offsets = from_binary_array(texts, np.uint8)
    byte0, byte1, byte2 = SPACE_MARKER.encode()
    spaces = np.flatnonzero(
        (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[spaces[np.diff(spaces, prepend=-4) != 3]] = True
    boundaries = np.flatnonzero(is_boundary)
    return WordSequences.numbered(
        to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


class PieceModel:
    """A SentencePiece unigram or BPE model with byte fallback and no user-defined symbols."""

    def __init__(self, proto: bytes):
        self._processor = model = SentencePieceProcessor(model_proto=proto)
        self._verbatim = SentencePieceProcessor(
            model_proto=proto + DISABLE_NORMALISER_PROTO
        )
        self._by_merges = not _is_unigram(model)
        ids = list(range(model.vocab_size()))
        self._scores = np.array(model.get_score(ids))
        unknown_score = self._scores.min() - UNKNOWN_PENALTY

        self._ids: dict[str, int] = {}
        surfaces = []
        for piece_id, piece in enumerate(model.id_to_piece(ids)):
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._scores[piece_id] = (
                    0.0 if 0x80 <= surfaces[-1][0] < 0xC0 else unknown_score
                )
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece] = piece_id
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(
                "The model has no byte fallback, so it cannot encode every text."
            )
        self._surfaces = pa.array(surfaces)
        self._joinable = {
            first + second for piece in self._ids for first, second in pairwise(piece)
        }
        self._stays_in_words = not any(
            first != SPACE_MARKER == second for first, second in self._joinable
        )
        self._by_word = WordEncoder(self._encode_each)
        self.longest = max(map(len, self._ids))

    def normalize(self, text: str | None) -> str:
        """Apply the model's normalisation, which replaces each space with ``SPACE_MARKER``."""
        return self._processor.normalize(text or "")

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            self._verbatim.encode(texts, num_threads=1) if texts else [],
            pa.list_(pa.int32()),
        )

    def encode(self, normalized_texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode normalised texts of at most one chunk each, returning flat piece ids and per-text offsets."""
        if self._stays_in_words:
            return self._by_word.encode(
                _split_before_spaces(pa.array(normalized_texts, pa.string()))
            )
        id_lists = self._encode_each(normalized_texts)
        return id_lists.flatten().to_numpy(), list_offsets(id_lists)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids to text. Invalid UTF-8 becomes U+FFFD, and a null list decodes to null."""
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(ids.flatten()), list_offsets(ids)), b""
        )
        prefix = SPACE_MARKER if self.normalize("a").startswith(SPACE_MARKER) else ""
        texts = [
            (
                None
                if raw is None
                else raw.decode(errors="replace")
                .removeprefix(prefix)
                .replace(SPACE_MARKER, " ")
            )
            for raw in pc.if_else(ids.is_valid(), joined, None).to_pylist()
        ]
        return pa.array(texts, pa.string())

    def piece_ids(self, piece: str) -> list[int]:
        """Return the id of a piece, or the byte fallback ids of an out-of-vocabulary character."""
        return (
            [self._ids[piece]] if piece in self._ids else self._verbatim.encode(piece)
        )

    def states(self, text: str, boundary: int) -> list[Span]:
        """Return the spans of all pieces that could cover the character at ``boundary``.

        The start and end of the text each have a single empty state.
        """
        if boundary in (0, len(text)):
            return [(boundary, boundary)]
        return [
            (start, end)
            for start in range(max(boundary - self.longest + 1, 0), boundary + 1)
            for end in range(boundary + 1, min(start + self.longest, len(text)) + 1)
            if end - start == 1 or text[start:end] in self._ids
        ]

    def transfer(self, text: str, left: int, right: int) -> np.ndarray:
        """Return the best score from each state at ``left`` to each state at ``right``, up to an additive constant."""
        entry_states = self.states(text, left)
        exit_states = self.states(text, right)
        encode = cache(self._verbatim.encode)

        def score_path(first: Span, last: Span) -> float:
            ids = self.piece_ids(text[first[0] : first[1]]) + encode(
                text[first[1] : last[0]]
            )
            if self._by_merges and encode(
                text[first[0] : last[1]]
            ) != ids + self.piece_ids(text[last[0] : last[1]]):
                return -np.inf
            return self._scores[ids].sum()

        # Every path splits at a position that no piece can span, so the text between two such splits adds a constant.
        interior = range(
            max(end for _, end in entry_states),
            min(start for start, _ in exit_states) + 1,
        )
        first_split, last_split = (
            next(
                (
                    pos
                    for pos in positions
                    if text[pos - 1 : pos + 1] not in self._joinable
                ),
                None,
            )
            for positions in (interior, reversed(interior))
        )
        if first_split is None:
            return np.array(
                [
                    [score_path(first, last) for last in exit_states]
                    for first in entry_states
                ]
            )
        entry_scores = [
            score_path(first, (first_split, first_split)) for first in entry_states
        ]
        return np.add.outer(
            entry_scores,
            [score_path((last_split, last_split), last) for last in exit_states],
        )
