"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

HASH_BASE = 1_000_003
HASH_MODULUS = 2**61 - 1
INITIAL_SEARCH_LENGTH = 20


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence with its prefix hashes. Tokens already covered by a tile are marked."""

    def __init__(self, tokens: Sequence[int]):
        self.tokens = tokens
        self.marked = [False] * len(tokens)
        self._prefixes = list(
            accumulate(
                tokens,
                lambda acc, token: (acc * HASH_BASE + token) % HASH_MODULUS,
                initial=0,
            )
        )

    def free_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start index and hash of each window that contains no marked tokens."""
        shift = pow(HASH_BASE, length, HASH_MODULUS)
        unmarked_count = 0
        for end, marked in enumerate(self.marked, 1):
            unmarked_count = 0 if marked else unmarked_count + 1
            if unmarked_count >= length:
                yield end - length, (
                    self._prefixes[end] - self._prefixes[end - length] * shift
                ) % HASH_MODULUS

    def free_token(self, index: int) -> int | None:
        return (
            self.tokens[index]
            if 0 <= index < len(self.tokens) and not self.marked[index]
            else None
        )


def find_greedy_tiles(
    pattern_tokens: Sequence[int], text_tokens: Sequence[int], min_match: int
) -> list[Tile]:
    """Cover the pattern with non-overlapping substrings of the text, in any order.

    Repeatedly takes the longest match of at least ``min_match`` unmarked tokens as a tile. Ties are broken by the
    earliest start in the pattern, then by the earliest start in the text.
    """
    pattern = _TokenSequence(pattern_tokens)
    text = _TokenSequence(text_tokens)

    def is_unmarked_match(p: int, t: int) -> bool:
        token = pattern.free_token(p)
        return token is not None and token == text.free_token(t)

    def find_maximal_matches(min_length: int) -> Iterator[tuple[int, int, int]]:
        starts_by_hash = defaultdict(list)
        for p, window_hash in pattern.free_windows(min_length):
            starts_by_hash[window_hash].append(p)
        for t, window_hash in text.free_windows(min_length) if starts_by_hash else ():
            for p in starts_by_hash.get(window_hash, ()):
                if not is_unmarked_match(p - 1, t - 1):
                    length = 0
                    while is_unmarked_match(p + length, t + length):
                        length += 1
                    if length >= min_length:
                        yield -length, p, t

    tiles = []
    search_length = max(INITIAL_SEARCH_LENGTH, min_match)
    while True:
        heap = sorted(find_maximal_matches(search_length))
        while heap and not all(pattern.marked):
            neg_length, p, t = heapq.heappop(heap)
            length = -neg_length
            runs = [
                list(run)
                for is_match, run in groupby(
                    range(length),
                    lambda offset: is_unmarked_match(p + offset, t + offset),
                )
                if is_match
            ]
            if runs and len(runs[0]) == length:
                pattern.marked[p : p + length] = text.marked[t : t + length] = [
                    True
                ] * length
                tiles.append(Tile(p, t, length))
                continue
            for run in runs:
                if len(run) >= search_length:
                    heapq.heappush(heap, (-len(run), p + run[0], t + run[0]))
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)
