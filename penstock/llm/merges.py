"""Vectorised byte-pair merges over batches of words, using contiguous arrays of pair ranks."""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd

from penstock.llm.texts import sizes_to_offsets

# The "not found" index -1 cast to an unsigned rank, which sorts after every valid rank.
NO_MERGE = np.iinfo(np.uint32).max
NO_PART = -1
SHORT_WORD_PARTS = 64


def _encode_pair(left, right):
    """Pack two token ids into one integer, which is negative if either id is ``NO_PART``."""
    return left << 32 | right


class MergeTable:
    """Ranked BPE merges. Within a word, the lowest rank is applied first, leftmost on ties."""

    def __init__(self, merges: dict[tuple[int, int], int]) -> None:
        """``merges`` maps token id pairs, in rank order, to the id of the merged token."""
        self._pairs = pd.Index(
            [_encode_pair(left, right) for left, right in merges], dtype=np.int64
        )
        self._joined = np.array(list(merges.values()), np.int32)

    def apply(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word ``tokens[offsets[i]:offsets[i + 1]]``; return new tokens and offsets."""
        result = np.full_like(tokens, NO_PART)
        self._merge_short(tokens, offsets, result)
        long_words = np.flatnonzero(np.diff(offsets) > SHORT_WORD_PARTS)
        if len(long_words):
            pair_ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            for start, end in zip(offsets[long_words], offsets[long_words + 1]):
                result[start:end] = self._merge_long(
                    tokens[start:end].tolist(), pair_ranks
                )
        is_token = result != NO_PART
        return result[is_token], sizes_to_offsets(is_token)[offsets]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(
            _encode_pair(left.astype(np.int64), right)
        ).astype(np.uint32)

    def _merge_short(
        self, flat_ids: np.ndarray, offsets: np.ndarray, result: np.ndarray
    ) -> None:
        """Write the merged tokens of each short word to ``result``, starting at the word's offset.

        Words of equal length form the rows of two matrices: token ids, and the rank of the pair
        starting at each token. Each iteration merges the lowest-ranked pair in every row and
        recomputes the two adjacent ranks. The rows are then batched with words one token shorter.
        """
        lengths = np.diff(offsets)
        initial_ranks = self._ranks(flat_ids, np.roll(flat_ids, -1))
        initial_ranks[offsets[1:][lengths > 0] - 1] = NO_MERGE
        max_length = lengths[lengths <= SHORT_WORD_PARTS].max(initial=0)
        starts = np.empty(0, offsets.dtype)
        ids = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length), np.uint32)
        for length in range(max_length, 0, -1):
            columns = np.arange(length)
            new_starts = offsets[:-1][lengths == length]
            indices = new_starts[:, None] + columns
            starts = np.concatenate([starts, new_starts])
            ids = np.concatenate([ids, flat_ids[indices]])
            ranks = np.concatenate([ranks, initial_ranks[indices]])

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            done = min_ranks == NO_MERGE
            result[starts[done, None] + columns] = ids[done]

            keep_mask = (columns != pos[:, None]) & ~done[:, None]
            starts = starts[~done]
            pos = pos[~done]
            merged_ids = self._joined[min_ranks[~done]]
            ids, ranks = ids[keep_mask], ranks[keep_mask]
            flat_pos = np.arange(len(pos)) * (length - 1) + pos
            ids[flat_pos] = merged_ids
            stale = np.concatenate([flat_pos[pos > 0] - 1, flat_pos[pos < length - 2]])
            ranks[stale] = self._ranks(ids[stale], ids[stale + 1])
            ids = ids.reshape(len(pos), length - 1)
            ranks = ranks.reshape(len(pos), length - 1)

    def _merge_long(self, tokens: list[int], pair_ranks: dict[int, int]) -> list[int]:
        """Merge a long word with a heap to avoid quadratic scans, leaving ``NO_PART`` in gaps."""
        slots = [NO_PART, *tokens, NO_PART]
        prev_pos = list(range(-1, len(slots)))
        next_pos = list(range(1, len(slots) + 1))
        pairs = (_encode_pair(left, right) for left, right in pairwise(slots))
        heap = [
            (pair_ranks[pair], pos)
            for pos, pair in enumerate(pairs)
            if pair in pair_ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if pair_ranks.get(_encode_pair(slots[pos], slots[right])) != rank:
                continue
            slots[pos], slots[right] = int(self._joined[rank]), NO_PART
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (
                    pair := _encode_pair(slots[left], slots[next_pos[left]])
                ) in pair_ranks:
                    heapq.heappush(heap, (pair_ranks[pair], left))
        return slots[1:-1]
