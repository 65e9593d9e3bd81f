"""Byte-pair encoding (BPE) merges for a single pre-token, using a hierarchical-bitmap priority queue."""

from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

_WORD_BITS = 240


class RankQueue:
    """Priority queue of merge positions, ordered by ascending rank and then from left to right.

    Each rank has a bucket of positions. One bit per rank marks non-empty buckets, and one summary bit per bitmap word
    marks non-zero words. Two find-first-set operations therefore locate the lowest queued rank, regardless of queue
    size. Lower ranks map to higher bits, so ``bit_length`` serves as find-first-set.
    """

    __slots__ = ("_buckets", "_places", "_summary", "_words")

    def __init__(self, n_ranks: int):
        n_words = n_ranks // _WORD_BITS + 1
        masks = [1 << bit for bit in range(max(_WORD_BITS, n_words))]
        self._words, self._summary = [0] * n_words, 0
        self._places = [[None] * _WORD_BITS for _ in range(n_words)]
        self._buckets = []
        for rank in range(n_ranks):
            word, bit = divmod(n_ranks - 1 - rank, _WORD_BITS)
            self._buckets.append(([], rank, word, masks[bit], masks[word]))
            self._places[word][bit] = self._buckets[rank]

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position. Safe to call while the queue is being drained."""
        positions, _, word, bit_mask, word_mask = self._buckets[rank]
        self._words[word] |= bit_mask
        self._summary |= word_mask
        heappush(positions, position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield ``(rank, position)`` in priority order until the queue is empty."""
        buckets_by_bit, words = self._places, self._words
        while (word := self._summary.bit_length() - 1) >= 0:
            positions, rank, _, bit_mask, word_mask = buckets_by_bit[word][
                words[word].bit_length() - 1
            ]
            position = heappop(positions)
            if not positions:
                words[word] = remaining_bits = words[word] ^ bit_mask
                if not remaining_bits:
                    self._summary ^= word_mask
            yield rank, position


def merge_bytes(
    pretoken: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """Encode a pre-token as token ids by repeatedly merging the lowest-ranked adjacent pair.

    Parts are stored as a linked list indexed by start position. A merge changes only the two adjacent pairs. Their
    stale queue entries are deleted lazily, by skipping them when popped.
    """
    size = len(pretoken)
    get_rank = ranks.get
    push = queue.push
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    pair_rank: list[int | None] = [None] * size
    for start in range(size - 1):
        pair_rank[start] = rank = get_rank(pretoken[start : start + 2])
        if rank is not None:
            push(rank, start)

    for queued_rank, start in queue.drain():
        if pair_rank[start] != queued_rank:
            continue
        middle = next_start[start]
        next_start[start] = end = next_start[middle]
        prev_start[end] = start
        pair_rank[middle] = None
        pair_rank[start] = rank = (
            get_rank(pretoken[start : next_start[end]]) if end < size else None
        )
        if rank is not None:
            push(rank, start)
        if start:
            left = prev_start[start]
            pair_rank[left] = rank = get_rank(pretoken[left:end])
            if rank is not None:
                push(rank, left)

    tokens, start = [], 0
    while start < size:
        tokens.append(ranks[pretoken[start : next_start[start]]])
        start = next_start[start]
    return tokens
