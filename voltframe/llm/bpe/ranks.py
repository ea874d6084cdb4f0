"""Byte-level BPE vocabularies, which map each byte string to a rank that is both its token ID and its merge priority."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

from voltframe.task_files import open_stream

# Vocabularies are broadcast to every executor. The largest public ones have a quarter of this many tokens.
MAX_TOKENS = 1 << 20

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Load ranks from a .tiktoken file, where each line holds a Base64-encoded token and its rank."""
    with open_stream(path) as file:
        lines = [line.split() for line in file.read().splitlines() if line.strip()]
    return {b64decode(token): int(rank) for token, rank in lines}


def validate_ranks(ranks: Ranks) -> None:
    """Raise ValueError unless the vocabulary covers all 256 bytes and its ranks are unique and in range."""
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary has a token for each of the 256 bytes"
        )
    if (
        len(set(ranks.values())) < len(ranks)
        or min(ranks.values()) < 0
        or max(ranks.values()) >= MAX_TOKENS
    ):
        raise ValueError(f"ranks must be distinct numbers from 0 to {MAX_TOKENS - 1}")


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one pre-token: return its ID if it is in the vocabulary, otherwise merge adjacent pairs until none apply.

    The lowest-ranked pair is merged first, with ties going to the leftmost. Candidate pairs are kept in a heap, so a
    word of n bytes takes O(n log n) time.
    """
    get_rank, size = ranks.get, len(word)
    if (word_rank := get_rank(word)) is not None:
        return [word_rank]
    # For each byte offset: the end of the token starting there (0 if none does), and the start of the previous token.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in zip(range(size), ends) if end]
