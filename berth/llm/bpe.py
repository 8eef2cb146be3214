"""Byte-level byte-pair encoding and decoding.

A text is cut into pre-tokens by a split pattern and each pre-token's bytes
are merged pair by pair, lowest merge rank first and leftmost among equals.
All new pre-tokens of a batch are merged together.  Their tokens form one
linked list in numpy arrays, and a queue keeps a bucket of list positions per
merge rank.  A two-level bitmap over the ranks names the next bucket by its
lowest set bit; the bucket's positions are merged at once, and those whose
pair has changed since they were queued are stale and skipped.  Neither many
short pre-tokens nor one of a million bytes needs more than a pass per rank.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: A single space between visible characters: no pre-token crosses its left side.
SEAM = re.compile(r"(?<=\S) (?=\S)")
BLANKS = re.compile(r"\s\s")
#: Ranks that share a leaf of the bitmap, as a power of two.
LEAF_BITS = 8
#: Encoded words kept per Python worker; a full cache is emptied.
CACHE_SIZE = 200_000
#: Characters encoded together, about.
SLICE = 6_000_000


class RankQueue:
    """Arrays of positions queued by merge rank; the lowest rank comes first."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.root = 0
        self.leaves: dict[int, int] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Queue every position under its rank."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:end])
                continue
            self.buckets[rank] = [positions[start:end]]
            leaf = rank >> LEAF_BITS
            self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & (1 << LEAF_BITS) - 1)
            self.root |= 1 << leaf

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and all its positions."""
        leaf = (self.root & -self.root).bit_length() - 1
        bits = self.leaves[leaf]
        rank = (leaf << LEAF_BITS) + (bits & -bits).bit_length() - 1
        self.leaves[leaf] = bits & bits - 1
        if not self.leaves[leaf]:
            self.root &= self.root - 1
        held = self.buckets.pop(rank)
        return rank, held[0] if len(held) == 1 else np.concatenate(held)


class BytePairCodec:
    """Encodes text to token ids and ids back to bytes with a table of merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.find = regex.compile(pattern).findall
        self.cache: dict[str | tuple[str], bytes] = {}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.size = max(self.tokens) + 1
        joins = sorted(
            (ranks[token[:cut]] * self.size + ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        self.pair_keys, self.pair_ranks = np.array([*joins, (1 << 62, -1)]).T.copy()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbouring tokens, -1 for those that never merge."""
        keys = left.astype(np.int64) * self.size + right
        found = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[found] == keys, self.pair_ranks[found], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each pre-token; none may be empty."""
        token = self.single[np.frombuffer(b"".join(pieces), np.uint8)].astype(np.int32)
        n = len(token)
        ends = np.cumsum([len(piece) for piece in pieces])
        #: Last token of its pre-token; it has no right neighbour to merge with.
        last = np.zeros(n + 1, bool)
        last[ends - 1] = True
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        live = np.ones(n, bool)
        pair = np.full(n + 1, -1, np.int32)
        pair[: n - 1] = np.where(last[: n - 1], -1, self.rank(token[:-1], token[1:]))
        queue = RankQueue()
        queue.push(pair[at := np.flatnonzero(pair >= 0).astype(np.int32)], at)
        while queue.root:
            rank, at = queue.pop()
            at = np.unique(at[pair[at] == rank]) if len(at) > 1 else at[pair[at] == rank]
            if not len(at):
                continue
            if len(at) > 1:
                at = self._leftmost(queue, rank, at, token, after)
            gone = after[at]
            end = after[gone]
            token[at], after[at], before[end] = rank, end, at
            last[at] = last[gone]
            live[gone] = False
            pair[gone] = -1
            left = before[at]
            left = left[left >= 0]
            near = np.concatenate([at, left[~last[left]]])
            inner = near[~last[near]]
            pair[at] = -1
            pair[inner] = self.rank(token[inner], token[after[inner]])
            inner = inner[pair[inner] >= 0]
            if len(inner):
                queue.push(pair[inner], inner)
        kept = np.flatnonzero(live)
        packed, bounds = token[kept].astype("<u4").tobytes(), (4 * np.searchsorted(kept, ends)).tolist()
        return [packed[start:end] for start, end in zip([0, *bounds], bounds)]

    def _leftmost(self, queue: RankQueue, rank: int, at: np.ndarray, token: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Positions of one rank that merge now; of overlapping pairs every second one drops out.

        Where a merged pair would first merge with the start of the next pair
        (a lower rank), that next pair is queued again and waits.
        """
        order = np.arange(len(at))
        chained = np.r_[False, after[at[:-1]] == at[1:]]
        start = np.maximum.accumulate(np.where(chained, 0, order))
        at = at[(order - start) % 2 == 0]
        touching = np.r_[False, after[after[at[:-1]]] == at[1:]]
        if touching.any():
            sooner = self.rank(np.full(len(at), rank), token[at])
            if (touching & (sooner >= 0) & (sooner < rank)).any():
                queue.push(np.full(touching.sum(), rank), at[touching])
                at = at[~touching]
        return at

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers.

        Texts are cut at single spaces, which the split pattern never matches
        across, and each word is encoded once with the space before it.  The
        first word of a text has none and is kept under its own key.  Words are
        cut twice, so that those of all texts are never held at once.
        """
        if len(self.cache) > CACHE_SIZE:
            self.cache.clear()
        new = set()
        for text in texts:
            first, *words = words_of(text)
            new.update(words)
            new.add((first,))
        self._learn([word for word in new if word not in self.cache])
        known, out = self.cache.__getitem__, []
        for text in texts:
            first, *words = words_of(text)
            out.append(known((first,)) + b"".join(map(known, words)))
        return out

    def _learn(self, words: list[str | tuple[str]]) -> None:
        """Put words into the cache."""
        found = [self.find(word[0] if isinstance(word, tuple) else " " + word) for word in words]
        pieces = list({piece for parts in found for piece in parts})
        packed = {}
        if pieces:
            packed = dict(zip(pieces, self.merge([piece.encode() for piece in pieces])))
        self.cache.update(zip(words, [b"".join([packed[piece] for piece in parts]) for parts in found]))

    def decode(self, packed: bytes) -> bytes:
        """Bytes that a run of packed ids stands for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def words_of(text: str) -> list[str]:
    """A text cut at its seams; without neighbouring blanks every space is one."""
    return SEAM.split(text) if BLANKS.search(text) else text.split(" ")


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks of a rank file: a line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", out: str = "encoded") -> DataFrame:
    """Add struct column ``out`` (ids binary, n_tokens, ids_sha256, decoded_sha256) to every row.

    ``ids`` holds little-endian unsigned 32-bit integers.  A null text counts
    as empty: no ids, and the digest of no bytes.  Every other column and
    every repeated row stays as it is.  ``decoded_sha256`` is the digest of
    the text decoded from the ids again.  The rank table, about a megabyte, is
    broadcast.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("ids binary, n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = BytePairCodec(table.value)
        for texts in batches:
            size = texts.str.len().fillna(0).cumsum() // SLICE
            for _, some in texts.groupby(size):
                ids = codec.encode([value or "" for value in some])
                yield pd.DataFrame(
                    {
                        "ids": ids,
                        "n_tokens": [len(packed) // 4 for packed in ids],
                        "ids_sha256": [hashlib.sha256(packed).hexdigest() for packed in ids],
                        "decoded_sha256": [hashlib.sha256(codec.decode(packed)).hexdigest() for packed in ids],
                    }
                )

    return docs.withColumn(out, encode(F.col(text)))
