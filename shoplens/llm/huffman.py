"""Canonical, length-limited Huffman coding of token ids, an array at a time."""

from __future__ import annotations

import numpy as np

MAX_LENGTH = 20
SEGMENT = 256


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """The code length of each id, at most ``limit`` bits, that encodes ``counts`` in the fewest bits.

    Package-merge: ``limit`` times over, the cheapest pairs of what was chosen
    before compete with the ids themselves.  Ids that never occur get length 0.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    merged, is_id, levels = weights, np.ones(len(weights), bool), []
    for _ in range(limit):
        levels.append(is_id)
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate((weights, pairs))
        rank = np.argsort(both, kind="stable")
        merged, is_id = both[rank], rank < len(weights)
    taken = 2 * len(order) - 2
    for is_id in reversed(levels):
        ids = int(is_id[:taken].sum())
        lengths[order[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


def _canonical(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in code order and the first bits of their codes, left-aligned in 32 bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.uint64(1) << (np.uint64(32) - lengths[order].astype(np.uint64))
    return order, np.cumsum(steps) - steps


class Encoder:
    """Writes ids as bits; the code follows from the lengths alone."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order, aligned = _canonical(lengths)
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = aligned >> (np.uint64(32) - lengths[order].astype(np.uint64))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits, padded to whole bytes, and the number of bits of each segment of 256 ids."""
        if not len(ids):
            return b"", np.empty(0, np.uint16)
        lengths, codes = self.lengths[ids], self.codes[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        words = np.zeros(int(ends[-1]) // 64 + 2, np.uint64)
        word, room = starts >> 6, 64 - (starts & 63) - lengths
        inside = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64),
                          codes >> np.maximum(-room, 0).astype(np.uint64))
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        words[word[first]] = np.add.reduceat(inside, first)
        split = np.flatnonzero(room < 0)  # at most one code runs into each next word
        words[word[split] + 1] += codes[split] << (64 + room[split]).astype(np.uint64)
        bits = np.diff(np.append(starts[::SEGMENT], ends[-1]))
        return words.astype(">u8").tobytes()[:(int(ends[-1]) + 7) // 8], bits.astype(np.uint16)


class Decoder:
    """Reads ids back by table: the next bits name the id and its length."""

    def __init__(self, lengths: np.ndarray):
        self.width = max(1, int(lengths.max(initial=1)))
        order, aligned = _canonical(lengths)
        spans = (1 << (self.width - lengths[order].astype(np.int64)))
        self.ids = np.zeros(1 << self.width, np.uint32)
        self.steps = np.ones(1 << self.width, np.int64)
        self.ids[:spans.sum()] = np.repeat(order, spans)
        self.steps[:spans.sum()] = np.repeat(lengths[order], spans)

    def decode(self, data: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of all segments, in order.

        ``offsets`` are the bit offsets where segments start in ``data`` and
        ``counts`` their numbers of ids.  All segments advance together, one id
        at a time, since none depends on another.
        """
        data = np.append(data, np.zeros(4, np.uint8)).astype(np.uint32)
        places = np.cumsum(counts) - counts
        order = np.argsort(-counts, kind="stable")
        at, places, counts = offsets[order].astype(np.int64), places[order], counts[order]
        out = np.empty(int(counts.sum()), np.uint32)
        for k in range(int(counts[0]) if len(counts) else 0):
            n = int(np.searchsorted(-counts, -k, side="left"))  # segments with more than k ids
            byte, bit = at[:n] >> 3, (at[:n] & 7).astype(np.uint32)
            window = (data[byte] << 24 | data[byte + 1] << 16 | data[byte + 2] << 8 | data[byte + 3]) << bit
            window >>= np.uint32(32 - self.width)
            out[places[:n] + k] = self.ids[window]
            at[:n] += self.steps[window]
        return out
