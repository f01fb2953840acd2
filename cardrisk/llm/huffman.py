"""Canonical Huffman codes of bounded length, written and read by whole arrays.

The longest code has 16 bits (more only for alphabets that need it), so one look-up
of the next 16 bits gives a symbol and its length. A checkpoint every 256 symbols
keeps the bit offset; the stretches between them are decoded side by side.
"""

from __future__ import annotations

import numpy as np

STRIDE = 256
LIMIT = 16


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """The best code length of each symbol within ``LIMIT`` bits, by package-merge; 0 where the count is 0."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << LIMIT:
        raise ValueError(f"{len(used)} symbols don't fit codes of {LIMIT} bits")
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    n, level, picks = len(order), leaves, []
    for _ in range(LIMIT - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        place = np.argsort(both, kind="stable")
        picks.append(place < n)
        level = both[place]
    take, found = 2 * n - 2, np.zeros(n, np.uint8)
    for is_leaf in reversed(picks):
        own = int(np.count_nonzero(is_leaf[:take]))
        found[:own] += 1
        take = 2 * (take - own)
    found[:take] += 1
    lengths[order] = found
    return lengths


def codes(lengths: np.ndarray) -> np.ndarray:
    """Canonical codes: by length, then by symbol."""
    out, code, last = np.zeros(len(lengths), np.uint64), 0, 0
    for length in range(1, int(lengths.max(initial=0)) + 1):
        own = np.flatnonzero(lengths == length)
        code <<= length - last
        out[own] = code + np.arange(len(own), dtype=np.uint64)
        code, last = code + len(own), length
    return out


def encode(symbols: np.ndarray, lengths: np.ndarray, code: np.ndarray) -> tuple[bytes, np.ndarray]:
    """(bits, checkpoints): the symbols' codes one after the other, and the bit offset of every 256th."""
    if not len(symbols):
        return b"", np.empty(0, np.uint64)
    size = lengths[symbols].astype(np.uint64)
    ends = np.cumsum(size)
    at = ends - size
    word, off = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
    left = code[symbols] << (np.uint64(64) - size)
    words = np.zeros(int(word[-1]) + 2, np.uint64)
    # Codes don't overlap, so adding them sets their bits; every word has a code that begins in it.
    words[:-1] = np.add.reduceat(left >> off, np.flatnonzero(np.append(True, word[1:] != word[:-1])))
    over = np.flatnonzero(off + size > np.uint64(64))
    words[word[over] + 1] += left[over] << (np.uint64(64) - off[over])
    return words.astype(">u8").tobytes()[: (int(ends[-1]) + 7) // 8], at[::STRIDE]


def decode(bits: bytes, checkpoints: np.ndarray, count: int, lengths: np.ndarray) -> np.ndarray:
    """The ``count`` symbols of :func:`encode`, as unsigned 32-bit integers."""
    if not count:
        return np.empty(0, np.uint32)
    code, used = codes(lengths), np.flatnonzero(lengths)
    used = used[np.argsort(code[used] << (np.uint64(LIMIT) - lengths[used]), kind="stable")]
    share = np.left_shift(1, LIMIT - lengths[used].astype(np.int64))
    symbol = np.zeros(1 << LIMIT, np.uint32)
    length = np.zeros(1 << LIMIT, np.int64)
    symbol[: share.sum()] = np.repeat(used, share)
    length[: share.sum()] = np.repeat(lengths[used], share)
    data = np.frombuffer(bits + bytes(4), np.uint8).astype(np.uint32)
    ahead = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    at, last = checkpoints.astype(np.int64), len(ahead) - 1
    out = np.empty((STRIDE, len(at)), np.uint32)
    for step in range(STRIDE):
        found = ahead[np.minimum(at >> 3, last)] >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
        out[step] = symbol[found]
        at += length[found]
    return out.T.reshape(-1)[:count]
