"""An adaptive context-mixing range coder for token ids.

Ids are cut into blocks of 4,096 that are coded alone: every block starts with
an empty model and carries a checksum.  Three predictions meet at each id: the
id that last followed the two ids before it (order 2), the one that last
followed the id before it (order 1), and the counts of the ids of the block so
far (order 0), with an escape to plain 16-bit ids.  How far each is trusted is
learnt per block from how often it was right at the same confidence.  The
mixed prediction drives a range coder with 16-bit output words.

All blocks of a buffer move in step, so each operation is one numpy call over
the blocks, for coding as for decoding.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 4096
MAGIC = b"IDS1"
#: Ids after which the order-0 counts are brought up to date.
REFRESH = [16, 48, 128, 256, 512, 1024, 1536, 2048, 3072]

_WORD = np.uint64(16)
_LOW = np.uint64(32)
_TOP = np.uint64(48)
_MASK = np.uint64((1 << 32) - 1)
_TABLE = 1 << 12
_SURE = np.int32(1 << 16)


class _Model:
    """Predictions for ``n`` blocks; ``seen`` holds their ids so far, one row per block."""

    def __init__(self, n: int, seen: np.ndarray):
        self.rows, self.seen = np.arange(n), seen
        self.two, self.one = np.zeros(n * _TABLE, np.int32), np.zeros(n * _TABLE, np.int32)
        self.trust = np.tile(np.array([4, 4, 4, 16], np.int64), (n * 16, 1))
        self.before, self.last = np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.base = self.rows * _TABLE
        self.refresh(0)

    def keep(self, n: int) -> None:
        """Go on with the first ``n`` blocks."""
        self.rows, self.base = self.rows[:n], self.base[:n]
        self.before, self.last = self.before[:n], self.last[:n]

    def refresh(self, t: int) -> None:
        """Count the first ``t`` ids of every block for order 0."""
        n = len(self.rows)
        self.total = max(t, 1)
        keys = np.sort((self.rows[:, None] << 16 | self.seen[:n, :t]).ravel())
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        self.keys, self.below = np.append(keys[first], n << 16), np.append(first, len(keys))

    def predict(self) -> None:
        self.at_two = self.base + ((self.before * 40503 ^ self.last * 2654435) >> 4 & _TABLE - 1)
        self.at_one = self.base + (self.last * 40503 >> 4 & _TABLE - 1)
        self.guess_two, self.guess_one = self.two[self.at_two], self.one[self.at_one]
        self.state = self.rows * 16 + (self.guess_two >> 16) * 4 + (self.guess_one >> 16)
        self.odds = self.trust[self.state]
        self.ends = np.cumsum(self.odds, axis=1)

    def update(self, ids: np.ndarray, choice: np.ndarray) -> None:
        self.trust[self.state, choice] += 8
        for table, at, guess in ((self.two, self.at_two, self.guess_two), (self.one, self.at_one, self.guess_one)):
            right = (guess & 0xFFFF) == ids
            sure = guess >= _SURE
            table[at] = np.where(right, np.minimum(guess + _SURE, 3 * _SURE + (guess & 0xFFFF)),
                                 np.where(sure, guess - _SURE, ids))
        self.before, self.last = self.last, ids


def _encode_blocks(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code the rows of ``ids``, whose ``sizes`` don't rise; returns the words and their number per row."""
    n = len(ids)
    words = np.zeros((n, 2 * ids.shape[1] + 4), np.uint32)
    used = np.ones(n, np.int64)  # word 0 takes no carry: the coded value stays below one
    low, width = np.zeros(n, np.uint64), np.full(n, (1 << 48) - 1, np.uint64)
    model = _Model(n, ids)

    def code(m: int, below: np.ndarray, share: np.ndarray, total: np.ndarray) -> None:
        part = width[:m] // total.astype(np.uint64)
        low[:m] += part * below.astype(np.uint64)
        width[:m] = part * share.astype(np.uint64)
        over = np.flatnonzero(low[:m] >> _TOP)
        if len(over):
            words[over, used[over] - 1] += 1
            low[over] &= np.uint64((1 << 48) - 1)
        short = np.flatnonzero(width[:m] <= _MASK)
        words[short, used[short]] = low[short] >> _LOW
        used[short] += 1
        low[short] = (low[short] & _MASK) << _WORD
        width[short] <<= _WORD

    m = n
    for t in range(ids.shape[1]):
        if sizes[m - 1] <= t:
            m = int(np.searchsorted(-sizes, -t, "left"))
            model.keep(m)
        if t in REFRESH:
            model.refresh(t)
        now = ids[:m, t]
        model.predict()
        key = model.rows << 16 | now
        at = np.searchsorted(model.keys, key)
        known = model.keys[at] == key
        choice = np.where((model.guess_two & 0xFFFF) == now, 0, np.where(
            (model.guess_one & 0xFFFF) == now, 1, np.where(known, 2, 3)))
        share = model.odds[model.rows, choice]
        code(m, model.ends[model.rows, choice] - share, share, model.ends[:, 3])
        counted, escaped = choice == 2, choice == 3
        below = np.where(counted, model.below[at] - model.rows * model.total, np.where(escaped, now, 0))
        share = np.where(counted, model.below[np.minimum(at + 1, len(model.below) - 1)] - model.below[at], 1)
        code(m, below, share, np.where(counted, model.total, np.where(escaped, 1 << 16, 1)))
        model.update(now, choice)
    for _ in range(3):
        words[np.arange(n), used] = low >> _LOW
        used += 1
        low = (low & _MASK) << _WORD
    while (words > 0xFFFF).any():  # carries
        words[:, :-1] += words[:, 1:] >> 16
        words[:, 1:] &= 0xFFFF
    return words[:, 1:].astype("<u2"), used - 1


def _decode_blocks(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of blocks coded by :func:`_encode_blocks`; rows of ``words`` are padded with zeros."""
    n = len(sizes)
    ids = np.zeros((n, int(sizes.max())), np.int64)
    words = np.pad(words.astype(np.uint64), ((0, 0), (0, 3)))
    value = words[:, 0] << _LOW | words[:, 1] << _WORD | words[:, 2]
    used, width = np.full(n, 3), np.full(n, (1 << 48) - 1, np.uint64)
    model = _Model(n, ids)

    def move(m: int, part: np.ndarray, below: np.ndarray, share: np.ndarray) -> None:
        value[:m] -= part * below.astype(np.uint64)
        width[:m] = part * share.astype(np.uint64)
        short = np.flatnonzero(width[:m] <= _MASK)
        value[short] = value[short] << _WORD | words[short, np.minimum(used[short], words.shape[1] - 1)]
        used[short] += 1
        width[short] <<= _WORD

    m = n
    for t in range(ids.shape[1]):
        if sizes[m - 1] <= t:
            m = int(np.searchsorted(-sizes, -t, "left"))
            model.keep(m)
        if t in REFRESH:
            model.refresh(t)
        model.predict()
        part = width[:m] // model.ends[:, 3].astype(np.uint64)
        found = np.minimum(value[:m] // part, model.ends[:, 3].astype(np.uint64) - np.uint64(1)).astype(np.int64)
        choice = (found[:, None] >= model.ends).sum(axis=1)
        share = model.odds[model.rows, choice]
        move(m, part, model.ends[model.rows, choice] - share, share)
        counted, escaped = choice == 2, choice == 3
        total = np.where(counted, model.total, np.where(escaped, 1 << 16, 1)).astype(np.uint64)
        part = width[:m] // total
        found = np.minimum(value[:m] // part, total - np.uint64(1)).astype(np.int64)
        start = model.rows * model.total
        at = np.searchsorted(model.below, start + np.where(counted, found, 0), "right") - 1
        below = np.where(counted, model.below[at] - start, np.where(escaped, found, 0))
        share = np.where(counted, model.below[np.minimum(at + 1, len(model.below) - 1)] - model.below[at], 1)
        move(m, part, below, share)
        now = np.where(counted, model.keys[at] & 0xFFFF, np.where(escaped, found, np.where(
            choice == 0, model.guess_two, model.guess_one) & 0xFFFF))
        ids[:m, t] = now
        model.update(now, choice)
    return ids


def encode_ids(ids: np.ndarray) -> bytes:
    """A file of blocks: magic, number of ids, then per block its number of words and checksum, then the words."""
    if len(ids) and ids.max() > 0xFFFF:
        raise ValueError("ids must be below 65,536")
    count = -(-len(ids) // BLOCK)
    grid = np.zeros((count, min(BLOCK, len(ids))), np.int64)
    grid.ravel()[:len(ids)] = ids
    sizes = np.full(count, BLOCK)
    sizes[-1:] = len(ids) - BLOCK * (count - 1)
    sums = [zlib.crc32(row[:size].astype("<u2").tobytes()) for row, size in zip(grid, sizes)]
    words, used = _encode_blocks(grid, sizes) if count else (np.zeros((0, 0), "<u2"), np.zeros(0))
    head = np.array([len(ids), *used, *sums], "<u4")
    return b"".join([MAGIC, head.tobytes(), *(row[:k].tobytes() for row, k in zip(words, used))])


def decode_ids(data: bytes) -> np.ndarray:
    """The ids of a file made by :func:`encode_ids`; raises ValueError if a block's checksum differs."""
    if data[:4] != MAGIC:
        raise ValueError("not an id file")
    n = int(np.frombuffer(data, "<u4", 1, 4)[0])
    count = -(-n // BLOCK)
    if not count:
        return np.zeros(0, np.int64)
    used, sums = np.frombuffer(data, "<u4", 2 * count, 8).astype(np.int64).reshape(2, -1)
    flat = np.frombuffer(data, "<u2", int(used.sum()), 8 + 8 * count)
    words = np.zeros((count, int(used.max())), np.uint16)
    words[np.arange(words.shape[1]) < used[:, None]] = flat
    sizes = np.full(count, BLOCK)
    sizes[-1] = n - BLOCK * (count - 1)
    grid = _decode_blocks(words, sizes)
    for k, (row, size) in enumerate(zip(grid, sizes)):
        if zlib.crc32(row[:size].astype("<u2").tobytes()) != sums[k]:
            raise ValueError(f"block {k} is damaged")
    return grid.ravel()[:n]
