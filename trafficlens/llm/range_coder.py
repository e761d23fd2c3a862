"""Adaptive range coder for token ids, with a mixture of order-0, order-1 and order-2 predictions.

Ids are cut into blocks. Every block starts from a fresh model, carries a checksum and can be
decoded alone. Because blocks don't depend on each other, numpy codes the n-th id of all blocks in
one step; each block is a lane of the state arrays.

The model of a lane: order 0 shares its mass among classes of ids that double in width (ids of
merge-built vocabularies are sorted by frequency) by how often each class occurred; orders 1 and 2
remember which id last followed the last one or two ids, and get mass by how often they were right.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024
LARGEST_ID = 0xFFFF
REFRESH = 32  # steps between updates of the shares

_FIRST = np.array([0, *(1 << k for k in range(8, 16))], np.int64)
_WIDTH = np.array([256, *(1 << k for k in range(8, 16))], np.int64)
_CLASS = np.repeat(np.arange(9), _WIDTH)
_MASS = 1 << 22
_TOP, _BOTTOM = np.uint64(1 << 48), np.uint64(1 << 40)
_WORD = np.uint64(16)


class _Lanes:
    """Models of ``n`` blocks that advance together."""

    def __init__(self, n: int):
        self.lane = np.arange(n)
        self.counts = np.ones((n, 9))
        self.after_one = np.zeros(n << 9, np.uint16)
        self.after_two = np.zeros(n << 10, np.uint16)
        self.hits_one, self.hits_two = np.zeros(n), np.zeros(n)
        self.one = self.two = np.zeros(n, np.uint16)
        self.last = np.zeros(n, np.int64)
        self.slot_one, self.slot_two = self.lane << 9, self.lane << 10
        self.steps = 0
        self.recent: list[np.ndarray] = []
        self._share()

    def _share(self) -> None:
        """Turn counts and hits into integer frequencies, the same way when coding and decoding."""
        if self.recent:
            ids = np.concatenate([_CLASS[r] + 9 * self.lane[:len(r)] for r in self.recent])
            self.counts += np.bincount(ids, minlength=self.counts.size).reshape(self.counts.shape)
            self.recent = []
        part = self.counts / self.counts.sum(1, keepdims=True)
        self.each = np.maximum(part * _MASS / _WIDTH, 16).astype(np.int64)
        self.base = np.zeros_like(self.each)
        np.cumsum(self.each[:, :-1] * _WIDTH[:-1], axis=1, out=self.base[:, 1:])
        mass = self.base[:, -1] + self.each[:, -1] * _WIDTH[-1]
        right = np.stack([self.hits_one, self.hits_two]) / (self.steps + 8)
        right *= np.minimum(1, 0.9 / np.maximum(right.sum(0), 1e-9))
        self.weight_one, self.weight_two = (mass * right / (1 - right.sum(0))).astype(np.int64) + 1
        self.total = (mass + self.weight_one + self.weight_two).astype(np.uint64)
        self.edges = np.ascontiguousarray(self.base[:, 1:].T)
        self.flat_each, self.flat_base = self.each.ravel(), self.base.ravel()

    def predict(self, n: int) -> None:
        """Look up what followed the last ids of the first ``n`` lanes."""
        self.n = n
        self.one = self.after_one[self.slot_one[:n]].astype(np.int64)
        self.two = self.after_two[self.slot_two[:n]].astype(np.int64)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id's share of the total."""
        n, k = self.n, _CLASS[ids]
        at = k + 9 * self.lane[:n]
        each = self.flat_each[at]
        start = self.flat_base[at] + (ids - _FIRST[k]) * each
        self.right_one, self.right_two = self.one == ids, self.two == ids
        start += self.weight_one[:n] * (self.one < ids) + self.weight_two[:n] * (self.two < ids)
        each = each + self.weight_one[:n] * self.right_one + self.weight_two[:n] * self.right_two
        return start.astype(np.uint64), each.astype(np.uint64)

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids whose shares hold ``value``."""
        n = self.n
        swap = self.one > self.two
        low, high = np.where(swap, self.two, self.one), np.where(swap, self.one, self.two)
        one, two = self.weight_one[:n], self.weight_two[:n]
        for guess, weight in ((low, np.where(swap, two, one)), (high, np.where(swap, one, two))):
            k = _CLASS[guess]
            at = k + 9 * self.lane[:n]
            end = self.flat_base[at] + (guess - _FIRST[k] + 1) * self.flat_each[at]
            value = value - np.minimum(np.maximum(value - end + 1, 0), weight)
        at = 9 * self.lane[:n]
        for edge in self.edges:
            at += value >= edge[:n]
        k = at - 9 * self.lane[:n]
        return _FIRST[k] + ((value - self.flat_base[at]) / self.flat_each[at]).astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        n, lane = self.n, self.lane[:self.n]
        self.after_one[self.slot_one[:n]] = ids
        self.after_two[self.slot_two[:n]] = ids
        self.hits_one[:n] += self.right_one
        self.hits_two[:n] += self.right_two
        self.slot_one[:n] = (lane << 9) + (ids * 40503 >> 4 & 511)
        self.slot_two[:n] = (lane << 10) + (ids * 40503 + self.last[:n] * 30011 >> 5 & 1023)
        self.last[:n] = ids
        self.recent.append(ids)
        self.steps += 1
        if self.steps % REFRESH == 0:
            self._share()


def _unsettled(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Lanes whose top word is decided, or whose span has become too narrow to divide."""
    return np.flatnonzero(((low ^ (low + span)) < _TOP) | (span < _BOTTOM))


def _shift(low: np.ndarray, span: np.ndarray, at: np.ndarray) -> None:
    a, b = low[at], span[at]
    straddles = (a ^ (a + b)) >= _TOP
    b = np.where(straddles, (~a + np.uint64(1)) & (_BOTTOM - np.uint64(1)), b)
    low[at], span[at] = a << _WORD, b << _WORD


def encode_ids(ids: np.ndarray) -> bytes:
    """Code ``ids`` (0 to 65535) as a block table followed by the coded blocks."""
    if len(ids) and int(ids.max()) > LARGEST_ID:
        raise ValueError(f"ids above {LARGEST_ID} cannot be coded")
    n = -(-len(ids) // BLOCK_IDS)
    blocks = np.zeros(n * BLOCK_IDS, np.int64)
    blocks[:len(ids)] = ids
    steps = np.ascontiguousarray(blocks.reshape(n, BLOCK_IDS).T)
    short = len(ids) - (n - 1) * BLOCK_IDS
    lanes = _Lanes(n)
    low, span = np.zeros(n, np.uint64), np.full(n, 2**64 - 1, np.uint64)
    out, used = np.zeros((n, 3 * BLOCK_IDS + 8), np.uint16), np.zeros(n, np.int64)
    for t in range(BLOCK_IDS if n > 1 else short if n else 0):
        m = n if t < short else n - 1
        lanes.predict(m)
        start, width = lanes.interval(steps[t, :m])
        unit = span[:m] // lanes.total[:m]
        low[:m] += unit * start
        span[:m] = unit * width
        while len(at := _unsettled(low[:m], span[:m])):
            out[at, used[at]] = low[at] >> np.uint64(48)
            used[at] += 1
            _shift(low, span, at)
        lanes.learn(steps[t, :m])
    for k in (48, 32, 16, 0):
        out[lanes.lane, used] = low >> np.uint64(k) & np.uint64(0xFFFF)
        used += 1
    plain = ids.astype("<u4").tobytes()
    sums = [zlib.crc32(plain[i:i + 4 * BLOCK_IDS]) for i in range(0, len(plain), 4 * BLOCK_IDS)]
    table = np.array([len(ids), *used, *sums], "<u4")
    return table.tobytes() + b"".join(out[i, :u].astype("<u2").tobytes() for i, u in enumerate(used))


def decode_ids(coded: bytes) -> np.ndarray:
    """The ids that ``encode_ids`` coded; raises ValueError where a block fails its checksum."""
    count = int(np.frombuffer(coded, "<u4", 1)[0])
    n = -(-count // BLOCK_IDS)
    table = np.frombuffer(coded, "<u4", 2 * n, 4).astype(np.int64)
    words = np.concatenate([np.frombuffer(coded, "<u2", offset=4 + 8 * n), np.zeros(4, "<u2")]).astype(np.uint64)
    at = np.concatenate([[0], np.cumsum(table[:n])])[:n]
    short = count - (n - 1) * BLOCK_IDS
    lanes = _Lanes(n)
    low, span, code = np.zeros(n, np.uint64), np.full(n, 2**64 - 1, np.uint64), np.zeros(n, np.uint64)
    for _ in range(4):
        code = code << _WORD | words[at]
        at += 1
    steps = np.zeros((BLOCK_IDS, n), np.int64)
    for t in range(BLOCK_IDS if n > 1 else short if n else 0):
        m = n if t < short else n - 1
        lanes.predict(m)
        total = lanes.total[:m]
        unit = span[:m] // total
        value = np.minimum((code[:m] - low[:m]) // unit, total - np.uint64(1))
        ids = np.minimum(lanes.find(value.astype(np.int64)), LARGEST_ID)
        start, width = lanes.interval(ids)
        low[:m] += unit * start
        span[:m] = unit * width
        while len(need := _unsettled(low[:m], span[:m])):
            code[need] = code[need] << _WORD | words[np.minimum(at[need], len(words) - 1)]
            at[need] += 1
            _shift(low, span, need)
        lanes.learn(ids)
        steps[t, :m] = ids
    ids = steps.T.ravel()[:count].astype(np.uint32)
    plain = ids.astype("<u4").tobytes()
    for i, expected in enumerate(table[n:]):
        if zlib.crc32(plain[4 * i * BLOCK_IDS:4 * (i + 1) * BLOCK_IDS]) != expected:
            raise ValueError(f"block {i} is damaged")
    return ids
