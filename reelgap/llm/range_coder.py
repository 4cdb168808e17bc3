"""Range coder for integer ids with an adaptive mix of order-0 to order-2 predictions.

A block is cut into equal lanes that are coded side by side, one id of each
lane per step, so numpy does the work of a step for all lanes at once.  All
lanes share one model, which learns from every finished step; the decoder
repeats the same learning.  For each id the model mixes three predictions: the
id that last followed the two ids before it, the one that last followed the id
before, and the ids' frequencies in the block so far.  The first two weigh as
much as they have been right lately, for the same record of recent success.
"""

from __future__ import annotations

import numpy as np

LANES = 4096
TOTAL_BITS, COUNT_BITS, TABLE_BITS = 28, 20, 16
U = np.uint64
LOW_HALF = U(0xFFFFFFFF)
HALF = U(32)


class MixedModel:
    def __init__(self, lanes: int, vocabulary: int):
        self.vocabulary = vocabulary
        self.before = np.zeros(lanes, np.int64)
        self.before2 = np.zeros(lanes, np.int64)
        # by context: the id that followed last, times 4, plus how often in a row it was right (3 at most)
        self.next1 = np.zeros(vocabulary, np.int32)
        self.next2 = np.zeros(1 << TABLE_BITS, np.int32)
        self.record = np.zeros(64)
        self.counts = np.zeros(vocabulary, np.int64)
        self.recent: list[np.ndarray] = []
        self.steps = 0
        self._refresh()

    def _refresh(self) -> None:
        """Bring frequencies and weights up to date; after steps 1, 2, 4, 8, 16 and then every 16."""
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.vocabulary)
            self.recent = []
        room = (1 << COUNT_BITS) - self.vocabulary
        shares = 1 + self.counts * room // max(1, int(self.counts.sum()))
        shares[-1] += (1 << COUNT_BITS) - shares.sum()
        self.below = np.concatenate([[0], np.cumsum(shares)]).astype(np.int32)
        self.slots = None
        seen = self.record.reshape(16, 2, 2)
        total = seen.sum((1, 2)) + 2
        most = (1 << TOTAL_BITS) - (1 << COUNT_BITS)
        only1 = seen[:, 0, 1] + seen[:, 1, 1] / 2
        only2 = seen[:, 1, 0] + seen[:, 1, 1] / 2
        self.weight1 = ((only1 + 0.02) / total * most * 0.99).astype(np.int64)
        self.weight2 = ((only2 + 0.02) / total * most * 0.99).astype(np.int64)

    def predict(self) -> None:
        self.slot = ((self.before2 * 0x9E3779B1 + self.before * 0x85EBCA6B) >> 7) & ((1 << TABLE_BITS) - 1)
        known1, known2 = self.next1[self.before], self.next2[self.slot]
        self.guess1, self.right1 = known1 >> 2, known1 & 3
        self.guess2, self.right2 = known2 >> 2, known2 & 3
        self.trust = self.right2 * 4 + self.right1
        self.mass1 = self.weight1[self.trust]
        self.mass2 = self.weight2[self.trust]
        self.rest = (1 << TOTAL_BITS) - self.mass1 - self.mass2

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each lane's id, out of 2**TOTAL_BITS."""
        start = (self.below[ids] * self.rest) >> COUNT_BITS
        size = ((self.below[ids + 1] * self.rest) >> COUNT_BITS) - start
        start += self.mass1 * (self.guess1 < ids) + self.mass2 * (self.guess2 < ids)
        size += self.mass1 * (self.guess1 == ids) + self.mass2 * (self.guess2 == ids)
        return start, size

    def find(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each lane's id whose interval holds ``value``, with the interval."""
        if self.slots is None:
            self.slots = np.repeat(np.arange(self.vocabulary, dtype=np.int32), np.diff(self.below))
        start1, size1 = self.interval(self.guess1)
        start2, size2 = self.interval(self.guess2)
        past = value - self.mass1 * (value >= start1 + size1) - self.mass2 * (value >= start2 + size2)
        inside1 = (value >= start1) & (value < start1 + size1)
        inside2 = (value >= start2) & (value < start2 + size2)
        spot = (((past + 1) << COUNT_BITS) - 1) // self.rest
        spot[inside1 | inside2] = 0
        ids = np.where(inside2, self.guess2, np.where(inside1, self.guess1, self.slots[spot])).astype(np.int64)
        return ids, *self.interval(ids)

    def learn(self, ids: np.ndarray) -> None:
        hit1, hit2 = self.guess1 == ids, self.guess2 == ids
        self.record += np.bincount(self.trust * 4 + hit2 * 2 + hit1, minlength=64)
        following = ids << 2
        self.next1[self.before] = following + np.minimum(self.right1 + 1, 3) * hit1
        self.next2[self.slot] = following + np.minimum(self.right2 + 1, 3) * hit2
        self.before2, self.before = self.before, ids
        self.recent.append(ids)
        self.steps += 1
        if self.steps % 16 == 0 or self.steps in (1, 2, 4, 8):
            self._refresh()


def _shape(n: int) -> tuple[int, int]:
    lanes = max(1, min(LANES, n // 64))
    return lanes, -(-n // lanes)


def _narrow(low: np.ndarray, width: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple:
    """Zoom into the interval; returns the lanes whose upper half is settled, too."""
    part = width >> U(TOTAL_BITS)
    low = low + part * start.astype(U)
    width = part * size.astype(U)
    full = np.flatnonzero(width <= LOW_HALF)
    inner, wide = low[full], width[full]
    across = ((inner ^ (inner + wide - U(1))) >> HALF) != 0
    width[full] = np.where(across, (~inner + U(1)) & LOW_HALF, wide)
    return low, width, full


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """Bytes from which :func:`decode` restores ``ids``, all below ``vocabulary``."""
    if not len(ids):
        return b""
    lanes, steps = _shape(len(ids))
    table = np.zeros(lanes * steps, np.int64)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = MixedModel(lanes, vocabulary)
    low, width = np.zeros(lanes, U), np.full(lanes, ~U(0), U)
    owners, words = [], []
    for row in table:
        model.predict()
        low, width, full = _narrow(low, width, *model.interval(row))
        owners.append(full)
        words.append(low[full] >> HALF)
        low[full] <<= HALF
        width[full] <<= HALF
        model.learn(row)
    every = np.arange(lanes)
    owner = np.concatenate([*owners, every, every])
    word = np.concatenate([*words, low >> HALF, low & LOW_HALF]).astype("<u4")
    counts = np.bincount(owner, minlength=lanes).astype("<u4")
    return counts.tobytes() + word[np.argsort(owner, kind="stable")].tobytes()


def decode(data: bytes, n: int, vocabulary: int) -> np.ndarray:
    """The ``n`` ids that :func:`encode` was given."""
    if not n:
        return np.zeros(0, np.uint32)
    lanes, steps = _shape(n)
    counts = np.frombuffer(data, "<u4", lanes).astype(np.int64)
    words = np.concatenate([np.frombuffer(data, "<u4", offset=4 * lanes), [0]]).astype(U)
    at = np.cumsum(counts) - counts
    code = (words[at] << HALF) | words[at + 1]
    at += 2
    model = MixedModel(lanes, vocabulary)
    low, width = np.zeros(lanes, U), np.full(lanes, ~U(0), U)
    table = np.empty((steps, lanes), np.uint32)
    for row in table:
        model.predict()
        value = ((code - low) // (width >> U(TOTAL_BITS))).astype(np.int64)
        ids, start, size = model.find(value)
        low, width, full = _narrow(low, width, start, size)
        code[full] = (code[full] << HALF) | words[at[full]]
        at[full] += 1
        low[full] <<= HALF
        width[full] <<= HALF
        model.learn(ids)
        row[:] = ids
    return table.T.reshape(-1)[:n]
