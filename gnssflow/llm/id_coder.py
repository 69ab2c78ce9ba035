"""Range coder for token ids, driven by adaptive order-0 to order-2 predictions.

A block is cut into lanes of consecutive ids, and all lanes are coded in step,
so that each step is a few array operations.  Every id is predicted from the two
ids before it, from the one before it, and from the counts of all ids so far.
How far each prediction is trusted depends on how often it has been right for
its degree of confidence.  Predictions adapt after 4, 8, 16, ... steps, from what
encoder and decoder both know by then; each block starts afresh.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable

import numpy as np

MAGIC = b"TIDS"
HEADER = struct.Struct("<4sIIIII")  # magic, ids, lanes, alphabet, lane words, crc32 of the ids
SCALE = 20
TOTAL = 1 << SCALE
STATE = np.uint64((1 << 48) - 1)
LOW_RANGE = np.uint64(1 << 32)
WORD = np.uint64(16)
PAIRS = 1 << 17
LEAST_SHARE = 1 << 14  # of each way to predict, so that the range never runs out between two steps
MOST_CONFIDENT = 3
MAX_STEPS = 64


class Predictor:
    """What has been learned from the ids coded so far in one block."""

    def __init__(self, alphabet: int):
        if not 0 < alphabet <= TOTAL // 2:
            raise ValueError(f"ids must lie below {TOTAL // 2}")
        self.alphabet = alphabet
        self.counts = np.zeros(alphabet, dtype=np.int64)
        # The last id seen after one id and after a pair of ids, times 4, plus how often in a row
        # it was right.
        self.after_one = np.zeros(alphabet, dtype=np.int64)
        self.after_two = np.zeros(PAIRS, dtype=np.int64)
        # By joint confidence: right by two, else right by one, else neither.
        self.right = np.ones((3, (MOST_CONFIDENT + 1) ** 2), dtype=np.int64)
        self.right[2] = 30
        self.refresh()

    def refresh(self) -> None:
        free, seen = TOTAL - self.alphabet, max(1, int(self.counts.sum()))
        share = 1 + self.counts * free // seen
        share[int(np.argmax(self.counts))] += TOTAL - int(share.sum())
        self.share = share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)
        room = TOTAL - 3 * LEAST_SHARE
        by_two, by_one = LEAST_SHARE + self.right[:2] * room // self.right.sum(axis=0)
        self.edge_two = by_two.astype(np.uint64)
        self.edge_one = (by_two + by_one).astype(np.uint64)

    def id_places(self) -> np.ndarray:
        """The id at each place of the range, for decoding."""
        return np.repeat(np.arange(self.alphabet, dtype=np.int32), self.share.view(np.int64))

    def guesses(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Guess by two ids, guess by one, and the joint confidence."""
        two = self.after_two[(before * 40503 + last * 30011) & (PAIRS - 1)]
        one = self.after_one[last]
        return two >> 2, one >> 2, (two & 3) * 4 + (one & 3)

    def learn(self, before: np.ndarray, last: np.ndarray, ids: np.ndarray, guesses: Iterable[np.ndarray]) -> None:
        """Adapt to ``ids``, for which these ``guesses`` were made since the last call."""
        before, last, ids, two, one, sure = (x.ravel() for x in (before, last, ids, *guesses))
        by_two = ids == two
        outcome = 2 - (ids == one)
        outcome[by_two] = 0
        states = self.right.shape[1]
        self.right += np.bincount(outcome * states + sure, minlength=3 * states).reshape(3, states)
        self.counts += np.bincount(ids, minlength=self.alphabet)
        pair = (before * 40503 + last * 30011) & (PAIRS - 1)
        for table, slot, guess, was in ((self.after_two, pair, two, sure >> 2),
                                        (self.after_one, last, one, sure & 3)):
            table[slot] = ids * 4 + (ids == guess) * np.minimum(was + 1, MOST_CONFIDENT)
        self.refresh()


def _epochs(steps: int):
    first, length = 0, 4
    while first < steps:
        yield first, min(steps, first + length)
        first, length = first + length, min(MAX_STEPS, length * 2)


def _lanes(n: int) -> int:
    return int(min(4096, max(1, n // 64)))


def encode_block(ids: np.ndarray) -> bytes:
    """Code one block of non-negative ids on its own."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    n = len(ids)
    if not n:
        return HEADER.pack(MAGIC, 0, 0, 0, 0, 0)
    lanes, alphabet = _lanes(n), int(ids.max()) + 1
    steps = -(-n // lanes)
    grid = np.zeros((steps + 2, lanes), dtype=np.int64)  # two rows of context before the first step
    grid[2:] = np.resize(np.concatenate([ids, np.zeros(steps * lanes - n, "<u4")]),
                         (lanes, steps)).T
    model = Predictor(alphabet)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, STATE)
    out, used = np.zeros((lanes, 3 * steps + 4), dtype="<u2"), np.zeros(lanes, dtype=np.int64)
    every = np.arange(lanes)

    def emit(rows: np.ndarray) -> None:
        out[rows, used[rows]] = low[rows] >> np.uint64(32)
        used[rows] += 1
        low[rows] = (low[rows] << WORD) & STATE

    for first, last in _epochs(steps):
        before, prior, now = (grid[first + k:last + k] for k in range(3))
        two, one, sure = model.guesses(before, prior)
        edge_two, edge_one = model.edge_two[sure], model.edge_one[sure]
        by_two, by_one = now == two, now == one
        start = np.where(by_two, np.uint64(0), np.where(by_one, edge_two, edge_one))
        share = np.where(by_two, edge_two,
                         np.where(by_one, edge_one - edge_two, np.uint64(TOTAL) - edge_one))
        literal = ~(by_two | by_one)
        id_start = np.where(literal, model.start[now], np.uint64(0))
        id_share = np.where(literal, model.share[now], np.uint64(TOTAL))
        for t in range(last - first):
            for a, b in ((start[t], share[t]), (id_start[t], id_share[t])):
                span >>= np.uint64(SCALE)
                low += span * a
                span *= b
            carried = np.flatnonzero(low > STATE)
            if len(carried):
                low[carried] &= STATE
                at = used[carried] - 1
                while len(carried):
                    out[carried, at] += 1
                    more = out[carried, at] == 0
                    carried, at = carried[more], at[more] - 1
            rows = np.flatnonzero(span < LOW_RANGE)
            while len(rows):
                emit(rows)
                span[rows] <<= WORD
                rows = rows[span[rows] < LOW_RANGE]
        model.learn(before, prior, now, (two, one, sure))
    for _ in range(3):
        emit(every)
    words = out[np.arange(out.shape[1]) < used[:, None]]
    head = HEADER.pack(MAGIC, n, lanes, alphabet, len(words), zlib.crc32(ids.tobytes()))
    return head + used.astype("<u4").tobytes() + words.tobytes()


def decode_block(data: bytes) -> np.ndarray:
    """The ids of one block; raises ValueError if the block is damaged."""
    magic, n, lanes, alphabet, length, crc = HEADER.unpack_from(data)
    if magic != MAGIC or len(data) != HEADER.size + 4 * lanes + 2 * length:
        raise ValueError("not a whole block of token ids")
    if not n:
        return np.empty(0, "<u4")
    used = np.frombuffer(data, "<u4", lanes, HEADER.size).astype(np.int64)
    if used.sum() != length:
        raise ValueError("damaged block of token ids")
    words = np.append(np.frombuffer(data, "<u2", length, HEADER.size + 4 * lanes), [0] * 4) \
        .astype(np.uint64)
    steps = -(-n // lanes)
    at, code = np.cumsum(used) - used, np.zeros(lanes, np.uint64)
    for _ in range(3):
        code = (code << WORD) | words[at]
        at += 1
    span, top = np.full(lanes, STATE), np.uint64(TOTAL - 1)
    grid, model = np.zeros((steps + 2, lanes), dtype=np.int64), Predictor(alphabet)
    guessed = np.empty((3, min(steps, MAX_STEPS), lanes), dtype=np.int64)
    for first, last in _epochs(steps):
        id_at = model.id_places()
        for t in range(first, last):
            guessed[:, t - first] = two, one, sure = model.guesses(grid[t], grid[t + 1])
            edge_two, edge_one = model.edge_two[sure], model.edge_one[sure]
            span >>= np.uint64(SCALE)
            point = np.minimum(code // span, top)
            rows, by_two = np.flatnonzero(point >= edge_one), np.flatnonzero(point < edge_two)
            start, share, found = edge_two.copy(), edge_one - edge_two, one
            start[by_two], share[by_two], found[by_two] = 0, edge_two[by_two], two[by_two]
            start[rows], share[rows] = edge_one[rows], np.uint64(TOTAL) - edge_one[rows]
            code -= span * start
            span *= share
            inner = span[rows] >> np.uint64(SCALE)
            rest = code[rows]
            ids = id_at[np.minimum(rest // inner, top).view(np.int64)]
            found[rows] = ids
            code[rows] = rest - inner * model.start[ids]
            span >>= np.uint64(SCALE)
            span <<= np.uint64(SCALE)
            span[rows] = inner * model.share[ids]
            grid[t + 2] = found
            rows = np.flatnonzero(span < LOW_RANGE)
            while len(rows):
                code[rows] = (code[rows] << WORD) | words[np.minimum(at[rows], length)]
                at[rows] += 1
                span[rows] <<= WORD
                rows = rows[span[rows] < LOW_RANGE]
        model.learn(*(grid[first + k:last + k] for k in range(3)), guessed[:, :last - first])
    ids = grid[2:].T.ravel()[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != crc:
        raise ValueError("checksum of a block of token ids doesn't match")
    return ids
