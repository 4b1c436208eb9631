"""Sorting the suffixes of a byte string by induction, with queues that overflow to disk.

Only the suffixes that start a rising run after a fall are compared with each other. All others
follow from them: one sweep in ascending order puts each suffix that is larger than the next
one into the queue of its first byte, a second one in descending order does so for the rest.
Each queue receives its suffixes in order, so together they act as a priority queue, which is
written and read in sequence only.
"""

from __future__ import annotations

import tempfile

import numpy as np

QUEUE_BYTES = 64 << 20


class Queues:
    """First-in, first-out queues of positions by first byte; beyond a size they lie on disk."""

    def __init__(self, memory: int = QUEUE_BYTES):
        self.waiting = [[] for _ in range(256)]
        self.memory, self.held, self.file = memory, 0, None

    def put(self, byte: int, positions: np.ndarray) -> None:
        if self.held + positions.nbytes <= self.memory:
            self.held += positions.nbytes
            self.waiting[byte].append(positions)
            return
        if self.file is None:
            self.file = tempfile.TemporaryFile()
        self.file.seek(0, 2)
        self.waiting[byte].append((self.file.tell(), len(positions), positions.dtype))
        positions.tofile(self.file)

    def part(self, byte: int, at: int) -> np.ndarray:
        part = self.waiting[byte][at]
        if isinstance(part, tuple):
            self.file.seek(part[0])
            part = np.fromfile(self.file, part[2], part[1])
        return part

    def take(self, byte: int):
        """The parts of a queue in the order in which they came, including those put meanwhile.

        Small parts that lie in memory come joined, and stay so.
        """
        parts, at = self.waiting[byte], 0
        while at < len(parts):
            if not any(isinstance(p, tuple) for p in parts[at:]):
                parts[at:] = [np.concatenate(parts[at:])]
            yield self.part(byte, at)
            at += 1

    def take_back(self, byte: int):
        """What a queue received, last first."""
        for at in reversed(range(len(self.waiting[byte]))):
            yield self.part(byte, at)[::-1]

    def put_by_byte(self, positions: np.ndarray, first: np.ndarray) -> None:
        """Append positions to the queues of their first bytes, keeping their order."""
        if len(positions):
            order = np.argsort(first, kind="stable")
            ends = np.cumsum(np.bincount(first, minlength=256))
            start = 0
            for byte in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
                self.put(byte, positions[order[start:ends[byte]]])
                start = ends[byte]


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the end of the text is smallest."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    turn = np.flatnonzero(step)
    return np.repeat(step[turn] > 0, np.diff(turn, prepend=-1))


def descending_suffixes(padded: np.ndarray, depth: int, memory: int = QUEUE_BYTES):
    """Blocks of suffix positions, largest first, in order of their first ``depth`` bytes at least.

    ``padded`` is the text with ``depth`` zero bytes behind it.
    """
    n = len(padded) - depth
    if n <= 0:
        return
    text = padded[:n]
    kind = np.int32 if n < 1 << 31 else np.int64
    up = rising(text)
    seeds = np.flatnonzero(up[1:] & ~up[:-1]).astype(kind) + kind(1)
    keys = np.ndarray((n,), f"S{depth}", padded, 0, (1,))[seeds]
    seeds = seeds[np.argsort(keys, kind="stable")]
    del keys
    seed_ends = np.cumsum(np.bincount(text[seeds], minlength=256))

    falling = Queues(memory)
    falling.put(int(text[n - 1]), np.array([n - 1], kind))

    def induce(queues: Queues, sources: np.ndarray, want_up: bool) -> None:
        before = sources[sources > 0] - kind(1)
        before = before[up[before] == want_up]
        queues.put_by_byte(before, text[before])

    for byte in range(256):
        for part in falling.take(byte):
            induce(falling, part, False)
        induce(falling, seeds[seed_ends[byte - 1] if byte else 0:seed_ends[byte]], False)
    climbing = Queues(memory)
    for byte in range(255, -1, -1):
        for part in climbing.take(byte):
            induce(climbing, part, True)
            yield part
        for part in falling.take_back(byte):
            induce(climbing, part, True)
            yield part
