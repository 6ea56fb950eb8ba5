"""Static range asymmetric numeral system (rANS) for token ids.

A table of scaled frequencies is shared by many blocks.  A block is coded
independently of all others by ``LANES`` interleaved states: lane ``k`` holds every
``LANES``-th id, so one step codes a whole row of ids with array operations.  Ids
are coded last to first, and decoded first to last.  Every ``STEPS`` steps the
states are noted as a checkpoint, from which decoding can start as well.

Block layout, little-endian: ``HEADER`` (number of ids, words and checkpoints, crc32
of the rest), then per checkpoint its place in the words and its ``LANES`` states,
then the 32-bit words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 1024
STEPS = 256
HEADER = struct.Struct("<4I")
#: Frequencies of a table add up to 2 to this power.
SCALE_BITS = 20
#: States stay at or above this; below 2**63 after each step.
LOWEST = np.uint64(1 << 31)


def frequency_table(ids: np.ndarray) -> np.ndarray:
    """Frequencies by id, scaled to a sum of 2**SCALE_BITS, with at least 1 for each id present."""
    counts = np.bincount(ids, minlength=1)
    total, scale = max(1, counts.sum()), 1 << SCALE_BITS
    table = np.where(counts > 0, np.maximum(1, counts * scale // total), 0)
    if len(counts) > scale // 2:
        raise ValueError(f"ids must be below {scale // 2}")
    while excess := table.sum() - scale:
        if excess < 0:
            table[counts.argmax()] -= excess
        else:
            above = table > 1
            table[above] -= np.minimum(table[above] - 1, -(-excess * table[above] // table[above].sum()))
    return table.astype(np.uint32)


class Coder:
    """Codes and decodes blocks with one frequency table."""

    def __init__(self, table: np.ndarray):
        self.frequency = table.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(self.frequency)[:-1]]).astype(np.uint64)
        self.slots: np.ndarray | None = None

    def encode(self, ids: np.ndarray) -> bytes:
        """One block with these ids."""
        steps = -(-len(ids) // LANES)
        filler = int(self.frequency.argmax())
        rows = np.full(steps * LANES, filler, np.int64)
        rows[: len(ids)] = ids
        rows = rows.reshape(steps, LANES)
        states = np.full(LANES, LOWEST)
        words, checkpoints, written = [], [], 0
        shift, bits = np.uint64(32), np.uint64(SCALE_BITS)
        for step in range(steps - 1, -1, -1):
            frequency = self.frequency[rows[step]]
            full = states >= frequency << np.uint64(63 - SCALE_BITS)
            if full.any():
                words.append(states[full].astype(np.uint32))
                written += len(words[-1])
                states[full] >>= shift
            whole, rest = np.divmod(states, frequency)
            states = (whole << bits) + rest + self.start[rows[step]]
            if step % STEPS == 0:
                checkpoints.append((written, states.copy()))
        stream = np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)
        marks = b"".join(struct.pack("<I", written - at) + s.tobytes() for at, s in checkpoints[::-1])
        body = marks + stream.tobytes()
        return HEADER.pack(len(ids), len(stream), len(checkpoints), zlib.crc32(body)) + body

    def decode(self, block: bytes, checkpoint: int = 0) -> np.ndarray:
        """The block's ids from a checkpoint on; raises ValueError if the block is damaged."""
        size, n_words, n_checkpoints, checksum = HEADER.unpack_from(block)
        body = memoryview(block)[HEADER.size :]
        if zlib.crc32(body) != checksum:
            raise ValueError("checksum of a block of token ids does not match")
        if size == 0:
            return np.empty(0, np.uint32)
        if self.slots is None:
            self.slots = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))
        mark = 4 + 8 * LANES
        at = struct.unpack_from("<I", body, checkpoint * mark)[0]
        states = np.frombuffer(body, np.uint64, LANES, checkpoint * mark + 4).copy()
        stream = np.frombuffer(body, np.uint32, n_words, n_checkpoints * mark)
        first = checkpoint * STEPS
        steps = -(-size // LANES) - first
        rows = np.empty((steps, LANES), np.uint32)
        low, bits, shift = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS), np.uint64(32)
        for step in range(steps):
            slot = states & low
            ids = rows[step] = self.slots[slot]
            states = self.frequency[ids] * (states >> bits) + slot - self.start[ids]
            empty = np.flatnonzero(states < LOWEST)
            if len(empty):
                states[empty] = (states[empty] << shift) | stream[at : at + len(empty)]
                at += len(empty)
        return rows.reshape(-1)[: size - first * LANES]
