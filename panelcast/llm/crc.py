"""CRC-32 of many spans of a byte buffer at once, from a table of what each byte adds at each distance from the end.

A CRC without its start value is linear: it is the XOR of what every single byte would
give with only zeros after it. So one lookup a byte and one XOR over each span give the
CRCs of all spans; what the start value adds depends on the length alone. Spans longer
than the table are cut into blocks, whose values are moved on by the blocks after them.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64
_POLYNOMIAL = 0xEDB88320
#: Most bytes that are looked up at once, which bounds memory.
_SLICE = 1 << 20


def _position_table() -> np.ndarray:
    """[d, b]: register after byte b and d zero bytes, starting from 0."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = np.where(first & 1, (first >> 1) ^ np.uint32(_POLYNOMIAL), first >> 1).astype(np.uint32)
    table = np.empty((BLOCK, 256), np.uint32)
    table[0] = first
    for d in range(1, BLOCK):
        table[d] = (table[d - 1] >> 8) ^ first[table[d - 1] & 255]
    return table


TABLE = _position_table()


def _start_constants() -> np.ndarray:
    """[n]: register after n zero bytes, starting from all ones."""
    register = np.full(BLOCK + 1, 0xFFFFFFFF, np.uint32)
    for n in range(1, BLOCK + 1):
        register[n] = (register[n - 1] >> 8) ^ TABLE[0][register[n - 1] & 255]
    return register


START = _start_constants()


def _advance(register: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Registers after as many further blocks of zero bytes, by doubling: one step for each bit of the largest count."""
    step = TABLE[BLOCK - 1 : BLOCK - 5 : -1]
    move = lambda r: step[0][r & 255] ^ step[1][(r >> 8) & 255] ^ step[2][(r >> 16) & 255] ^ step[3][r >> 24]
    for bit in range(int(blocks.max(initial=0)).bit_length()):
        register = np.where((blocks >> bit) & 1, move(register), register)
        step = move(step)
    return register


def _short(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Registers of spans of 1 to BLOCK bytes, starting from 0."""
    out = np.empty(len(start), np.uint32)
    ends = np.cumsum(size)
    a = 0
    while a < len(start):
        done = ends[a] - size[a]
        b = max(a + 1, int(np.searchsorted(ends, done + _SLICE, "right")))
        n, first = size[a:b], ends[a:b] - size[a:b] - done
        at = np.arange(first[-1] + n[-1])
        byte = data[np.repeat(start[a:b] - first, n) + at]
        from_end = np.repeat(first + n - 1, n) - at
        out[a:b] = np.bitwise_xor.reduceat(TABLE.ravel()[(from_end << 8) + byte], first)
        a = b
    return out


def span_crcs(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The CRC-32 (as zlib's) of ``data[start : start + size]`` for every span; an empty span gives 0."""
    start, size = np.asarray(start, np.int64), np.asarray(size, np.int64)
    out = np.zeros(len(start), np.uint32)
    short = np.flatnonzero((size > 0) & (size <= BLOCK))
    out[short] = _short(data, start[short], size[short]) ^ START[size[short]] ^ np.uint32(0xFFFFFFFF)
    long = np.flatnonzero(size > BLOCK)
    if len(long):
        n = -(-size[long] // BLOCK)
        first = np.cumsum(n) - n
        after = np.repeat(first + n - 1, n) - np.arange(n.sum())  # blocks that follow each block
        end = np.repeat(start[long] + size[long], n) - after * BLOCK
        begin = np.maximum(end - BLOCK, np.repeat(start[long], n))  # the first block takes what is left over
        moved = _advance(_short(data, begin, end - begin), after)
        rest = size[long] - (n - 1) * BLOCK
        out[long] = np.bitwise_xor.reduceat(moved, first) ^ _advance(START[rest], n - 1) ^ np.uint32(0xFFFFFFFF)
    return out
