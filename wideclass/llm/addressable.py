"""Directly addressable codes: variable-length integers with random access.

Each integer is cut into 8-bit chunks, lowest first. Level k holds the k-th
chunk of every integer that has one, and a bitmap beside it tells which of
them go on to level k + 1. How many ones stand before a position gives the
place in the next level; a directory holds that count for every 64-bit word.
So any integer is read with one look-up per level, and no block is decoded.
"""

from __future__ import annotations

import numpy as np


def pack_bits(bits: np.ndarray) -> bytes:
    packed = np.packbits(bits, bitorder="little")
    return packed.tobytes() + bytes(-len(packed) % 8)


def encode(values: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of ``values`` (unsigned 32-bit): chunks, bitmap and rank directory."""
    levels = []
    rest = values.astype(np.uint32)
    while len(rest) or not levels:
        goes_on = rest > 0xFF
        more = pack_bits(goes_on)
        ones = np.bitwise_count(np.frombuffer(more, "<u8")).astype(np.uint32)
        before = np.cumsum(ones, dtype=np.uint32) - ones
        chunks = (rest & 0xFF).astype(np.uint8).tobytes()
        levels.append({"chunks": chunks, "more": more, "ranks": before.astype("<u4").tobytes()})
        rest = rest[goes_on] >> 8
    return levels


class Codes:
    """Read integers at any position of encoded levels."""

    def __init__(self, levels: list[dict[str, bytes]]):
        self.levels = [
            (
                np.frombuffer(level["chunks"], np.uint8),
                np.frombuffer(level["more"], "<u8"),
                np.frombuffer(level["ranks"], "<u4"),
            )
            for level in levels
        ]

    def at(self, places: np.ndarray) -> np.ndarray:
        """The integers at ``places``, in the order asked for."""
        places = np.asarray(places, dtype=np.int64)
        out = np.zeros(len(places), np.uint32)
        which = np.arange(len(places))
        for depth, (chunks, more, ranks) in enumerate(self.levels):
            if not len(which):
                break
            out[which] |= chunks[places].astype(np.uint32) << np.uint32(8 * depth)
            word, bit = places >> 6, (places & 63).astype(np.uint64)
            bits = more[word]
            goes_on = (bits >> bit) & np.uint64(1) == 1
            below = bits & ((np.uint64(1) << bit) - np.uint64(1))
            places = (ranks[word] + np.bitwise_count(below))[goes_on].astype(np.int64)
            which = which[goes_on]
        return out
