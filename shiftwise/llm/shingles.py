"""Word shingles of texts as sorted 64-bit hashes, and parity sketches of such sets.

A sketch cuts the range of hashes into blocks and XORs a second hash of the
shingles in each. A shingle that only one of two sets holds changes one block,
so two sets that differ in d shingles agree in all blocks but d at most.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from xxhash import xxh64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * _STEP


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words, A-Z lower-cased.

    A text of fewer words is one shingle; without words there is none.
    """
    found = text.encode("utf-8", "replace").lower().split()  # of bytes: A-Z and ASCII white space only
    if not found:
        return np.empty(0, np.uint64)
    words = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))
    runs = max(1, len(words) - width + 1)
    shingles = np.full(runs, np.uint64(min(len(words), width)))
    for i in range(min(width, len(words))):
        shingles = shingles * _STEP + words[i:i + runs]
    shingles = np.sort(mixed(shingles))
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


@dataclass(frozen=True)
class Bands:
    """Bands of set sizes for a least similarity in percent, and the sketch of each.

    Sets that are similar enough lie in the same band or in neighbouring ones.
    The sketch of band j serves pairs from bands j - 1 and j. It has as many
    blocks as such a pair can differ in, and a few more.
    """

    percent: int

    def limits(self, largest: int) -> list[int]:
        """The largest size of each band, until one holds ``largest``."""
        limits = [0]
        while limits[-1] < largest:
            limits.append((limits[-1] + 1) * 100 // self.percent)
        return limits[1:]

    def most_different(self, size: int) -> int:
        """Shingles that only one of two linked sets holds, if neither is larger than ``size``."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def keys(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the set's blocks, in how many of its sketch a linked set agrees at least, and the sketch's band.

        Empty blocks are left out, unless the set has so many of them that a
        linked set might agree in no other block.
        """
        size, keys, agreeing, bands = len(shingles), [], [], []
        limits, second = _limits(self, 1 << size.bit_length()), mixed(shingles)
        own = int(np.searchsorted(limits, size))
        for band in (own, own + 1):
            differ = self.most_different(limits[band])
            spare = 2 + differ // 8 if differ else 0
            bounds, names = _blocks(differ + 1 + spare, band)
            starts = np.searchsorted(shingles, bounds)
            filled = np.diff(starts, append=size) > 0
            values = np.zeros(len(names), np.uint64)
            values[filled] = np.bitwise_xor.reduceat(second, starts[filled])
            empty = len(names) - int(np.count_nonzero(filled))
            if empty <= spare:
                values, names = values[filled], names[filled]
            agreeing.append(np.full(len(names), 1 + spare - empty if empty <= spare else 1, np.int32))
            keys.append(mixed(values * _STEP + names))
            bands.append(np.full(len(names), band, np.int32))
        return np.concatenate(keys), np.concatenate(agreeing), np.concatenate(bands)


@lru_cache(maxsize=64)
def _blocks(number: int, band: int) -> tuple[np.ndarray, np.ndarray]:
    """The least hash of each block of a band's sketch, and a hash that names the block."""
    return ((np.arange(number) * (2.0**64 / number)).astype(np.uint64),
            mixed(np.arange(number, dtype=np.uint64) + np.uint64(band << 40)))


@lru_cache(maxsize=256)
def _limits(bands: Bands, largest: int) -> np.ndarray:
    return np.array(bands.limits(4 * largest))


def short_sketch(shingles: np.ndarray, words: int = 8) -> np.ndarray:
    """Parities of the numbers of shingles that fall on each of 64 bits in ``words`` integers."""
    places = (mixed(shingles ^ _STEP) >> np.uint64(40)) % np.uint64(64 * words)
    odd = np.bincount(places.astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)
