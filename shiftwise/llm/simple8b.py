"""Word-aligned coding of unsigned integers: as many as fit into the 60 lower bits of each 64-bit word.

A word's upper four bits, its selector, say how many integers it holds and how
wide they are. Selector 0 is an escape: its word holds the upper bits of an
integer of more than 60 bits, whose lower ones are in the word before. No word
holds integers of two blocks, so every block can be decoded alone, and many
blocks can be coded side by side.
"""

from __future__ import annotations

import numpy as np

#: Integers in a word and bits of each, by selector from 1 on.
PACKINGS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
#: Integers in a block; the last block of a sequence may hold fewer.
BLOCK = 1024
_COUNTS = np.array([0, *(count for count, _ in PACKINGS), 0], np.uint8)
_SELECTOR, _LOWER = np.uint64(60), np.uint64((1 << 60) - 1)
#: The least integer too wide for each packing, and the packings that the integers of 16 bits need.
_LIMITS = np.array([1 << bits for _, bits in PACKINGS[:-1]], np.uint64)
_NEEDED = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), "right").astype(np.uint8)


def _shifts(count: int, bits: int) -> np.ndarray:
    return np.arange(count, dtype=np.uint64) * np.uint64(bits)


def block_sizes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of integers in each block of sequences of these lengths, and the sequence it belongs to."""
    blocks = -(-lengths // BLOCK)
    sequence = np.repeat(np.arange(len(lengths)), blocks)
    place = np.arange(len(sequence)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.minimum(lengths[sequence] - place * BLOCK, BLOCK), sequence


def packed(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code blocks of these sizes that stand one after the other in ``values``.

    Returns the words of all blocks and how many each block takes.
    """
    size, ends = len(values), np.cumsum(sizes)
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(sizes), np.int64)
    # For each place, the packing that its integer needs, then the widest one needed among it and those after it.
    small = values.max() < len(_NEEDED)
    widest = {1: _NEEDED[values] if small else np.searchsorted(_LIMITS, values, "right").astype(np.uint8)}
    for reach in (1, 2, 4, 8, 16):
        widest[2 * reach] = widest[reach].copy()
        np.maximum(widest[reach][:-reach], widest[reach][reach:], out=widest[2 * reach][:-reach])
    left = np.minimum(np.repeat(ends.astype(np.int32), sizes) - np.arange(size, dtype=np.int32), 60).astype(np.uint8)
    chosen = np.full(size, len(PACKINGS), np.uint8)
    for selector, (count, _) in reversed([*enumerate(PACKINGS, 1)][:-1]):
        if (last := size - count + 1) > 0:
            most = widest[reach := 1 << (count.bit_length() - 1)]
            chosen[:last][(left[:last] >= count) & (most[:last] < selector) & (most[count - reach:][:last] < selector)] = selector
    # Walk from word to word, in all blocks at once.
    steps, begins = _COUNTS[chosen], np.zeros(size, bool)
    at, until = (ends - sizes)[sizes > 0], ends[sizes > 0]
    while len(at):
        begins[at] = True
        at = at + steps[at]
        at, until = at[at < until], until[at < until]
    firsts = np.flatnonzero(begins)
    selectors = chosen[firsts]
    words = selectors.astype(np.uint64) << _SELECTOR
    for selector, (count, bits) in enumerate(PACKINGS, 1):
        own = np.flatnonzero(selectors == selector)
        if len(own):
            held = values[firsts[own, None] + np.arange(count)].astype(np.uint64) & _LOWER
            words[own] |= np.bitwise_or.reduce(held << _shifts(count, bits), axis=1)
    taken = np.diff(np.searchsorted(firsts, np.concatenate([[0], ends])))
    if not small and len(large := np.flatnonzero(values[firsts] > _LOWER)):
        words = np.insert(words, large + 1, values[firsts[large]] >> _SELECTOR)
        np.add.at(taken, np.searchsorted(ends, firsts[large], "right"), 1)
    return words, taken


def unpacked(words: np.ndarray) -> np.ndarray:
    """The integers of one or more blocks."""
    selectors = (words >> _SELECTOR).astype(np.uint8)
    ends = np.cumsum(_COUNTS[selectors], dtype=np.int64)
    values = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector, (count, bits) in enumerate(PACKINGS, 1):
        own = np.flatnonzero(selectors == selector)
        if len(own):
            held = words[own, None] >> _shifts(count, bits) & np.uint64((1 << bits) - 1)
            values[(ends[own] - count)[:, None] + np.arange(count)] = held
    escaped = np.flatnonzero(selectors == 0)
    values[ends[escaped] - 1] |= words[escaped] << _SELECTOR
    return values
