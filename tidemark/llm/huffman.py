"""Length-limited canonical Huffman codes, with table-driven decoding of independent blocks."""

import numpy as np

from tidemark.llm.arrays import counts_to_offsets, run_offsets

# A code, plus up to seven preceding bits in its first byte, must fit in a 32-bit read.
MAX_CODE_LENGTH = 24
_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused symbols get length 0."""
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"Codes of {max_bits} bits cannot be used for {len(used_symbols)} symbols."
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    weights = counts[used_symbols].astype(np.int64)
    levels, packages = [], weights[:0]
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    num_selected = max(2 * len(used_symbols) - 2, 1)
    for is_symbol in reversed(levels):
        num_symbols = np.count_nonzero(is_symbol[:num_selected])
        lengths[used_symbols[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths. Codes are assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        self.max_bits = max(1, int(self.lengths.max(initial=0)))
        used_symbols = np.flatnonzero(self.lengths)
        symbols = used_symbols[np.argsort(self.lengths[used_symbols], kind="stable")]
        # A code fills every table entry it is a prefix of, so its first index is the code padded with zeros.
        entry_counts = 1 << (self.max_bits - self.lengths[symbols])
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[symbols] = counts_to_offsets(entry_counts)[:-1].astype(
            np.uint64
        ) << (64 - self.max_bits)
        self._table = np.zeros(1 << self.max_bits, np.uint32)
        self._table[: entry_counts.sum()] = np.repeat(
            symbols << _LENGTH_BITS | self.lengths[symbols], entry_counts
        )

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Return the MSB-first bitstream and the bit offset of each block of ``block_size`` symbols."""
        symbols = symbols.astype(np.intp)
        lengths = self.lengths[symbols]
        if not lengths.all():
            raise ValueError("A symbol has no code.")
        offsets = counts_to_offsets(lengths)
        starts = offsets[:-1]
        # Each code starts in the upper half of a 64-bit window aligned to its 32-bit word, and may span both halves.
        shifted = self._left_aligned[symbols] >> (starts & 31).view(np.uint64)
        double_words = np.add.reduceat(shifted, run_offsets(starts >> 5)[:-1])
        words = np.zeros(len(double_words) + 1, np.uint32)
        words[:-1] = double_words >> 32
        words[1:] |= double_words.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::block_size].copy(),
        )

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode the block at each bit offset into one row of symbols. A payload's last block may end in padding.

        Decoding is vectorized across blocks, with one table lookup per symbol.
        """
        padded = payload + bytes(block_size * self.max_bits // 8 + 8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_positions = block_offsets.astype(np.int64)
        entries = np.empty((block_size, len(bit_positions)), np.uint32)
        for step_entries in entries:
            lookahead = windows.take(bit_positions >> 3) << (bit_positions & 7).astype(
                np.uint32
            )
            self._table.take(
                lookahead >> (32 - self.max_bits), out=step_entries, mode="clip"
            )
            bit_positions += step_entries & ((1 << _LENGTH_BITS) - 1)
        entries >>= _LENGTH_BITS
        return entries.T
