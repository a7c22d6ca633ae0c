"""Length-limited canonical Huffman coding with independently decodable blocks."""

from functools import cached_property

import numpy as np

from gaugelake.llm.text import counts_to_offsets

# Ensures that a code fits in four bytes at any bit offset and that the decoding table stays below 100 MB.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_length`` bits, with 0 for ids whose count is 0.

    Uses package-merge (Larmore and Hirschberg, 1990). When counts tie, the lower id gets the longer code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 2**max_length:
        raise ValueError(
            f"{len(used_ids)} ids can't be given codes of at most {max_length} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    packages, levels = counts[:0], []
    for _ in range(max_length):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_symbol in reversed(levels):
        n_symbols = is_symbol[:n_selected].sum()
        lengths[used_ids[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-id code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Decoding table entries per code: the number of maximum-length bit strings that have the code as a prefix.
        self._shares = 1 << (self.longest - lengths[self._order].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit word."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._order] = counts_to_offsets(self._shares)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self.longest)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each maximum-length bit string to ``id << 5 | length`` of its leading code."""
        return np.repeat(
            (self._order << 5 | self.lengths[self._order]).astype(np.uint32),
            self._shares,
        )

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode ``ids`` MSB-first. Return the bitstream and the bit offset of each block of ``block_size`` ids."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError(f"Id {ids[lengths.argmin()]} has no code")
        offsets = counts_to_offsets(lengths)
        starts = offsets[:-1]
        # Sum codes by the 32-bit word they start in. A code starts in every word, and may overflow into the next.
        shifted = self._codes.take(ids) >> (starts & 31).view(np.uint64)
        sums = np.add.reduceat(
            shifted, np.flatnonzero(np.diff(starts >> 5, prepend=-1) > 0)
        )
        words = np.append(sums >> np.uint64(32), np.uint64(0))
        words[1:] |= sums & np.uint64(2**32 - 1)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::block_size],
        )

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode the blocks at ``block_offsets`` into one row of ids each. Ids past the end of the input are undefined.

        All blocks are decoded in lockstep, with one table lookup per id.
        """
        padded = bitstream + bytes(block_size * self.longest // 8 + 5)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        offsets = block_offsets.astype(np.int64)
        entries = np.empty((block_size, len(block_offsets)), np.uint32)
        for step in range(block_size):
            lookahead = windows.take(offsets >> 3) << (offsets & 7).astype(np.uint32)
            entries[step] = self._table.take(lookahead >> np.uint32(32 - self.longest))
            offsets += entries[step] & 31
        return (entries >> 5).T
