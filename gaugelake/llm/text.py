"""Flat-array representation of a batch of texts, for vectorized word splitting and hashing."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# Character classes, in order: letters, then other word characters, then ASCII whitespace.
LOWER, UPPER, CASELESS, MARK, DIGIT, STOP, PUNCTUATION, SYMBOL, BLANK, NEWLINE = range(
    10
)
N_CHAR_CLASSES = NEWLINE + 1
SENTENCE_TERMINATORS = ".!?…。！？"
SYMBOLS = "#*$%&|<>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_POLYNOMIAL_LENGTH = 200


def _build_char_class_table() -> np.ndarray:
    """Build the character class lookup table for the first four Unicode planes; later planes have no letters."""
    minor = {"Ll": LOWER, "Lu": UPPER, "Lt": UPPER}
    major = {"L": CASELESS, "M": MARK, "N": DIGIT, "P": PUNCTUATION}
    categories = map(unicodedata.category, map(chr, range(4 << 16)))
    table = np.array(
        [minor.get(name, major.get(name[0], SYMBOL)) for name in categories], np.uint8
    )
    for chars, char_class in (
        (SENTENCE_TERMINATORS, STOP),
        (SYMBOLS, SYMBOL),
        (" \t\v\f\r", BLANK),
        ("\n", NEWLINE),
    ):
        table[[*map(ord, chars)]] = char_class
    return table


_CHAR_CLASSES = _build_char_class_table()


class Spans(NamedTuple):
    """Index ranges in a text batch, such as words. The spans of text ``t`` are at ``offsets[t]:offsets[t + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return counts_to_group_ids(self.counts)


class TextBatch:
    """A batch of texts stored as one array of code points, with a newline after each text."""

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        self.codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
        self.kinds = _CHAR_CLASSES.take(self.codes, mode="clip")
        self.offsets = counts_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of characters where ``mask`` is true. The mask must be false at every newline."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self, up_to: int = SYMBOL) -> Spans:
        """Return runs of characters whose class is at most ``up_to``. The default splits on ASCII whitespace."""
        return self.runs(self.kinds <= up_to)

    def hashes(self, spans: Spans) -> np.ndarray:
        return hash_spans(self.codes, spans.starts, spans.ends)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(
        len(counts) + 1, np.uint64 if counts.dtype == np.uint64 else np.int64
    )
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to the group index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for all groups."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sum_groups(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each group. Empty groups sum to zero."""
    return np.diff(counts_to_offsets(values)[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of values."""
    return mix64(
        first.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
        + np.asarray(second).astype(np.uint64, copy=False)
    )


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``values``. Spans may overlap but must not be empty.

    Uses a polynomial hash computed from prefix sums. It collides systematically on long spans, so those use XXH64.
    """
    powers = np.full(len(values), _HASH_MULTIPLIER).cumprod()
    prefix_sums = counts_to_offsets(values * powers)
    inverse_power = np.uint64(pow(int(_HASH_MULTIPLIER), -len(values), 2**64))
    hashes = combine_hashes(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - 1 - starts]
        * inverse_power,
        ends - starts,
    )
    for i in np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_LENGTH):
        hashes[i] = xxh64_intdigest(values[starts[i] : ends[i]])
    return hashes


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every sliding window of ``size`` values that fits within one group."""
    starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - size + 1, 0))
    window_hashes = hashes
    for step in range(1, size):
        window_hashes = combine_hashes(window_hashes[:-1], hashes[step:])
    return starts, window_hashes[starts]


def is_duplicate_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose hash occurs earlier in the same group."""
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(combine_hashes(group_ids, hashes), return_index=True)[1]] = (
        False
    )
    return is_duplicate
