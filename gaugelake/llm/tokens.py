"""Encode text as token ids with a pretrained tokenizer."""

import os
import string
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gaugelake.llm.text import hash_spans, counts_to_offsets, ranges, sum_groups

WORDS_PER_CALL = 128
SEPARATOR = b" ~ "

_PROBE_TEXT = " Two  words,\tit's 42\n\n's e ́ ?! \r\n\v\f日本 語 "

# Concatenated token id sequences, and the length of each sequence.
Encoded = tuple[np.ndarray, np.ndarray]


class WordCache:
    """Fixed-size, per-worker cache of token ids, keyed by a 64-bit hash of the word."""

    N_SLOTS = 1 << 22
    MAX_IDS = 1 << 24
    WORDS_AT_A_TIME = 1 << 18

    def __init__(self):
        self.hashes = np.zeros(self.N_SLOTS, np.uint64)
        self.runs = np.full((self.N_SLOTS, 2), -1, np.int32)
        self.ids = np.empty(self.MAX_IDS, np.uint32)
        self.n_words = self.n_ids = 0

    @property
    def is_full(self) -> bool:
        return self.n_words > 0.7 * self.N_SLOTS or self.n_ids > 0.9 * self.MAX_IDS

    def claim(self, hashes: np.ndarray) -> np.ndarray:
        """Find the slot of each hash by linear probing, inserting new hashes into the first free slot."""
        hashes = np.maximum(hashes, 1)
        slots = hashes.view(np.int64) & (self.N_SLOTS - 1)
        pending = np.flatnonzero(self.hashes[slots] != hashes)
        while len(pending):
            to_insert = pending[self.hashes[slots[pending]] == 0]
            self.hashes[slots[to_insert]] = hashes[to_insert]
            pending = pending[self.hashes[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) % self.N_SLOTS
        return slots

    def store(self, slots: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        self.runs[slots] = np.column_stack(
            [self.n_ids + counts_to_offsets(counts)[:-1], counts]
        )
        if self.n_ids + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, self.n_ids + len(ids))
        self.ids[self.n_ids : self.n_ids + len(ids)] = ids
        self.n_words, self.n_ids = self.n_words + len(slots), self.n_ids + len(ids)


class Encoder:
    """Encodes each text as token ids, without special tokens, and appends ``end_id``.

    Broadcast the encoder: it includes the vocabulary, so executors need no copy of the file. If the tokenizer discards
    whitespace and never merges a word with other words or trailing punctuation, each worker encodes a word once and
    caches the result. This produces the same ids more than ten times faster.

    Args:
        vocabulary: Path to a ``tokenizers`` file, or the name of one in ``$TOKENIZER_DIR``.
    """

    def __init__(self, vocabulary: str | os.PathLike, end_id: int):
        self._tokenizer = Tokenizer.from_file(
            str(Path(os.environ.get("TOKENIZER_DIR", ""), vocabulary))
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.n_ids = max(end_id, *self._tokenizer.get_vocab().values()) + 1

        added_tokens = " ".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        punctuation = sorted(set(string.punctuation) - set(added_tokens))
        self._is_blank, self._is_letter, self._is_mark = (
            np.isin(np.arange(256), [*map(ord, chars)])
            for chars in (string.whitespace, string.ascii_letters, punctuation)
        )
        probe = " ".join(
            [
                _PROBE_TEXT,
                added_tokens,
                *(f"w{letter}{mark}s" for letter in "aeRst" for mark in punctuation),
            ]
        ).encode()
        self._separator = self._ids(SEPARATOR)
        self._memory = None
        self._goes_by_word = np.array_equal(
            self._encode_by_word([probe])[0], self._ids(probe)
        )
        self._memory = None

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        encode = self._encode_by_word if self._goes_by_word else self._encode_each
        ids, counts = encode(texts.cast(pa.large_binary()).to_pylist())
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1

    def _ids(self, text: bytes) -> np.ndarray:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return np.array(
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids,
            np.uint32,
        )

    def _encode_each(self, texts: list[bytes]) -> Encoded:
        return _concat_encoded([(ids, [len(ids)]) for ids in map(self._ids, texts)])

    def _encode_by_word(self, texts: list[bytes]) -> Encoded:
        data = b" ".join([b"", *texts, b""])
        byte_values = np.frombuffer(data, np.uint8)
        is_space, is_letter, is_punctuation = (
            np.frombuffer(data.translate(table.tobytes()), bool)
            for table in (self._is_blank, self._is_letter, self._is_mark)
        )
        boundaries = (
            np.flatnonzero(
                (is_space[:-1] != is_space[1:]) | is_letter[:-1] & is_punctuation[1:]
            )
            + 1
        )
        word_idx = np.flatnonzero(~is_space[boundaries])
        starts = boundaries[word_idx]
        ends = boundaries[word_idx + 1]
        hashes = hash_spans(byte_values, starts, ends)

        chunk_size = WordCache.WORDS_AT_A_TIME
        chunks = (
            slice(offset, offset + chunk_size)
            for offset in range(0, len(word_idx), chunk_size)
        )
        ids, counts = _concat_encoded(
            [
                self._recall(data, starts[chunk], ends[chunk], hashes[chunk])
                for chunk in chunks
            ]
        )
        text_offsets = counts_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        return ids, sum_groups(counts, np.searchsorted(starts, text_offsets))

    def _recall(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> Encoded:
        if self._memory is None or self._memory.is_full:
            self._memory = WordCache()
        cache = self._memory
        slots = cache.claim(hashes)
        misses = np.flatnonzero(cache.runs.take(slots, axis=0)[:, 0] < 0)
        unique_misses = misses[np.unique(slots[misses], return_index=True)[1]]
        words = (
            data[start:end]
            for start, end in zip(
                starts[unique_misses].tolist(), ends[unique_misses].tolist()
            )
        )
        cache.store(
            slots[unique_misses],
            *_concat_encoded(
                [*map(self._encode_words, batched(words, WORDS_PER_CALL))]
            ),
        )
        id_offsets, counts = cache.runs.take(slots, axis=0).T
        return cache.ids[ranges(id_offsets, counts)], counts

    def _encode_words(self, words: tuple[bytes, ...]) -> Encoded:
        """Encode all words in one tokenizer call, falling back to one call per word if any yields the separator id."""
        ids = self._ids(SEPARATOR.join([*words, b""]))
        separator_idx = (
            np.flatnonzero(ids == self._separator) if len(self._separator) == 1 else []
        )
        if len(separator_idx) != len(words):
            return self._encode_each(list(words))
        return np.delete(ids, separator_idx), np.diff(separator_idx, prepend=-1) - 1


def _concat_encoded(parts: list[Encoded]) -> Encoded:
    ids, counts = zip((np.empty(0, np.uint32), np.empty(0, np.int64)), *parts)
    return np.concatenate(ids), np.concatenate(counts)


def to_binary(ids: np.ndarray, counts: np.ndarray, dtype: str = "<u4") -> pa.Array:
    """Serialize each token id sequence as the raw bytes of a ``dtype`` array."""
    values = np.ascontiguousarray(ids, dtype)
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(counts) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers)


def from_binary(serialized: pa.Array, dtype: str = "<u4") -> Encoded:
    """Deserialize token id sequences produced by ``to_binary``."""
    values = serialized.to_pylist()
    counts = (
        np.fromiter(map(len, values), np.int64, len(values)) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(values), dtype), counts
