"""A vectorized mapping from words to integer IDs for batches of text.

A Python dict costs an object and several cache misses per word. This hash table is backed by NumPy
arrays and keyed on each word's bytes, so lookups are still exact.
"""

import numpy as np
import pyarrow as pa

from headcount.llm.words import Ragged, lengths_to_offsets, concat_ranges

_KEY_PARTS = 3
_KEY_BYTES = 8 * _KEY_PARTS
_WORDS_PER_STEP = 1 << 15
_SPACES = np.uint64(int.from_bytes(b" " * 8))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bit masks that select a word's bytes, indexed by key part and word length.
_MASKS = np.array(
    [
        [256 ** min(8, max(0, length - start)) - 1 for length in range(_KEY_BYTES + 1)]
        for start in range(0, _KEY_BYTES, 8)
    ],
    np.uint64,
)


class WordIndexer:
    """Splits texts on ASCII whitespace and assigns new words consecutive IDs starting at 0."""

    def __init__(self):
        self.count = 0
        self._long_words: dict[bytes, int] = {}
        self._long_bytes = 0
        self._make_room(_WORDS_PER_STEP)

    @property
    def nbytes(self) -> int:
        """Approximate memory usage in bytes."""
        return self._slots.nbytes + self.count * _KEY_BYTES + self._long_bytes

    def number(self, texts: pa.Array) -> tuple[Ragged, pa.Array]:
        """Return each text encoded as word IDs, and the newly added words in ID order."""
        raw, text_offsets = _concat_with_separators(texts)
        in_word = (raw != ord(" ")) & (
            raw - np.uint8(ord("\t")) > ord("\r") - ord("\t")
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - boundaries[::2]

        word_ids = np.empty(len(starts), np.int64)
        inserted_by_chunk = [starts[:0]]
        for chunk_start in range(0, len(starts), _WORDS_PER_STEP):
            if self.count + _WORDS_PER_STEP > self._keys.shape[1]:
                self._make_room(2 * self._keys.shape[1])
            chunk = slice(chunk_start, chunk_start + _WORDS_PER_STEP)
            word_ids[chunk], inserted = self._find_or_add(
                self._keys_of(raw, starts[chunk], lengths[chunk])
            )
            inserted_by_chunk.append(chunk_start + inserted)

        inserted = np.concatenate(inserted_by_chunk)
        buffers = (
            lengths_to_offsets(lengths[inserted]).astype(np.int32),
            raw[concat_ranges(starts[inserted], lengths[inserted])],
        )
        new_words = pa.StringArray.from_buffers(
            len(inserted), *map(pa.py_buffer, buffers)
        )
        return Ragged(word_ids, np.searchsorted(starts, text_offsets)), new_words

    def _keys_of(
        self, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Build fixed-width keys. Spaces map to zero, so padding can't match a longer word's bytes."""
        windows = np.ndarray(len(raw) - _KEY_BYTES, f"V{_KEY_BYTES}", raw, strides=(1,))
        keys = np.ascontiguousarray(
            windows[starts].view("<u8").reshape(-1, _KEY_PARTS).T
        )
        keys ^= _SPACES
        keys &= _MASKS.take(lengths, axis=1, mode="clip")
        for index in np.flatnonzero(lengths > _KEY_BYTES).tolist():
            word = raw[starts[index] : starts[index] + lengths[index]].tobytes()
            self._long_bytes += 0 if word in self._long_words else 100 + len(word)
            keys[:, index] = (
                0,
                0,
                self._long_words.setdefault(word, len(self._long_words)),
            )
        return keys

    def _find_or_add(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up or insert keys by linear probing. Return their IDs and the inserted keys' indices."""
        pending = np.arange(keys.shape[1])
        slots = self._first_slots(keys)
        word_ids, inserted = np.empty_like(pending), []
        while len(pending):
            stored_ids = self._slots.take(slots).astype(np.intp)
            candidates = np.flatnonzero(stored_ids < 0)
            self._slots[slots[candidates]] = candidates
            to_insert = candidates[self._slots.take(slots[candidates]) == candidates]
            first_id, self.count = self.count, self.count + len(to_insert)
            self._slots[slots[to_insert]] = np.arange(first_id, self.count)
            self._keys[:, first_id : self.count] = keys.take(to_insert, axis=1)
            inserted.append(pending[to_insert])

            stored_ids[candidates] = self._slots.take(slots[candidates])
            word_ids[pending] = stored_ids
            collisions = np.flatnonzero(
                (self._keys.take(stored_ids, axis=1) != keys).any(axis=0)
            )
            pending = pending[collisions]
            keys = keys.take(collisions, axis=1)
            slots = (slots[collisions] + 1) % len(self._slots)
        return word_ids, np.concatenate(inserted)

    def _make_room(self, capacity: int) -> None:
        keys = np.empty((_KEY_PARTS, capacity), np.uint64)
        if self.count:
            keys[:, : self.count] = self._keys[:, : self.count]
        self._keys, self._slots = keys, np.full(2 * capacity, -1, np.int32)
        word_ids = np.arange(self.count)
        slots = self._first_slots(keys[:, : self.count])
        while len(word_ids):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = word_ids[is_free]
            collided = self._slots[slots] != word_ids
            word_ids = word_ids[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(keys.shape[1], np.uint64)
        for part in keys:
            hashes ^= hashes >> 32
            hashes += part
            hashes *= _HASH_MULTIPLIER
        return (hashes >> 65 - len(self._slots).bit_length()).view(np.int64)


def _concat_with_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the space-joined bytes, padded to keep key reads in bounds, and the text offsets."""
    encoded = texts.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)
    raw = np.frombuffer(b" ".join([*encoded, b" " * (_KEY_BYTES + 1)]), np.uint8)
    return raw, lengths_to_offsets(
        np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    )
