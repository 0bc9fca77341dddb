"""Dictionary-encode batches of text as flat arrays, so each distinct word is processed only once."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, parts: list["Ragged"]) -> "Ragged":
        """Concatenate the rows of all ``parts`` in order."""
        starts = lengths_to_offsets([len(part.values) for part in parts])
        ends = [part.offsets[1:] + start for part, start in zip(parts[1:], starts[1:])]
        values = np.concatenate([part.values for part in parts])
        return cls(values, np.concatenate([parts[0].offsets, *ends]))

    @classmethod
    def unpacked(cls, rows: list[bytes], dtype: np.dtype) -> "Ragged":
        """Deserialize rows from bytes."""
        lengths = np.fromiter(map(len, rows), np.int64, len(rows)) // dtype.itemsize
        return cls(np.frombuffer(b"".join(rows), dtype), lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index or boolean mask."""
        starts = self.offsets[:-1][rows]
        lengths = self.offsets[1:][rows] - starts
        return Ragged(
            self.values.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the row of ``lookup`` at that index."""
        selected = lookup.take(self.values)
        return Ragged(selected.values, selected.offsets[self.offsets])

    def packed(self) -> list[bytes]:
        """Serialize each row to bytes."""
        raw = self.values.tobytes()
        byte_offsets = (self.offsets * self.values.itemsize).tolist()
        return [raw[start:end] for start, end in pairwise(byte_offsets)]

    def ended_with(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace. Return the vocabulary and each text as indices into it."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty token.
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if not is_nonempty.all():
        words = words.filter(is_nonempty)
        offsets -= np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    encoded = words.dictionary_encode()
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    raw = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))
