"""Shingling and MinHash signatures for the Jaccard similarity join tasks.

An LSH forest (Bawa, Condie and Ganesan, WWW 2005) is a collection of prefix tries. In each trie, a
set is labelled with a MinHash signature, so two sets with similarity ``s`` share a prefix of length
``d`` with probability ``s ** d``. Each trie is represented by its sorted labels, where a node is a
contiguous range.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headcount.llm.links import Pairs, Tile
from headcount.llm.words import (
    Ragged,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from headcount.llm.workers import split_by_size, value_spans

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHED_VALUES = 1 << 16
_BITS_PER_SLAB = 1 << 14


@dataclass(frozen=True)
class LSHForest:
    """Finds texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``."""

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.miss_chance(1) > 1 - self.recall:
            raise ValueError("these trees can't reach that recall at that threshold")

    def miss_chance(self, prefix_length: int) -> float:
        """Return the probability that a pair at the threshold has no prefix match in any tree."""
        return (1 - self.threshold**prefix_length) ** self.trees

    @cached_property
    def routing_prefix(self) -> int:
        """The longest prefix length that meets the target recall, used to group candidate texts."""
        lengths = range(self.depth, 0, -1)
        return next(
            length for length in lengths if self.miss_chance(length) <= 1 - self.recall
        )

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return 64-bit shingle hashes per text. A text under ``width`` words is one shingle."""
        word_strings, words = split_words(texts)
        # Zero-pad each text so that a short text's shingle cannot extend into the next text.
        starts = words.offsets[:-1] + self.width * np.arange(len(words))
        padded = np.zeros(len(words.values) + self.width * (len(words) + 1), np.uint64)
        padded[concat_ranges(starts, words.lengths)] = hash_words(
            pc.utf8_lower(word_strings)
        )[words.values]
        hashes = np.zeros(len(padded) - self.width, np.uint64)
        for offset in range(self.width):
            _update_hashes(hashes, padded[offset : offset + len(hashes)])
        counts = np.maximum(words.lengths - self.width + 1, 1)
        return Ragged(hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts))

    def labels(self, shingles: Ragged) -> np.ndarray:
        """Compute 16-bit MinHash values, indexed by text, tree and level."""
        values = shingles.values.astype(np.uint32)
        minhashes = np.empty((self.trees * self.depth, len(shingles)), np.uint16)
        for span in split_by_size(shingles.lengths, _CACHED_VALUES):
            bounds = shingles.offsets[span.start : span.stop + 1]
            chunk = values[bounds[0] : bounds[-1]]
            starts = bounds[:-1] - bounds[0]
            step = max(1, _CACHED_VALUES // len(chunk))
            for i in range(0, len(minhashes), step):
                permuted = self._multipliers[i : i + step] * chunk
                minhashes[i : i + step, span] = np.minimum.reduceat(
                    permuted, starts, axis=1
                )
        return minhashes.T.reshape(-1, self.trees, self.depth)

    def subtrees(self, labels: np.ndarray) -> np.ndarray:
        """Hash the routing prefix into a subtree key for each text and tree."""
        keys = np.tile(np.arange(self.trees, dtype=np.uint64) << 16, (len(labels), 1))
        for level in range(self.routing_prefix):
            _update_hashes(keys, labels[:, :, level])
        return keys.view(np.int64)

    def links(self, tile: Tile) -> Pairs:
        """Find similar pairs by traversing the tries bottom-up and verifying candidates per level.

        Traversal stops once every pair is checked, or once all of the tile's links have been found
        with probability ``recall``. Finding more links therefore means checking shorter prefixes.
        """
        shingles = self._shingles_of_rows(tile.rows)
        tries = _Tries(self.labels(shingles))
        bitsets = _ShingleBitsets(shingles)
        unchecked = tile.open_pairs()
        linked = np.zeros_like(unchecked)
        for prefix_length in range(self.depth, 0, -1):
            rows, columns = np.nonzero(
                unchecked & tries.meet(tile.left, tile.right, prefix_length)
            )
            unchecked[rows, columns] = False
            similarity = bitsets.jaccard(tile.left[rows], tile.right[columns])
            linked[rows, columns] = similarity >= self.threshold
            expected_misses = (np.count_nonzero(linked) + 1) * self.miss_chance(
                prefix_length
            )
            if expected_misses <= 1 - self.recall or not unchecked.any():
                break
        rows, columns = np.nonzero(linked)
        return tile.left[rows], tile.right[columns]

    def core(self, rows: pa.Table, all_linked: bool) -> np.ndarray:
        """Return a mask of texts connected to the first. With ``all_linked``, they form a clique.

        Jaccard distance obeys the triangle inequality, so two texts within half the maximum
        distance of the first text are within the maximum distance of each other.
        """
        indices = np.arange(len(rows))
        similarity = _ShingleBitsets(self._shingles_of_rows(rows)).jaccard(
            0 * indices, indices
        )
        in_core = similarity >= (
            (1 + self.threshold) / 2 if all_linked else self.threshold
        )
        if not (all_linked or in_core.all()):
            in_core[self.links(Tile(rows, indices[~in_core], indices[in_core]))[0]] = (
                True
            )
        return in_core

    def _shingles_of_rows(self, rows: pa.Table) -> Ragged:
        texts = rows["text"].combine_chunks()
        return Ragged.joined(
            [self.shingles(texts[span]) for span in value_spans(texts)]
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return (
            rng.integers(1 << 32, size=(self.trees * self.depth, 1), dtype=np.uint32)
            | 1
        )


class _Tries:
    """Prefix tries, stored as label sort ranks and common prefix lengths of adjacent labels."""

    def __init__(self, labels: np.ndarray):
        order = np.lexsort(labels.transpose(2, 1, 0)[::-1])
        ordered = np.take_along_axis(
            labels.transpose(1, 0, 2), order[:, :, None], axis=1
        )
        self.shared = np.zeros(order.shape, np.int64)
        self.shared[:, 1:] = (
            (ordered[:, 1:] == ordered[:, :-1]).cumprod(axis=2).sum(axis=2)
        )
        self.places = order.argsort(axis=1)

    def meet(
        self, left: np.ndarray, right: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        """Return a mask of the left/right pairs that share a prefix of this length in any tree."""
        run_ids = np.cumsum(self.shared < prefix_length, axis=1, dtype=np.int32)
        node_ids = np.take_along_axis(run_ids, self.places, axis=1)
        is_candidate = np.zeros((len(left), len(right)), bool)
        step = max(1, _CACHED_VALUES // is_candidate.size)
        for start in range(0, len(node_ids), step):
            chunk = node_ids[start : start + step]
            is_candidate |= (chunk[:, left, None] == chunk[:, None, right]).any(axis=0)
        return is_candidate


class _ShingleBitsets:
    """Computes exact intersections using bitsets of the shingles that occur in multiple texts."""

    def __init__(self, shingles: Ragged):
        order = shingles.values.argsort(kind="stable")
        values = shingles.values[order]
        row_ids = shingles.owners()[order]
        is_new_value, is_new_row = np.ones((2, len(values)), bool)
        is_new_value[1:], is_new_row[1:] = (
            values[1:] != values[:-1],
            row_ids[1:] != row_ids[:-1],
        )
        is_distinct = is_new_value | is_new_row
        row_ids = row_ids[is_distinct]
        is_first = is_new_value[is_distinct]
        self.sizes = np.bincount(row_ids)
        is_shared = ~(is_first & np.append(is_first[1:], True))
        self.owners = row_ids[is_shared]
        self.bits = np.cumsum(is_first[is_shared]) - 1

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection = np.zeros(len(left), np.int64)
        for slab in self._slabs() if len(left) else ():
            step = _CACHED_VALUES // slab.shape[1]
            for start in range(0, len(left), step):
                span = slice(start, start + step)
                common_bits = slab.take(left[span], axis=0) & slab.take(
                    right[span], axis=0
                )
                intersection[span] += np.bitwise_count(common_bits).sum(
                    axis=1, dtype=np.uint16
                )
        # The bitsets omit shingles unique to one text, so use the full set size for self-pairs.
        intersection = np.where(left == right, self.sizes[left], intersection)
        return intersection / (self.sizes[left] + self.sizes[right] - intersection)

    def _slabs(self):
        for start in range(0, self.bits.max(initial=-1) + 1, _BITS_PER_SLAB):
            span = slice(*np.searchsorted(self.bits, [start, start + _BITS_PER_SLAB]))
            word_indices, bit_offsets = np.divmod(self.bits[span] - start, 64)
            slab = np.zeros((len(self.sizes), word_indices[-1] + 1), np.uint64)
            flat_indices = self.owners[span] * slab.shape[1] + word_indices
            np.add.at(
                slab.reshape(-1),
                flat_indices,
                np.uint64(1) << bit_offsets.astype(np.uint64),
            )
            yield slab


def _update_hashes(hashes: np.ndarray, values: np.ndarray) -> None:
    hashes ^= values
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 29
