"""A toxicity classifier based on which of two zstandard dictionaries compresses a text better.

Toxic and non-toxic texts share most of their vocabulary, so dictionaries trained on the full texts
differ more by chance than by class. Two steps remove that noise. First, every word is encoded as an
eight-byte hash, so each match is a whole word and saves about the same number of bytes. Second, each
dictionary is trained on only the discriminative words in its class's texts.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from headcount.llm.words import (
    Ragged,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from headcount.llm.workers import value_spans
from headcount.sources.tasks import release_memory

WINDOW_WORDS = 64

_PUNCTUATION = string.punctuation + "‘’“”«»…–—¡¿"
_DICTIONARY_BYTES = 64 << 10
_FOLDS = 3
# zstandard doesn't search the last bytes of its input, so pad the end of each window.
_PADDING_WORDS = 4
_PADDING = 0xA5A5A5A5A5A5A5A5
# Span lengths, in windows. A text is scored on its most toxic span of each length.
_SPAN_SIZES = (1, 4, 16)
# A discriminative word needs this lift in its class and must reach a log-likelihood ratio
# threshold, selected from these candidates.
_MIN_LIFT = 4
_G_TEST_THRESHOLDS = (4, 7, 11)


@dataclass(frozen=True)
class Dictionaries:
    """The zstandard dictionaries trained on toxic and non-toxic text."""

    toxic: bytes
    ordinary: bytes

    def margins(self, words: Ragged) -> Ragged:
        """Return the bytes the toxic dictionary saves over the non-toxic one, per text and window."""
        window_counts = np.maximum(1, -(-words.lengths // WINDOW_WORDS))
        offsets = lengths_to_offsets(window_counts)
        positions = concat_ranges(offsets[:-1] * WINDOW_WORDS, words.lengths)
        windows = np.full((offsets[-1], WINDOW_WORDS + _PADDING_WORDS), _PADDING, "<u8")
        windows.reshape(-1)[
            positions + positions // WINDOW_WORDS * _PADDING_WORDS
        ] = words.values
        return Ragged(
            _compressed_lengths(windows, self.ordinary)
            - _compressed_lengths(windows, self.toxic),
            offsets,
        )


@dataclass(frozen=True)
class Classifier:
    """Compression dictionaries, a per-window margin threshold and logistic regression weights."""

    dictionaries: Dictionaries
    least_margin: int
    weights: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, is_toxic: np.ndarray, toxic_rate: float
    ) -> "Classifier":
        """Fit on labelled texts representing a corpus whose toxic fraction is ``toxic_rate``.

        Thresholds are calibrated on out-of-fold margins.
        """
        chunks = [texts[span] for span in value_spans(texts)] or [texts]
        words = Ragged.joined([encode_words(chunk) for chunk in chunks])
        release_memory()
        dedup_mask = _deduplicate_by_minhash(words)
        words = words.take(dedup_mask)
        is_toxic = is_toxic[dedup_mask]
        if is_toxic.all() or not is_toxic.any():
            prior_log_odds = np.log(toxic_rate / (1 - toxic_rate))
            return cls(
                Dictionaries(b"", b""),
                1,
                np.append(prior_log_odds, np.zeros(len(_SPAN_SIZES))),
            )

        sample = _LabelledSample(words, is_toxic)
        calibrations = []
        for g_threshold in _G_TEST_THRESHOLDS:
            margins, labels = sample.unseen_margins(g_threshold)
            min_margin = _find_best_threshold(margins.values, labels[margins.owners()])
            loss, weights = _fit_logistic_regression(
                _build_features(margins, min_margin), labels, toxic_rate
            )
            calibrations.append((loss, g_threshold, min_margin, weights))
        _, g_threshold, min_margin, weights = min(calibrations)
        return cls(
            sample.train(np.ones(len(words), bool), g_threshold), min_margin, weights
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each full text."""
        scores = np.empty(len(texts))
        for span in value_spans(texts):
            margins = self.dictionaries.margins(encode_words(texts[span]))
            scores[span] = _sigmoid(
                _build_features(margins, self.least_margin) @ self.weights
            )
        return scores


def encode_words(texts: pa.Array) -> Ragged:
    """Encode each text as word hashes, ignoring case and leading or trailing punctuation."""
    vocabulary, words = split_words(texts)
    hashes = hash_words(pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION))
    return Ragged(hashes[words.values], words.offsets)


class _LabelledSample:
    """Labelled texts with an index of their distinct (text, word) pairs."""

    def __init__(self, words: Ragged, is_toxic: np.ndarray):
        self.words = words
        self.is_toxic = is_toxic
        self.owners = words.owners().astype(np.int32)
        encoded = pa.array(words.values).dictionary_encode()
        self.word_numbers = encoded.indices.to_numpy()
        self.size = max(1, len(encoded.dictionary))
        pair_keys = self.owners * np.int64(self.size) + self.word_numbers
        pair_keys.sort()
        pair_keys = np.delete(
            pair_keys, np.flatnonzero(pair_keys[1:] == pair_keys[:-1])
        )
        self.users, self.used = (
            part.astype(np.int32) for part in np.divmod(pair_keys, self.size)
        )

    def train(self, train_mask: np.ndarray, g_threshold: float) -> Dictionaries:
        class_masks = [train_mask & self.is_toxic, train_mask & ~self.is_toxic]
        doc_freqs = [
            np.bincount(self.used[mask[self.users]], minlength=self.size)
            for mask in class_masks
        ]
        dictionaries = []
        for mask, class_freq, other_freq in zip(
            class_masks, doc_freqs, doc_freqs[::-1]
        ):
            word_mask = (
                mask[self.owners]
                & _is_discriminative(class_freq, other_freq, g_threshold)[
                    self.word_numbers
                ]
            )
            filtered = Ragged(
                self.words.values[word_mask],
                lengths_to_offsets(np.bincount(self.owners[word_mask])),
            )
            dictionaries.append(
                _train_dictionary(list(filter(None, filtered.packed())))
            )
        return Dictionaries(*dictionaries)

    def unseen_margins(self, g_threshold: float) -> tuple[Ragged, np.ndarray]:
        folds = [np.arange(len(self.words)) % _FOLDS == fold for fold in range(_FOLDS)]
        margins = [
            self.train(~fold, g_threshold).margins(self.words.take(fold))
            for fold in folds
        ]
        return Ragged.joined(margins), np.concatenate(
            [self.is_toxic[fold] for fold in folds]
        )


def _is_discriminative(
    class_freq: np.ndarray, other_freq: np.ndarray, g_threshold: float
) -> np.ndarray:
    """Return a mask of words overrepresented in one class, by minimum lift and a G-test."""
    prior = (class_freq.sum() + 1) / (class_freq.sum() + other_freq.sum() + 2)
    total_freq = np.maximum(class_freq + other_freq, 1)
    log_ratio = class_freq * np.log(np.maximum(class_freq, 1) / (total_freq * prior))
    log_ratio += other_freq * np.log(
        np.maximum(other_freq, 1) / (total_freq * (1 - prior))
    )
    return (log_ratio >= g_threshold) & (
        class_freq * (1 - prior) >= _MIN_LIFT * other_freq * prior
    )


def _train_dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=64, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw dictionary.
        return b"".join(samples)[-_DICTIONARY_BYTES:]


def _compressed_lengths(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    # Load as raw content so both dictionaries encode matches with the same entropy tables.
    content = dictionary.rjust(_DICTIONARY_BYTES, b"\xff")
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY, min_match=5, hash_log=17, search_log=3
        ),
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _deduplicate_by_minhash(words: Ragged) -> np.ndarray:
    """Return a mask of texts that share no MinHash with an earlier text or are too short to shingle.

    Without deduplication, every word in a heavily duplicated text would appear discriminative.
    """
    is_first = np.ones(len(words), bool)
    eligible_indices = np.flatnonzero(words.lengths >= 5)
    shingle_counts = words.lengths[eligible_indices] - 4
    starts = concat_ranges(words.offsets[eligible_indices], shingle_counts)
    shingles = sum(
        words.values[starts + offset] * np.uint64(2 * offset + 1) for offset in range(5)
    )
    for multiplier in (
        np.random.default_rng(0).integers(1 << 64, size=4, dtype=np.uint64) | 1
    ):
        minhashes = np.minimum.reduceat(
            shingles * multiplier, lengths_to_offsets(shingle_counts)[:-1]
        )
        is_first[
            np.delete(eligible_indices, np.unique(minhashes, return_index=True)[1])
        ] = False
    return is_first


def _find_best_threshold(margins: np.ndarray, is_toxic: np.ndarray) -> int:
    """Return the positive margin threshold that maximizes Youden's J over the labelled windows."""

    def youden_j(threshold: int) -> float:
        return (margins[is_toxic] >= threshold).mean() - (
            margins[~is_toxic] >= threshold
        ).mean()

    return max(np.unique(margins[margins > 0]).tolist(), key=youden_j, default=1)


def _build_features(margins: Ragged, min_margin: int) -> np.ndarray:
    """Build each text's features: an intercept and the log-scaled maximum margin sum per span size.

    Text length alone never affects the score.
    """
    prefix_sums = lengths_to_offsets(
        np.where(margins.values >= min_margin, margins.values, 0)
    )
    starts = np.arange(len(margins.values))
    text_ends = margins.offsets[1:][margins.owners()]
    columns = [np.ones(len(margins))]
    for span_size in _SPAN_SIZES:
        span_sums = (
            prefix_sums[np.minimum(starts + span_size, text_ends)] - prefix_sums[:-1]
        )
        columns.append(
            np.log1p(np.maximum.reduceat(span_sums, margins.offsets[:-1]) / 8)
        )
    return np.column_stack(columns)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, positive_rate: float
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression with non-negative coefficients and return its loss and weights.

    The intercept is unconstrained. Samples are reweighted to match the corpus ``positive_rate``.
    """
    sample_weights = np.where(
        labels, positive_rate / labels.mean(), (1 - positive_rate) / (1 - labels.mean())
    )
    active = np.ones(features.shape[1], bool)
    ridge = np.diag(np.append(0, np.full(len(active) - 1, 0.03)))
    while True:
        active_features = features * active
        weights = np.zeros(len(active))
        for _ in range(30):
            probs = _sigmoid(active_features @ weights)
            gradient = (
                active_features.T @ (sample_weights * (probs - labels))
                + ridge @ weights
            )
            hessian = (
                active_features.T
                * (sample_weights * probs * (1 - probs))
                @ active_features
                + ridge
            )
            weights -= np.linalg.solve(hessian, gradient)
        if weights[1:].min() >= 0:
            return (
                sample_weights
                @ np.logaddexp(
                    0, np.where(labels, -1, 1) * (active_features @ weights)
                ),
                weights,
            )
        active[1 + weights[1:].argmin()] = False


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
