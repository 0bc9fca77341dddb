"""Subword ids from a vocabulary file of the ``tokenizers`` library."""

import os
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from headcount.llm.word_numbers import WordIndexer
from headcount.llm.words import Ragged, lengths_to_offsets

DEFAULT_FILE = "word_bpe_49k.json"

_REMEMBERED_BYTES = 96 << 20
_WORDS_PER_CALL = 256

# Letters, and then any marks that start neither a contraction nor a special token.
_PUNCTUATION_PATTERN = r'[!"#$%&()*+,\-./:;=>?@]'
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+{_PUNCTUATION_PATTERN}*$"
_LOWERCASE_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

# Text that shows whether a tokenizer heeds case or looks across white space or punctuation.
_PROBE_TEXT = " It's 12 34,  A\tb\nc\r\n\nd\x0be\x0cf . 's \u0301e ΟΣ Σ ! ? The End. Café, etc... Oh?!) "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, which travels with the tasks, and the id that ends a document."""

    definition: str
    size: int
    end_id: int

    @classmethod
    def load(cls, path: str | None = None, end_id: int | None = None) -> "Vocabulary":
        """Read a tokenizer file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        Unless ``end_id`` is given, the vocabulary's last id ends a document.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = file.read_text(encoding="utf-8")
        size = Tokenizer.from_str(definition).get_vocab_size()
        end_id = size - 1 if end_id is None else end_id
        return cls(definition, max(size, end_id + 1), end_id)

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian type that holds every id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of each whole text and then ``end_id``. A null text is empty."""
        ids = _get_encoder(self.definition, self.dtype).encode(texts.fill_null(""))
        return ids.ended_with(self.end_id)


class _CachingEncoder:
    """Remembers the ids of words, if the tokenizer is uncased and treats each word alone."""

    def __init__(self, definition: str, dtype: np.dtype):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = dtype
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()
        added = self.tokenizer.get_added_tokens_decoder().values()
        probe = pa.array([_PROBE_TEXT])
        self.by_word = (
            bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))
            and all(re.fullmatch(r"[<\[]\S+", token.content) for token in added)
            and self._encode_by_word(probe).packed()
            == self._encode_whole(probe).packed()
        )

    def encode(self, texts: pa.Array) -> Ragged:
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        encode = partial(self.tokenizer.encode, add_special_tokens=False)
        rows = [
            np.array(encode(text).ids, self.dtype).tobytes()
            for text in texts.to_pylist()
        ]
        return Ragged.unpacked(rows, self.dtype)

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        # A task that was broken off can leave words without their ids.
        is_torn = self._words.count != len(self._ids)
        held = self._words.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
        if is_torn or held > _REMEMBERED_BYTES:
            self._forget()
        numbers, new = self._words.number(texts)
        self._learn(new)
        return numbers.expand(self._ids)

    def _forget(self) -> None:
        self._words, self._ids = WordIndexer(), Ragged.unpacked([], self.dtype)

    def _learn(self, new: pa.Array) -> None:
        """Both "End." and "end," need just the ids of "end", which leaves far fewer to find."""
        bare = pc.replace_substring_regex(
            pc.utf8_lower(new), f"{_PUNCTUATION_PATTERN}+$", r" \0"
        )
        bare = pc.if_else(pc.match_substring_regex(new, _PLAIN_WORD_PATTERN), bare, new)
        parts, new_parts = self._words.number(bare)
        is_unchanged = pc.equal(bare, new).to_numpy(zero_copy_only=False)
        encoded = self._encode_bare_words(new.filter(is_unchanged))
        of_unchanged = Ragged(
            encoded.values, encoded.offsets[lengths_to_offsets(is_unchanged)]
        )
        of_parts = self._encode_bare_words(new_parts)
        of_new = parts.expand(Ragged.joined([self._ids, of_unchanged, of_parts]))
        self._ids = Ragged.joined([self._ids, of_new, of_parts])

    def _encode_bare_words(self, words: pa.Array) -> Ragged:
        is_simple = pc.equal(pc.utf8_trim(words, _LOWERCASE_LETTERS), "").to_numpy(
            zero_copy_only=False
        )
        words = words.to_numpy(zero_copy_only=False)
        parts = [Ragged.unpacked([], self.dtype)]
        parts += map(self._by_model, batched(words[is_simple], _WORDS_PER_CALL))
        parts += map(self._by_tokenizer, batched(words[~is_simple], _WORDS_PER_CALL))
        return Ragged.joined(parts).take(
            np.argsort(~is_simple, kind="stable").argsort()
        )

    def _by_model(self, words: Sequence[str]) -> Ragged:
        """Words of small letters need no normalising or splitting."""
        letters = self._letters_for_model
        spelled = (
            word if word.isascii() else word.translate(letters) for word in words
        )
        tokens = list(map(self.tokenizer.model.tokenize, spelled))
        ids = np.array([token.id for own in tokens for token in own], self.dtype)
        return Ragged(ids, lengths_to_offsets(list(map(len, tokens))))

    def _by_tokenizer(self, words: Sequence[str]) -> Ragged:
        encoded = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return Ragged(np.array(encoded.ids, self.dtype), offsets)

    @cached_property
    def _letters_for_model(self) -> dict[int, str]:
        if not (splitter := self.tokenizer.pre_tokenizer):
            return {}
        return {
            ord(letter): splitter.pre_tokenize_str(letter)[0][0]
            for letter in _LOWERCASE_LETTERS
        }


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)
