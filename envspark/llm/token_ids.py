"""Token ids from a ``tokenizers`` definition, inside tasks."""

from __future__ import annotations

import os
import string
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from envspark.llm.batches import to_binary_array, flatten_bytes, to_python_list

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 500

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class Encoder:
    """A tokenizer that can be broadcast. Each worker builds its own from the JSON definition.

    With ``by_word``, a worker encodes each distinct word only once, which is several times faster.
    That is right only for tokenizers that drop white space, never join across it, and never join
    a letter with a full stop or comma after it.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        self._definition = definition
        self._by_word = by_word
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets between the texts."""
        if self._by_word:
            split = pc.ascii_split_whitespace(_separate_punctuation(texts))
            words = split.flatten().dictionary_encode()
            firsts = split.offsets.to_numpy()
            packed = self._word_ids(to_python_list(words.dictionary)).take(
                words.indices
            )
        else:
            packed = pa.array(self._each(to_python_list(texts)))
            firsts = slice(None)
        ids, offsets = flatten_bytes(packed)
        return ids.view(TOKEN_ID_DTYPE), offsets[firsts] // TOKEN_ID_DTYPE.itemsize

    def _word_ids(self, words: list[str]) -> pa.Array:
        """Each word's ids, as bytes."""
        encoded = list(map(self._known.get, words))
        unknown = [place for place, ids in enumerate(encoded) if ids is None]
        unknown.sort(key=lambda place: words[place].isalpha())
        for first in range(0, len(unknown), _WORDS_PER_CALL):
            places = unknown[first : first + _WORDS_PER_CALL]
            new = [words[place] for place in places]
            for place, word, ids in zip(places, new, self._together(new), strict=True):
                encoded[place] = ids
                if (
                    len(self._known) < _MAX_CACHED_WORDS
                    and len(word) <= _MAX_CACHED_WORD_LENGTH
                ):
                    self._known[word] = ids
        return pa.array(encoded, pa.large_binary())

    def _together(self, words: list[str]) -> list[bytes]:
        """Each word's ids from a single call, where the tokens that end a word tell them apart."""
        if not all(map(str.isalpha, words)):
            return self._each(words)
        (packed,) = self._each([" ".join(words)])
        ends = (
            np.flatnonzero(self._ends_word[np.frombuffer(packed, TOKEN_ID_DTYPE)]) + 1
        )
        if len(ends) != len(words):
            return self._each(words)
        return [
            packed[a:b]
            for a, b in pairwise([0, *(ends * TOKEN_ID_DTYPE.itemsize).tolist()])
        ]

    def _each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        ends[
            [n for token, n in vocabulary.items() if suffix and token.endswith(suffix)]
        ] = True
        return ends

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, on which further threads would only spin.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """The texts with a space between a letter and its full stop or comma, for fewer new words."""
    data, offsets = flatten_bytes(texts)
    stops = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    cuts = stops[_IS_LETTER[data[stops]]] + 1
    spaced = to_binary_array(
        np.insert(data, cuts, ord(" ")), offsets + cuts.searchsorted(offsets)
    )
    return spaced.view(pa.string())
