"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from billsentry.llm.arrays import unpack_binary
from billsentry.llm.words import split_words

# Letters that normalize independently of adjacent letters, and punctuation that ends a word.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '!"#$%&)*,.:;?'
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")


class CachingEncoder:
    """Encoder that produces the same ids as the tokenizer, without adding special tokens.

    A tokenizer that drops whitespace encodes each word independently. In that case ids are cached
    for about ``cached_words`` words, which avoids most of the work. Frequent words tend to appear
    early, so the most recently added entries are evicted first.
    """

    def __init__(self, definition: str, cached_words: int = 700_000):
        self._definition = definition
        self._cached_words = cached_words
        tokenizer = _load_tokenizer(definition)
        self.dtype = np.dtype(
            "H" if max(tokenizer.get_vocab().values()) < 1 << 16 else "I"
        )
        self._by_word = _drops_whitespace(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text in them."""
        cache = _get_word_id_cache(self._definition, self.dtype.char)
        if not self._by_word:
            return unpack_binary(
                pa.array(map(cache.encode, texts.to_pylist()), pa.binary()), self.dtype
            )
        if len(cache) > self._cached_words:
            for _ in range(len(cache) - self._cached_words * 3 // 4):
                cache.popitem()
        words = split_words(texts)
        packed_ids = list(
            map(cache.__getitem__, words.vocabulary.to_numpy(zero_copy_only=False))
        )
        return words.expand(
            *unpack_binary(pa.array(packed_ids, pa.binary()), self.dtype)
        )


class _WordIdCache(dict[str, bytes]):
    """Cache of packed token ids by word, computed on first access.

    Normalization and pre-tokenization dominate tokenizer runtime. If probing shows that the
    tokenizer is case-insensitive and splits off trailing punctuation, a plain word is passed
    directly to the model, and the result is reused for all its case and punctuation variants.
    """

    def __init__(self, tokenizer: Tokenizer, type_code: str):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._type_code = type_code
        self._spelling = {
            ord(letter): _preprocess_text(tokenizer, letter) for letter in _LETTERS
        }
        probes = [
            _LETTERS + _PUNCTUATION,
            *_LETTERS,
            *(f"Thing{mark}" for mark in _PUNCTUATION),
        ]
        if any(self[word] != self.encode(word) for word in probes):
            self._spelling.clear()
            self.clear()

    def __missing__(self, word: str) -> bytes:
        plain_match = self._spelling and _PLAIN_WORD_PATTERN.fullmatch(word)
        if not plain_match:
            ids = self.encode(word)
        elif plain_match[2] or not word.islower():
            ids = self[plain_match[1].lower()] + self[plain_match[2]]
        else:
            tokens = self._model.tokenize(word.translate(self._spelling))
            ids = array(self._type_code, [token.id for token in tokens]).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Encode any text as packed token ids using the full tokenizer pipeline."""
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array(self._type_code, ids).tobytes()


@lru_cache(maxsize=1)
def _get_word_id_cache(definition: str, type_code: str) -> _WordIdCache:
    """Return the worker process's shared cache, so that tasks reuse entries from earlier tasks."""
    return _WordIdCache(_load_tokenizer(definition), type_code)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _preprocess_text(tokenizer: Tokenizer, text: str) -> str:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is not None:
        text = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text


def _drops_whitespace(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " It's  12\tO'Clock,\n\ncafé\r\x0b\x0cend. "
    text_encoding = tokenizer.encode(probe, add_special_tokens=False)
    word_encoding = tokenizer.encode(
        probe.split(), is_pretokenized=True, add_special_tokens=False
    )
    return text_encoding.ids == word_encoding.ids and all(
        token.split() == [token] for token in added_tokens
    )
