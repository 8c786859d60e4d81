"""Encode batches of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import functools
import itertools
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from streamtally.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from streamtally.llm.words import CASE_SENSITIVE, Words

MAX_REMEMBERED_WORDS = 750_000
WORDS_PER_CALL = 256

_PROBE = "It's  42,\tnaïve\r\nwords\x0b-\x0cand more "


@dataclass(frozen=True)
class TokenizerSpec:
    """A serialized tokenizer definition.

    Set ``by_word`` if the tokenizer discards whitespace and encodes each word independently. Each
    worker then caches token ids per word, which gives the same output several times faster.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str | Path, by_word: bool = False) -> TokenizerSpec:
        """Load a tokenizer file. Executors receive its content and do not need a local copy."""
        definition = Path(path).read_text(encoding="utf-8")
        if by_word:
            tokenizer = Tokenizer.from_str(definition)
            encode = functools.partial(tokenizer.encode, add_special_tokens=False)
            if encode(_PROBE).ids != encode(_PROBE.split(), is_pretokenized=True).ids:
                raise ValueError(f"{path} does not encode each word by itself.")
        return cls(definition, by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text counts, without adding special tokens."""
        return _get_encoder(self).encode(texts)


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = functools.partial(self.tokenizer.encode, add_special_tokens=False)
        ids = [
            np.array(encode(text or "").ids, np.uint32) for text in texts.to_pylist()
        ]
        return np.concatenate(ids), np.fromiter(map(len, ids), np.int64)


class _WordEncoder:
    """Encoder that caches token ids for the first words seen, which include the frequent ones."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self.counts = np.zeros(0, np.int32)
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self.ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, CASE_SENSITIVE)
        dict_encoded = words.values.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        offsets = lengths_to_offsets(self.counts)
        counts = self.counts[cache_indices]
        ids = self.ids[concat_ranges(offsets[cache_indices], counts)]

        cache_size = min(len(self.words), MAX_REMEMBERED_WORDS)
        self.words, self.counts = self.words[:cache_size], self.counts[:cache_size]
        self.ids = self.ids[: offsets[cache_size]]
        return ids, row_sums(counts, words.bounds)

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache new words, and return the cache index of each of ``distinct_words``."""
        positions = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)

        use_fast_path = (
            pc.utf8_is_alpha(distinct_words).to_numpy(zero_copy_only=False)
            & self.ends_word.any()
        )
        for mask, encode in (use_fast_path, self._encode_joined), (
            ~use_fast_path,
            self._encode_apart,
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses], words = len(self.words) + np.arange(
                len(misses)
            ), distinct_words.take(misses)
            batches = itertools.batched(
                words.to_numpy(zero_copy_only=False), WORDS_PER_CALL
            )
            ids_and_counts = zip(
                (self.ids, self.counts), *map(encode, batches), strict=True
            )
            self.ids, self.counts = map(np.concatenate, ids_and_counts)
            self.words = pa.concat_arrays([self.words, words])
        return cache_indices

    def _encode_joined(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Fast path: encode alphabetic words as one string and split at end-of-word tokens."""
        (encoded,) = self.tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids])
        if len(ends) != len(words):
            return self._encode_apart(words)
        return ids, np.diff(ends, prepend=-1).astype(np.int32)

    def _encode_apart(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoded.word_ids, np.intp), minlength=len(words))
        return np.array(encoded.ids, np.uint32), counts.astype(np.int32)


@functools.lru_cache(maxsize=1)
def _get_encoder(spec: TokenizerSpec) -> _TextEncoder | _WordEncoder:
    """Return the encoder, cached per process and reused across tasks."""
    tokenizer = Tokenizer.from_str(spec.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _WordEncoder(tokenizer) if spec.by_word else _TextEncoder(tokenizer)
