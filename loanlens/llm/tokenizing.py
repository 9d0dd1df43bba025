"""Text tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanlens.errors import SettingsError
from loanlens.llm.ragged import (
    bounded_slices,
    list_array,
    lengths_to_offsets,
    reduce_lists,
)
from loanlens.llm.text import TokenizedWords

# Token ids in a binary column are little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

WORD_CACHE_BYTES = 48 << 20

_ENCODE_BATCH_BYTES = 1 << 14
_ENCODE_BATCH_TEXTS = 2_048
_JOINED_WORDS = 64
_WHITESPACE_PROBE = " It's 12  o'clock,\tNew York\n\n(café)\x0b!\x0c?\r\nend. "


@dataclass(frozen=True)
class DocumentTokenizer:
    """A tokenizer that appends ``end_id`` to every document and adds no other special tokens.

    Its definition is serialized with it, so executors do not need a copy of the file.
    """

    definition: str = field(repr=False)
    end_id: int
    storage_type: np.dtype

    @classmethod
    def load(
        cls, filename: str, end_id: int, folder: str | None = None
    ) -> DocumentTokenizer:
        """Load a vocabulary file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), filename)
        if not path.is_file():
            raise SettingsError(
                f"there is no tokenizer at {path}; set TOKENIZER_DIR to its folder"
            )
        definition = path.read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            definition, end_id, np.dtype("<u2") if max_id < 1 << 16 else TOKEN_ID_DTYPE
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into flattened token ids and per-text counts, including end ids."""
        ids, lengths = _get_encoder(self.definition).encode(texts)
        ends = lengths_to_offsets(lengths)[1:]
        return np.insert(ids.astype(self.storage_type), ends, self.end_id), lengths + 1


class WordCachingEncoder:
    """Caches token ids per word, if the tokenizer splits on whitespace and discards it.

    This gives the same ids as encoding the full text, several times faster. Other tokenizers fall
    back to full texts. When the cache exceeds ``cache_bytes``, the least frequently used words are
    evicted.
    """

    def __init__(self, definition: str, cache_bytes: int = WORD_CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)
        self._by_word = self._ignores_spacing()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab().items()
        self._closing_ids = np.array(
            [token_id for token, token_id in vocab if suffix and token.endswith(suffix)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into flattened token ids and per-text token counts."""
        if not self._by_word:
            encoded = self._encode_each(texts)
            return (
                encoded.flatten().to_numpy(),
                encoded.value_lengths().to_numpy().astype(np.int64),
            )
        words = TokenizedWords.of(texts)
        encoded = self._look_up(words.distinct).take(words.codes)
        tokens_per_word = encoded.value_lengths().to_numpy().astype(np.int64)
        return encoded.flatten().to_numpy(), reduce_lists(
            np.add, tokens_per_word, words.lengths
        )

    def _ignores_spacing(self) -> bool:
        full_text_ids = self._encode_each(pa.array([_WHITESPACE_PROBE])).flatten()
        per_word_ids = self._encode_each(pa.array(_WHITESPACE_PROBE.split())).flatten()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return full_text_ids.equals(per_word_ids) and all(
            token.split() == [token] for token in added_tokens
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Using the cache as the probe side is cheaper than building a hash table from it per slice.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        self._uses[hits] += 1

        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_alpha, ~is_alpha)
        )
        misses = np.concatenate([alpha_misses, other_misses])
        encoded = self._encode_joined(words.take(alpha_misses)), self._encode_each(
            words.take(other_misses)
        )
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._uses = np.concatenate([self._uses, np.ones(len(misses), np.int64)])
        ids = self._ids.take(cache_indices)
        self._forget_rare_words()
        return ids

    def _forget_rare_words(self) -> None:
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._cache_bytes
        ):
            is_frequent = self._uses > 1
            self._words, self._ids = self._words.filter(is_frequent), self._ids.filter(
                is_frequent
            )
            self._uses = self._uses[is_frequent] // 2

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words, at half the cost of ``_encode_each`` if tokens mark word ends."""
        if len(self._closing_ids):
            offsets = np.append(np.arange(0, len(words), _JOINED_WORDS), len(words))
            lines = pc.binary_join(list_array(words, np.diff(offsets)), " ")
            ids = self._encode_each(lines).flatten().to_numpy()
            ends = np.flatnonzero(np.isin(ids, self._closing_ids)) + 1
            if len(ends) == len(words):
                return list_array(ids, np.diff(ends, prepend=0))
        return self._encode_each(words)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded = [self._ids[:0]]
        for rows in bounded_slices(
            pc.binary_length(texts).to_numpy(), _ENCODE_BATCH_BYTES, _ENCODE_BATCH_TEXTS
        ):
            batch = texts[rows].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
            encoded.append(list_array(flat_ids, np.fromiter(map(len, ids), np.int64)))
        return pa.concat_arrays(encoded)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordCachingEncoder:
    # Spark runs one task per core, so tokenizer threads would only oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordCachingEncoder(definition)
