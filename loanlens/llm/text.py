"""Words and hashes of many texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from loanlens.llm.ragged import (
    bounded_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_SLICE_BYTES = 4 << 20
MAX_SLICE_ROWS = 4_096

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Runs of whole texts of bounded size, each with its rows.

    A null becomes the empty text, and bytes that are not UTF-8 become U+FFFD.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for rows in bounded_slices(sizes, MAX_SLICE_BYTES, MAX_SLICE_ROWS):
        part = texts[rows].fill_null("").cast(pa.string())
        try:
            part.validate(full=True)
        except pa.ArrowInvalid:
            raw = part.cast(pa.binary()).to_pylist()
            part = pa.array([text.decode(errors="replace") for text in raw])
        yield rows, part
        # Workers are reused, and NumPy cannot use what Arrow's allocator keeps for itself.
        pa.default_memory_pool().release_unused()


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A view of the UTF-8 bytes of texts without nulls, and the offsets of the texts in it."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content, offsets.astype(np.int64) - offsets[0]


@dataclass(frozen=True)
class TokenizedWords:
    """The words of some texts: ``lengths`` per text, and ``codes`` that index ``distinct``.

    Most words recur, so whatever depends on the word alone is computed for ``distinct`` only.
    """

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedWords:
        """Split texts without nulls as ``WORD_PATTERN`` does."""
        parts = pc.ascii_split_whitespace(texts)
        # White space at either end of a text leaves an empty part there.
        is_word = pc.not_equal(parts.values, "")
        owners = pc.list_parent_indices(parts).filter(is_word).to_numpy()
        coded = parts.values.filter(is_word).dictionary_encode()
        lengths = np.bincount(owners, minlength=len(texts))
        return cls(coded.dictionary, coded.indices.to_numpy(), lengths)

    def respelled(self, spellings: pa.Array) -> TokenizedWords:
        """The same words with ``spellings`` for the distinct ones, of which some may now merge."""
        coded = spellings.dictionary_encode()
        return TokenizedWords(
            coded.dictionary, coded.indices.to_numpy()[self.codes], self.lengths
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """The XXH64 of every word."""
        return hash_strings(self.distinct, seed)[self.codes]


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """The XXH64 of each string."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, raw, repeat(seed)), np.uint64, len(raw))


@dataclass(frozen=True)
class Spans:
    """Stretches ``[start, end)`` of a flat array, with ``counts`` of them in each of its lists."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def windows(cls, lengths: np.ndarray, width: int) -> Spans:
        """Every stretch of exactly ``width`` values within one list."""
        counts = np.maximum(lengths - width + 1, 0)
        starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        return cls(starts, starts + width, counts)

    @classmethod
    def shingles(cls, lengths: np.ndarray, width: int) -> Spans:
        """The ``windows``, and the whole of each list that is shorter but not empty."""
        counts = np.maximum(lengths - width + 1, lengths > 0)
        starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        return cls(
            starts, starts + np.repeat(np.minimum(lengths, width), counts), counts
        )

    def hashes(self, values: np.ndarray) -> np.ndarray:
        """Rabin-Karp hashes: each stretch of 64-bit values read as digits, modulo 2**64.

        The base is odd and so has an inverse, which turns the rolling update into a difference of
        prefix sums. The cost per stretch does not depend on its width.
        """
        prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_HASH_BASE_INVERSE, len(values)), out=prefix[1:])
        shift = _powers(_HASH_BASE, len(values))[self.ends - 1]
        return (prefix[self.ends] - prefix[self.starts]) * shift


def hash_char_ngrams(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` characters, with a mark at both ends of each word.

    Also returns, for each run, the number of its word.
    """
    marked = pc.binary_join_element_wise(" ", words, " ", "")
    points = np.frombuffer(
        str(get_utf8_buffers(marked)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    grams = Spans.windows(pc.utf8_length(marked).to_numpy(), width)
    return splitmix64_finalize(grams.hashes(points.astype(np.uint64))), parent_indices(
        grams.counts
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer, after which every bit of a value depends on all the others."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
