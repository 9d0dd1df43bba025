"""Vocabulary of words and character n-grams for the toxicity network's embeddings.

Few documents are labelled and most words are rare, so a network with an embedding for every word
would overfit. The vocabulary is therefore limited to common terms and terms that are significantly
overrepresented under label 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanlens.llm.ragged import parent_indices
from loanlens.llm.text import TokenizedWords, hash_char_ngrams, hash_strings

NGRAM_SIZES = (4, 5, 6, 7)

_MAX_COMMON_TERMS = 128
_MAX_DISCRIMINATIVE_TERMS = 8_192
_MIN_RATIO = 8
_MIN_COUNT = 5


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary of term hashes: whole words first, then the n-grams of each size.

    Term ids follow that order. ``evidence`` is the log ratio of a discriminative term's frequencies
    under the two labels, and 0 for a term that is common but not discriminative.
    """

    terms: list[np.ndarray]
    evidence: np.ndarray

    @classmethod
    def fit(cls, words: TokenizedWords, labels: np.ndarray) -> Lexicon:
        """Build the vocabulary from labelled texts, counting each word once per text."""
        n_words = len(words.distinct)
        occurrences = np.sort(parent_indices(words.lengths) * n_words + words.codes)
        text_ids, codes = np.divmod(
            occurrences[np.diff(occurrences, prepend=-1) > 0], max(n_words, 1)
        )
        by_label = [
            np.bincount(codes[labels[text_ids] == y], minlength=n_words) for y in (0, 1)
        ]
        counts = np.stack(by_label)
        term_groups = _extract_terms(words.distinct)
        terms, log_ratios = zip(
            *[
                _select_terms(hashes, counts[:, word_ids])
                for hashes, word_ids in term_groups
            ]
        )
        return cls(list(terms), np.concatenate(log_ratios))

    @property
    def n_words(self) -> int:
        """The number of whole-word terms."""
        return len(self.terms[0])

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching term ids, flattened in word order, and the match count per word."""
        term_ids, word_ids, offset = [], [], 0
        for terms, (hashes, hash_word_ids) in zip(self.terms, _extract_terms(words)):
            indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
            term_ids.append(offset + indices[indices >= 0])
            word_ids.append(hash_word_ids[indices >= 0])
            offset += len(terms)
        word_ids = np.concatenate(word_ids)
        order = np.argsort(word_ids, kind="stable")
        return np.concatenate(term_ids)[order], np.bincount(
            word_ids, minlength=len(words)
        )


def normalized_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize texts into lowercase words, stripping leading and trailing punctuation."""
    words = TokenizedWords.of(texts)
    matches = pc.extract_regex(
        pc.utf8_lower(words.distinct), r"(?P<core>[\pL\pN](?:.*[\pL\pM\pN])?)"
    )
    return words.respelled(pc.struct_field(matches, "core").fill_null(""))


def _extract_terms(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield hash_strings(words), np.arange(len(words))
    for ngram_size in NGRAM_SIZES:
        yield hash_char_ngrams(words, ngram_size)


def _select_terms(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select common terms and those that pass a G-test corrected for multiple comparisons."""
    terms, term_ids = np.unique(hashes, return_inverse=True)
    observed = np.stack([np.bincount(term_ids, row, len(terms)) for row in counts])
    totals = observed.sum(axis=0)
    class_priors = (observed.sum(axis=1, keepdims=True) + 1) / (totals.sum() + 2)
    expected = np.maximum(totals, 1) * class_priors
    scores = (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    negative_freq, positive_freq = (observed + class_priors) / class_priors
    threshold = np.log(1 + np.count_nonzero(totals >= _MIN_COUNT))
    is_discriminative = (scores > threshold) & (
        positive_freq > _MIN_RATIO * negative_freq
    )

    n_discriminative = min(
        _MAX_DISCRIMINATIVE_TERMS, np.count_nonzero(is_discriminative)
    )
    top_term_ids = np.argsort(-scores * is_discriminative, kind="stable")[
        :n_discriminative
    ]
    selected = np.union1d(
        top_term_ids, np.argsort(-totals, kind="stable")[:_MAX_COMMON_TERMS]
    )
    return (
        terms[selected],
        (is_discriminative * np.log(positive_freq / negative_freq))[selected],
    )
