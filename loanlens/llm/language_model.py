"""Per-language text likelihoods using naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, element_at, lit, pmod, xxhash64

from loanlens.llm.pages import primary_language
from loanlens.llm.ragged import reduce_lists
from loanlens.llm.runtime import ship_library
from loanlens.llm.text import TokenizedWords, hash_char_ngrams, iter_text_slices

UNDETERMINED = "und"

_HASH_BUCKETS = 1 << 16
# Fraction of each language's trigrams assumed to be noise, such as names and quotations.
_NOISE = 0.05
# Also divides the log-likelihoods: each letter is in three trigrams and would be triple-counted.
_NGRAM_SIZE = 3
# Language-independent tokens such as URLs, email addresses, numbers and identifiers.
_NON_PROSE_PATTERN = r"^[[:ascii:]]*[0-9@_=/][[:ascii:]]*$"


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios per language and trigram, relative to a uniform baseline.

    The first entry of ``languages`` is ``UNDETERMINED``, the baseline itself. It scores highest
    when a text matches none of the other languages.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return scores of shape (n_texts, n_languages); all zero for a text without letters."""
        words = TokenizedWords.of(texts)
        buckets, word_ids = _hash_trigrams(words.distinct)
        by_word = (
            np.bincount(word_ids, row[buckets], len(words.distinct))
            for row in self.log_ratios
        )
        by_text = [
            reduce_lists(np.add, sums[words.codes], words.lengths) for sums in by_word
        ]
        return np.stack(by_text, axis=1) / _NGRAM_SIZE

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialize the model to NumPy arrays."""
        return {"languages": np.array(self.languages), "log_ratios": self.log_ratios}

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> LanguageModel:
        """Deserialize a model from the output of ``to_arrays``."""
        return cls(tuple(arrays["languages"].tolist()), arrays["log_ratios"])


def fit_language_model(
    docs: DataFrame, rows_per_language: int = 5_000
) -> LanguageModel:
    """Fit a trigram model on up to about ``rows_per_language`` full texts per ``lang``.

    Rows whose ``lang`` is not a valid language tag are ignored. Up to 65,536 counts per language
    are collected to the driver.
    """
    ship_library(docs.sparkSession)
    labelled = docs.select("doc_id", "text", primary_language("lang").alias("lang"))
    labelled = labelled.filter(col("lang") != UNDETERMINED)
    sizes = dict(sorted(labelled.groupBy("lang").count().collect()))
    counts = np.zeros((1 + len(sizes), _HASH_BUCKETS))
    if sizes:
        lang_id = array_position(lit(list(sizes)), col("lang")).cast("int")
        sample_key = pmod(
            xxhash64("doc_id"), element_at(lit(list(sizes.values())), lang_id)
        )
        sample = labelled.filter(sample_key < rows_per_language).select(
            "text", lang_id.alias("language")
        )
        partial_counts = sample.mapInArrow(
            _count_trigrams, "language long, slot long, n double"
        )
        totals = (
            partial_counts.groupBy("language", "slot")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts[totals["language"].to_numpy(), totals["slot"].to_numpy()] = totals[
            "n"
        ].to_numpy()

    # Witten-Bell smoothing: a higher ratio of distinct trigrams reserves more mass for unseen ones.
    n_seen = counts.sum(axis=1, keepdims=True)
    n_distinct = (counts > 0).sum(axis=1, keepdims=True)
    p_unseen = np.maximum((n_distinct + 1) / (n_seen + n_distinct + 1), _NOISE)
    ratios = p_unseen + (1 - p_unseen) * _HASH_BUCKETS * counts / np.maximum(n_seen, 1)
    return LanguageModel((UNDETERMINED, *sizes), np.log(ratios).astype(np.float32))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang_id in pc.unique(batch["language"]).to_pylist():
            counts = np.zeros(_HASH_BUCKETS)
            lang_mask = pc.equal(batch["language"], lang_id)
            for _, texts in iter_text_slices(batch["text"].filter(lang_mask)):
                words = TokenizedWords.of(texts)
                buckets, word_ids = _hash_trigrams(words.distinct)
                counts += np.bincount(
                    buckets, np.bincount(words.codes)[word_ids], _HASH_BUCKETS
                )
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(seen), lang_id),
                    "slot": seen,
                    "n": counts[seen],
                }
            )


def _hash_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source word index of each letter trigram in ``words``."""
    lowercase = pc.utf8_lower(words)
    non_alpha = pc.invert(pc.utf8_is_alpha(lowercase))
    cleaned = pc.replace_substring_regex(
        lowercase.filter(non_alpha), rf"{_NON_PROSE_PATTERN}|[^\pL\pM]+", ""
    )
    hashes, word_ids = hash_char_ngrams(
        pc.replace_with_mask(lowercase, non_alpha, cleaned), _NGRAM_SIZE
    )
    return (hashes % _HASH_BUCKETS).astype(np.int64), word_ids
