"""Score text quality with weighted k-nearest neighbours (k-NN) in a latent semantic space."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanlens.llm.labelled import collect_sample, labelled_sample
from loanlens.llm.ragged import parent_indices, row_lists
from loanlens.llm.runtime import select_id_and_text, make_text_udf
from loanlens.llm.text import (
    Spans,
    TokenizedWords,
    splitmix64_finalize,
    hash_strings,
    get_utf8_buffers,
)

# There are four feature groups, each with its own range of columns.
_WORD_BUCKETS = 384
_BYTE_PAIR_BUCKETS = 384
_GAP_BUCKETS = 12
_CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, ".,")
_LENGTH_BIN_EDGES = (2, 4, 7, 16)
_WORD_SHAPE_DIMS = (
    len(_CHARACTER_CLASSES) + 1,
    len(_CHARACTER_CLASSES) + 1,
    len(_LENGTH_BIN_EDGES) + 1,
)
_N_TERMS = (
    _WORD_BUCKETS + _BYTE_PAIR_BUCKETS + int(np.prod(_WORD_SHAPE_DIMS)) + _GAP_BUCKETS
)

_BLOCK_ROWS = 128


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding a latent projection and the labelled documents' unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    sharpness: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted fraction of each text's nearest neighbours that have label 1."""
        features = term_profiles(texts)
        vectors = _normalize_rows(features @ self.projection)
        blocks = np.split(vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS))
        has_words = features[:, :_WORD_BUCKETS].any(axis=1)
        return np.where(
            has_words, np.concatenate([self.vote(block) for block in blocks]), 0.0
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Score unit vectors by brute-force k-NN, including all ties for the k-th neighbour."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.vectors.T
        kth = max(len(self.labels) - self.n_neighbours, 0)
        nearest = np.flatnonzero(
            similarities >= np.partition(similarities, kth, axis=1)[:, kth, None]
        )
        rows, neighbours = np.divmod(nearest, len(self.labels))
        weights = (
            np.maximum(similarities.flat[nearest], 0).astype(float) ** self.sharpness
        )
        positive_weight = np.bincount(rows, weights * self.labels[neighbours])
        total_weight = np.bincount(rows, weights)
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(vectors), 0.5),
            where=total_weight > 0,
        )

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialize the model to plain arrays."""
        return {name: np.asarray(value) for name, value in vars(self).items()}

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> QualityModel:
        """Deserialize a model from the output of ``to_arrays``."""
        return cls(**{name: array[()] for name, array in arrays.items()})


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_192,
    dimensions: int = 48,
    n_neighbours: int = 15,
    sharpness: float = 24.0,
) -> QualityModel:
    """Fit the model on a ``labelled_sample`` of at most ``max_rows`` documents.

    The latent space is a truncated SVD of IDF-weighted term profiles. Each neighbour is weighted
    by its cosine similarity raised to the power ``sharpness``. Only the profiles (4 KB each) are
    collected to the driver, and the model stores ``max_rows * dimensions`` values.
    """
    features_udf = make_text_udf(
        docs.sparkSession, lambda texts: row_lists(term_profiles(texts)), "array<float>"
    )
    sample = labelled_sample(docs, labels, max_rows).withColumn(
        "profile", features_udf("text")
    )
    sample = collect_sample(sample.drop("text"))
    features = (
        sample["profile"].combine_chunks().flatten().to_numpy().reshape(-1, _N_TERMS)
    )

    idf = 1 + np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0)))
    tfidf = _normalize_rows(features * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(float))
    components = eigenvectors[:, ::-1][:, : min(dimensions, len(features))]
    projection = (idf[:, None] * components).astype(np.float32)
    vectors = _normalize_rows(features @ projection)
    return QualityModel(
        projection, vectors, sample["label"].to_numpy(), n_neighbours, sharpness
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each row, based only on its text.

    Text that is null or has no words scores 0. Text that is not similar to any labelled document
    scores 0.5, including when the model has no labelled documents.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.score(texts)),
        "double",
    )
    return select_id_and_text(docs).select("doc_id", score_udf("text").alias("score"))


def term_profiles(texts: pa.Array) -> np.ndarray:
    """Return square-root term frequencies per text, normalized to weight feature groups equally.

    Words and byte bigrams capture content. Word shapes and the gaps between repeated word bigrams
    capture markup, all-caps text and repetition independently of vocabulary.
    """
    words = TokenizedWords.of(texts)
    doc_indices = parent_indices(words.lengths)
    word_buckets = (hash_strings(words.distinct) % _WORD_BUCKETS).astype(np.int64)
    feature_groups = [
        (doc_indices, word_buckets[words.codes], _WORD_BUCKETS),
        (*_byte_pairs(texts), _BYTE_PAIR_BUCKETS),
        (
            doc_indices,
            _word_shapes(words.distinct)[words.codes],
            np.prod(_WORD_SHAPE_DIMS),
        ),
        (*_recurrence_gaps(words), _GAP_BUCKETS),
    ]
    counts = [
        np.bincount(
            rows * n_buckets + buckets, minlength=len(texts) * n_buckets
        ).reshape(-1, n_buckets)
        for rows, buckets, n_buckets in feature_groups
    ]
    return np.hstack(
        [_normalize_rows(np.sqrt(group, dtype=np.float32)) for group in counts]
    )


def _byte_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    utf8_bytes, offsets = get_utf8_buffers(texts)
    next_bytes = np.roll(utf8_bytes, -1)
    next_bytes[offsets[offsets > 0] - 1] = ord(" ")
    buckets = (
        splitmix64_finalize(np.arange(1 << 16, dtype=np.uint64)) % _BYTE_PAIR_BUCKETS
    ).astype(np.int16)
    return (
        parent_indices(np.diff(offsets)),
        buckets[utf8_bytes.astype(np.uint16) << 8 | next_bytes],
    )


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's first and last character class and its length bin as a single index."""
    byte_classes = np.where(np.arange(256) < 128, len(_CHARACTER_CLASSES), 0)
    for class_id, chars in enumerate(_CHARACTER_CLASSES):
        byte_classes[list(chars.encode())] = class_id
    utf8_bytes, offsets = get_utf8_buffers(words)
    first = byte_classes[utf8_bytes[offsets[:-1]]]
    last = byte_classes[utf8_bytes[offsets[1:] - 1]]
    length_bins = np.searchsorted(_LENGTH_BIN_EDGES, np.diff(offsets), "right")
    return np.ravel_multi_index((first, last, length_bins), _WORD_SHAPE_DIMS)


def _recurrence_gaps(words: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
    """Bucket word bigrams by log distance to their previous occurrence in the text (0 if none)."""
    bigrams = Spans.windows(words.lengths, 2)
    keys = (
        words.codes[bigrams.starts] * np.int64(len(words.distinct))
        + words.codes[bigrams.ends - 1]
    )
    order = np.argsort(keys, kind="stable")
    doc_indices = parent_indices(bigrams.counts)[order]
    repeats = np.flatnonzero((np.diff(keys[order]) == 0) & (np.diff(doc_indices) == 0))
    buckets = np.zeros(len(keys), np.int64)
    buckets[repeats + 1] = np.minimum(
        1 + np.log2(np.diff(order)[repeats]), _GAP_BUCKETS - 1
    )
    return doc_indices, buckets


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
