"""Toxicity scoring with a recurrent network over overlapping sliding windows of text.

Each word's input vector concatenates its word embedding with its pooled character n-gram
embeddings. A text's score is the maximum over its windows, so a single toxic passage is enough to
flag a long document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, floor, octet_length, struct, xxhash64

from loanlens.llm.labelled import collect_sample, labelled_sample
from loanlens.llm.lexicon import Lexicon, normalized_words
from loanlens.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
)
from loanlens.llm.recurrent import (
    Adam,
    Parameters,
    ForwardPass,
    init_parameters,
    sigmoid,
)
from loanlens.llm.runtime import select_id_and_text, make_text_udf
from loanlens.llm.text import Spans, TokenizedWords, iter_text_slices
from loanlens.sources.literals import small_frame
from loanlens.sources.scratch import materialize, scratch_scope

WINDOW_WORDS = 96
STRIDE_WORDS = 72

_EMBEDDING_SIZE = 6
_HIDDEN_SIZE = 8
_SCORING_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05
_LONG_TEXT_BYTES = 16 << 10


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and network weights, with one ``embeddings`` row per lexicon term."""

    lexicon: Lexicon
    parameters: Parameters

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, or 0 for a text without words."""
        windows = _SlidingWindows(normalized_words(texts), self.lexicon)
        probabilities = sigmoid(windows.logits(self.parameters).astype(float))
        return reduce_lists(np.maximum, probabilities, windows.counts)

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialize the model to a dict of NumPy arrays."""
        return self.parameters | {
            "terms": np.concatenate(self.lexicon.terms),
            "term_offsets": lengths_to_offsets(
                [len(terms) for terms in self.lexicon.terms]
            ),
            "evidence": self.lexicon.evidence,
        }

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> ToxicityModel:
        """Deserialize a model from the output of ``to_arrays``."""
        parameters = dict(arrays)
        terms = np.split(parameters.pop("terms"), parameters.pop("term_offsets")[1:-1])
        return cls(Lexicon(terms, parameters.pop("evidence")), parameters)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 10 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a ``labelled_sample`` capped at ``max_rows`` full texts and ``max_bytes`` in total.

    If the sample exceeds the byte limit, the longest texts are dropped first.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        sample = materialize(labelled_sample(docs, labels, max_rows).dropna())
        size = octet_length("text")
        sort_key = struct(floor(size / _LONG_TEXT_BYTES), xxhash64("label", "doc_id"))
        sizes = sorted(
            sample.select(sort_key, "doc_id", "label", size.alias("size")).collect()
        )
        n_selected = np.searchsorted(
            np.cumsum([row.size for row in sizes]), max_bytes, "right"
        )
        keys = small_frame(
            spark, [row[1:3] for row in sizes[:n_selected]], "doc_id long, label int"
        )
        rows = collect_sample(sample.join(broadcast(keys), keys.columns))
    chunks = [chunk for _, chunk in iter_text_slices(rows["text"].combine_chunks())]
    texts = pa.chunked_array(chunks, pa.string()).combine_chunks()
    return train(texts, rows["label"].to_numpy(), rows["weight"].to_numpy(), seed=seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` in [0, 1] for each row, based only on its text.

    Null texts and texts without words score 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.score(texts)),
        "double",
    )
    return select_id_and_text(docs).select("doc_id", score_udf("text").alias("score"))


def train(
    texts: pa.Array,
    labels: np.ndarray,
    weights: np.ndarray,
    phases: int = 5,
    steps: int = 40,
    seed: int = 0,
) -> ToxicityModel:
    """Train the network on document-level labels, using multiple-instance learning.

    Each phase runs ``steps`` gradient steps on the top-scoring window of each text, ranked by
    lexicon evidence in the first phase and by the network's logits afterwards. Toxic texts without
    an indicative term could only be memorized, so they are skipped unless no toxic text has one.
    If there are no toxic examples, every text scores near 0.
    """
    is_unique = _is_mostly_unique(TokenizedWords.of(texts))
    words = normalized_words(texts.filter(is_unique))
    labels = labels[is_unique]
    weights = weights[is_unique]
    lexicon = Lexicon.fit(words, labels)
    rng = np.random.default_rng(seed)
    parameters = init_parameters(2 * _EMBEDDING_SIZE, _HIDDEN_SIZE, rng)
    embeddings = rng.normal(0, 0.02, (len(lexicon.evidence), _EMBEDDING_SIZE))
    embeddings[:, 0] = lexicon.evidence / 4
    parameters["embeddings"] = embeddings.astype(np.float32)
    if not labels.any():
        parameters["output"][:], parameters["output_bias"][:] = 0, -10
        return ToxicityModel(lexicon, parameters)

    windows = _SlidingWindows(words, lexicon)
    optimizer = Adam(parameters, _WEIGHT_DECAY)
    evidence = windows.evidence()
    is_supported_positive = (labels == 1) & (
        reduce_lists(np.maximum, evidence, windows.counts) > 0
    )
    train_indices = np.flatnonzero(
        (labels == 0) | is_supported_positive | ~is_supported_positive.any()
    )
    for phase in range(phases):
        top_windows = windows.worst(windows.logits(parameters) if phase else evidence)
        for step in range(steps):
            batch = rng.choice(train_indices, _TRAINING_BATCH_SIZE)
            grads = windows.gradients(
                parameters, top_windows[batch], labels[batch], weights[batch]
            )
            optimizer.step(
                grads, _LEARNING_RATE * (1 - (phase + step / steps) / phases)
            )
    return ToxicityModel(lexicon, parameters)


class _SlidingWindows:
    """Overlapping windows over a batch of texts; each text's last window is aligned to its end."""

    def __init__(self, words: TokenizedWords, lexicon: Lexicon) -> None:
        last_starts = np.maximum(words.lengths - WINDOW_WORDS, 0)
        self.counts = (words.lengths > 0) - (-last_starts // STRIDE_WORDS)
        text_indices = parent_indices(self.counts)
        relative_starts = np.minimum(
            concat_ranges(0, self.counts) * STRIDE_WORDS, last_starts[text_indices]
        )
        self._starts = lengths_to_offsets(words.lengths)[text_indices] + relative_starts
        self._lengths = np.minimum(words.lengths, WINDOW_WORDS)[text_indices]
        self._codes, self._lexicon = words.codes, lexicon
        self._terms, self._n_terms = lexicon.find(words.distinct)
        self._first_term = lengths_to_offsets(self._n_terms)

        # The first half of an input vector is the word embedding; the second pools its n-grams.
        is_ngram = self._terms >= lexicon.n_words
        ngram_counts = np.repeat(
            reduce_lists(np.add, is_ngram.astype(int), self._n_terms), self._n_terms
        )
        pooling_weights = np.stack(
            [~is_ngram, is_ngram / np.sqrt(np.maximum(ngram_counts, 1))], axis=1
        )
        self._shares = pooling_weights.astype(np.float32)[..., None]

    def evidence(self) -> np.ndarray:
        """Return the total lexicon evidence for each window."""
        word_evidence = reduce_lists(
            np.maximum, self._lexicon.evidence[self._terms], self._n_terms
        )
        prefix_sums = np.concatenate([[0], np.cumsum(word_evidence[self._codes])])
        return prefix_sums[self._starts + self._lengths] - prefix_sums[self._starts]

    def logits(self, parameters: Parameters) -> np.ndarray:
        """Return the network's logit for each window."""
        vectors = self._embed(parameters, np.arange(len(self._terms)), self._n_terms)
        logits = np.zeros(len(self._starts), np.float32)
        for start in range(0, len(logits), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            codes, mask = self._read(batch)
            logits[batch] = ForwardPass(
                parameters, _embed_time_major(vectors, codes), mask
            ).logits
        return logits

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's top-scoring window. Every text must have a window."""
        return np.lexsort((-scores, parent_indices(self.counts)))[
            lengths_to_offsets(self.counts)[:-1]
        ]

    def gradients(
        self,
        parameters: Parameters,
        batch: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> Parameters:
        """Compute the gradients of the weighted cross-entropy loss for a batch of windows."""
        codes, mask = self._read(batch)
        unique_codes, codes = np.unique(codes, return_inverse=True)
        n_terms = self._n_terms[unique_codes]
        term_indices = concat_ranges(self._first_term[unique_codes], n_terms)
        vectors = self._embed(parameters, term_indices, n_terms)
        forward_pass = ForwardPass(parameters, _embed_time_major(vectors, codes), mask)
        logit_grads = (sigmoid(forward_pass.logits) - labels) * weights / weights.sum()
        grads, input_grads = forward_pass.gradients(logit_grads.astype(np.float32))

        vector_grads = np.zeros_like(vectors)
        np.add.at(vector_grads, codes, input_grads.transpose(0, 2, 1))
        term_grads = np.repeat(vector_grads, n_terms, axis=0).reshape(
            -1, 2, _EMBEDDING_SIZE
        )
        embedding_grads = np.zeros_like(parameters["embeddings"])
        np.add.at(
            embedding_grads,
            self._terms[term_indices],
            (term_grads * self._shares[term_indices]).sum(1),
        )
        return grads | {"embeddings": embedding_grads}

    def _read(self, batch: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = np.arange(WINDOW_WORDS)[:, None]
        mask = steps < self._lengths[batch]
        return self._codes[self._starts[batch] + steps * mask], mask

    def _embed(
        self, parameters: Parameters, term_indices: np.ndarray, n_terms: np.ndarray
    ) -> np.ndarray:
        term_vectors = (
            self._shares[term_indices]
            * parameters["embeddings"][self._terms[term_indices], None]
        )
        return reduce_lists(
            np.add, term_vectors.reshape(-1, 2 * _EMBEDDING_SIZE), n_terms
        )


def _embed_time_major(vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return vectors.take(codes, axis=0).transpose(0, 2, 1)


def _is_mostly_unique(words: TokenizedWords) -> np.ndarray:
    """Return a mask of the texts in which most shingles do not occur in an earlier text.

    Near-duplicates share a label, which would make all of their words look predictive.
    """
    shingles = Spans.shingles(words.lengths, 5)
    text_indices = parent_indices(shingles.counts)
    _, first_indices, inverse = np.unique(shingles.hashes(words.hashes()), True, True)
    n_new = np.bincount(
        text_indices[text_indices[first_indices][inverse] == text_indices],
        minlength=len(words.lengths),
    )
    return 2 * n_new > shingles.counts
