"""Toxicity scoring with a factorization machine over hashed terms (Rendle, ICDM 2010).

Each text is represented as a set of terms: its words, their stems, an extra term for each repeated
word or stem, and length indicators. Every term has a linear weight and a latent factor vector whose
inner products model pairwise interactions. This lets the model learn that a word is harmless alone
but abusive alongside the name of a group, which a linear model cannot express. Feature hashing maps
terms to a fixed number of slots, so there is no vocabulary size limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from starmart.llm.corpus import text_of
from starmart.llm.storage import workspace
from starmart.llm.tasks import Columns, with_computed_columns
from starmart.llm.training import Adagrad, SparseAdagrad, sample_texts, sigmoid
from starmart.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedBatch,
    deduplicate_hashes_per_text,
    sort_hashes_per_text,
)

_NUM_SLOTS = 1 << 20

# Word prefixes of these byte lengths serve as language-independent stems.
_STEM_BYTES = (4, 5, 6)

# Slot n flags texts with at least 2**n words, since a single word matters less in a longer text.
_LENGTH_SLOTS = 32

# G statistic against the label (p = 0.001) at which a term's relevance is about 0.5.
_HALF_EVIDENCE = 10.83

# Fraction of terms dropped during training to prevent co-adaptation.
_DROPOUT = 0.25
_STEPS, _BATCH_ROWS = 1500, 256
_WEIGHT_L1, _FACTOR_L2 = 0.2, 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """Factorization machine with a linear weight and a latent factor vector per hash slot."""

    weights: np.ndarray
    factors: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        sample_rows: int = 20_000,
        rank: int = 8,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> ToxicityModel:
        """Train on at most ``sample_rows`` distinct texts labelled 1 or 0 in ``labels``.

        Texts are deduplicated per label before sampling. Fitting holds four bytes in memory for
        each term of each sampled text. Rows with a null ID or label are ignored. If there are no
        labelled texts, every score is 0.
        """

        def compute_slots(texts: pa.Array) -> Columns:
            return {"slots": to_binary_array(*_term_slots(texts))}

        doc_id = F.col(id_column).alias("doc")
        text = text_of(text_column)
        texts_df = docs.select(
            doc_id, F.xxhash64(text).alias("key"), text.alias("text")
        )
        labels_df = labels.select(
            doc_id, (F.col(label_column).cast("int") == 1).alias("toxic")
        ).distinct()
        with workspace(docs.sparkSession) as scratch:
            labelled_df = (
                texts_df.select("doc", "key")
                .join(labels_df, "doc")
                .select("key", "toxic")
                .distinct()
            )
            sample_df = sample_texts(
                texts_df, scratch.materialize(labelled_df), sample_rows, "key", "text"
            )
            features_df = with_computed_columns(
                sample_df, F.col("text"), compute_slots, "slots binary"
            ).drop("text")
            rows = sorted(scratch.materialize(features_df).toLocalIterator())
        slots = [np.frombuffer(row.slots, np.int32) for row in rows]
        return cls.fit(slots, np.array([row.toxic for row in rows], bool), rank)

    @classmethod
    def fit(
        cls, rows: Sequence[np.ndarray], labels: np.ndarray, rank: int
    ) -> ToxicityModel:
        """Minimise the logistic loss on ``rows``, which list the distinct slots of each text."""
        weights = np.zeros(_NUM_SLOTS, np.float32)
        bias = np.zeros(1, np.float32)
        factors = np.zeros((_NUM_SLOTS, rank), np.float32)
        if not len(rows):
            return cls(weights, factors, -np.inf)

        doc_counts = np.zeros((2, _NUM_SLOTS), np.int32)
        for row, label in zip(rows, labels):
            doc_counts[int(label), row] += 1
        rng = np.random.default_rng(0)
        seen_slots = np.flatnonzero(doc_counts.any(axis=0))
        factors[seen_slots] = 0.01 * rng.standard_normal(
            (len(seen_slots), rank), np.float32
        )
        relevance = np.ones(_NUM_SLOTS, np.float32)
        word_slots = seen_slots[seen_slots >= _LENGTH_SLOTS]
        relevance[word_slots] = _term_relevance(*doc_counts[:, word_slots], labels)
        keep_probs = (1 - _DROPOUT) * relevance
        index_buffer = np.zeros(_NUM_SLOTS, np.int64)

        bias_optimizer = Adagrad(bias, 1.0)
        weight_optimizer = SparseAdagrad(weights[:, None], 1.0, initial_square=1e-4)
        factor_optimizer = SparseAdagrad(factors, 0.05, initial_square=1e-4)
        for _ in range(_STEPS):
            batch = rng.choice(len(rows), min(_BATCH_ROWS, len(rows)), replace=False)
            batch_slots = np.concatenate([rows[i] for i in batch])
            active_indices = np.flatnonzero(
                rng.random(len(batch_slots), np.float32) < keep_probs.take(batch_slots)
            )
            offsets = np.searchsorted(
                active_indices, sizes_to_offsets([len(rows[i]) for i in batch])
            )
            slots, inverse = _distinct(batch_slots[active_indices], index_buffer)
            sizes, slot_factors = np.diff(offsets), factors.take(slots, axis=0)

            factor_sums = np.stack(
                [
                    segment_sums(factor.take(inverse), offsets)
                    for factor in slot_factors.T.copy()
                ]
            )
            linear_sums = segment_sums(
                _adjusted_linear_weights(weights[slots], slot_factors)[inverse], offsets
            )
            logits = bias + linear_sums + (factor_sums**2).sum(axis=0) / 2
            errors = (sigmoid(logits) - labels[batch]).astype(np.float64) / len(batch)
            totals = [
                np.bincount(inverse, values.repeat(sizes))
                for values in (errors, *errors * factor_sums)
            ]
            weight_grads = totals[0][:, None]
            quadratic_grads = np.column_stack(totals[1:])
            factor_optimizer.step(
                slots,
                quadratic_grads - weight_grads * slot_factors,
                l2=_FACTOR_L2 / len(rows),
            )
            # Scale L1 by relevance: the full penalty would keep often-dropped terms at zero weight.
            weight_optimizer.step(
                slots, weight_grads, l1=_WEIGHT_L1 / len(rows) * relevance[slots, None]
            )
            bias_optimizer.step(errors.sum())

        # Inference uses every term, so scale each by its relative keep probability in training.
        weights *= relevance
        factors *= relevance[:, None]
        return cls(weights, factors, float(bias[0]))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, in time linear in its term count."""
        slots, offsets = _term_slots(texts)
        factors = self.factors.take(slots, axis=0).astype(np.float64)
        linear_sums = segment_sums(
            _adjusted_linear_weights(self.weights[slots], factors), offsets
        )
        interactions = (
            sum(segment_sums(factor, offsets) ** 2 for factor in factors.T) / 2
        )
        return sigmoid(self.bias + linear_sums + interactions)

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace ``score``, the probability from 0 to 1 that the whole text is toxic.

        Null text is treated as empty. Rows are scored independently, so duplicates get the same
        score. Empty input returns an empty DataFrame.
        """

        def compute_scores(texts: pa.Array) -> Columns:
            return {"score": self.predict(texts)}

        return with_computed_columns(
            docs, text_of(text_column), compute_scores, "score double"
        )


def _adjusted_linear_weights(weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Subtract from each weight the self-interaction introduced by squaring the factor sums."""
    return weights - np.einsum("ij,ij->i", factors, factors) / 2


def _term_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash slots as a flat array, with per-text offsets."""
    words = TokenizedBatch.of(texts, PUNCTUATION_TRANSLATION)
    form_hashes = [
        words.hashes(),
        *(words.hashes(size) + 2 * size for size in _STEM_BYTES),
    ]
    offsets = len(form_hashes) * words.offsets
    terms, is_first = sort_hashes_per_text(
        np.column_stack(form_hashes).ravel(), offsets
    )
    slots = _LENGTH_SLOTS + (terms + ~is_first) % (_NUM_SLOTS - _LENGTH_SLOTS)
    slots, offsets = deduplicate_hashes_per_text(slots.astype(np.int32), offsets)
    length_slot_counts = np.frexp(words.counts)[1]
    slots = np.insert(
        slots,
        np.repeat(offsets[:-1], length_slot_counts),
        concat_ranges(0, length_slot_counts),
    )
    return slots, offsets + sizes_to_offsets(length_slot_counts)


def _distinct(
    slots: np.ndarray, index_buffer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unsorted unique slots and the inverse indices. Overwrites ``index_buffer``."""
    slots, indices = slots.astype(np.int64), np.arange(len(slots))
    index_buffer[slots] = indices
    unique_slots = slots[index_buffer.take(slots) == indices]
    index_buffer[unique_slots] = indices[: len(unique_slots)]
    return unique_slots, index_buffer.take(slots)


def _term_relevance(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each term's relevance in (0, 1), increasing with its G statistic against the label.

    A sample has far more terms than texts, so weighting all terms equally would overfit to rare
    words. Training therefore drops less relevant terms more often.
    """
    clean_total = len(labels) - labels.sum()
    toxic_total = labels.sum()
    split_log_likelihood = _log_likelihood(clean_counts, toxic_counts)
    split_log_likelihood += _log_likelihood(
        clean_total - clean_counts, toxic_total - toxic_counts
    )
    g_statistic = 2 * (split_log_likelihood - _log_likelihood(clean_total, toxic_total))
    return (g_statistic**2 + 1) / (g_statistic**2 + _HALF_EVIDENCE**2)


def _log_likelihood(*counts: np.ndarray) -> np.ndarray:
    total = np.maximum(sum(counts), 1)
    return sum(count * np.log(np.maximum(count, 1) / total) for count in counts)
