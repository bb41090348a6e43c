"""Text quality classifier trained with positive-unlabelled (PU) learning.

Unlabelled web text is a mixture of positives (high quality) and negatives. Given the class prior,
the loss on negatives can be estimated as the unlabelled loss minus the positives' contribution.
Training minimises this unbiased risk with a non-negativity correction (Kiryo et al., NeurIPS 2017).
The prior is estimated from the same two samples (Garg et al., NeurIPS 2021).

Features capture surface form only, so the trusted texts need not cover every topic or language.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from starmart.llm.corpus import text_of
from starmart.llm.tasks import Columns, with_computed_columns
from starmart.llm.training import Adagrad, sample_texts, sigmoid
from starmart.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedBatch,
    deduplicate_hashes_per_text,
)

# Character classes whose relative frequencies are used as features.
_SYMBOLS, _MARKUP = "#$%&*@^~", "|\\/_=+<>[]{}`"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "'\"()-",
    "\n",
    _SYMBOLS,
    _MARKUP,
)
_NUM_FEATURES = len(_CHARACTER_CLASSES) + 7

# Lower bound on the standard deviation used for scaling, for near-constant features.
_MIN_SPREAD = 0.1

_TRAINING_STEPS = 400
_WEIGHT_DECAY = 1e-3

# The model used to estimate the prior is strongly regularised to avoid fitting noise.
_PRIOR_DECAY, _PRIOR_CONFIDENCE = 10, 0.9


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``text_features``, with the estimated positive class prior."""

    weights: np.ndarray
    bias: float
    prior: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        trusted_ids: DataFrame,
        *,
        sample_rows: int = 20_000,
        prior: float | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityModel:
        """Train with ``trusted_ids`` as the positive set and all of ``docs`` as the unlabelled set.

        At most ``sample_rows`` rows are sampled from each set. Null IDs are ignored and duplicate
        IDs count once. If there are no trusted texts, every score is 0.5.
        """

        def collect_features(ids: DataFrame) -> np.ndarray:
            texts = sample_texts(
                docs, ids.select(id_column), sample_rows, id_column, text_column
            )
            features_df = with_computed_columns(
                texts, F.col("text"), _feature_lists, "features array<double>"
            )
            table = features_df.select("id", "features").toArrow().sort_by("id")
            return (
                table["features"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, _NUM_FEATURES)
            )

        return cls.fit(collect_features(trusted_ids), collect_features(docs), prior)

    @classmethod
    def fit(
        cls, positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
    ) -> QualityModel:
        """Fit the model to feature matrices, estimating ``prior`` if it is not given."""
        if not len(positive) or not len(unlabelled):
            return cls(np.zeros(positive.shape[1]), 0.0, 0.5)
        mean = unlabelled.mean(axis=0)
        std = np.maximum(unlabelled.std(axis=0), _MIN_SPREAD)
        positive, unlabelled = (
            np.column_stack([(features - mean) / std, np.ones(len(features))])
            for features in (positive, unlabelled)
        )
        prior = estimate_prior(positive, unlabelled) if prior is None else prior
        *weights, bias = _minimise_risk(positive, unlabelled, prior)
        weights = weights / std
        return cls(weights, float(bias - weights @ mean), prior)

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace ``score``, a document-level quality score from 0 (worst) to 1 (best).

        Null text is treated as empty. Rows are scored independently, so duplicates score the same.
        """

        def compute_scores(texts: pa.Array) -> Columns:
            return {
                "score": sigmoid(
                    (text_features(texts) * self.weights).sum(axis=1) + self.bias
                )
            }

        return with_computed_columns(
            docs, text_of(text_column), compute_scores, "score double"
        )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's character-class and word-class ratios."""
    words = TokenizedBatch.of(texts, WHITESPACE_TRANSLATION)
    byte_counts = np.array(
        [
            np.bincount(words.data[a:b], minlength=256)
            for a, b in pairwise(words.text_offsets)
        ]
    )
    class_masks = np.column_stack(
        [_byte_mask(characters) for characters in _CHARACTER_CLASSES]
    )
    char_ratios = (
        byte_counts @ class_masks / np.maximum(np.diff(words.text_offsets), 1)[:, None]
    )

    hashes = words.hashes()
    sizes = words.ends - words.starts
    positions = concat_ranges(0, words.counts)
    last_bytes = words.data[words.ends - 1]
    adjacent_repeats, *lagged_repeats = (
        (hashes == np.roll(hashes, lag)) & (positions >= lag) for lag in (1, 2, 3, 4)
    )
    word_masks = (
        sizes <= 3,
        sizes > 20,
        _byte_mask(string.ascii_uppercase)[last_bytes],
        _byte_mask(_SYMBOLS + _MARKUP)[last_bytes],
        adjacent_repeats,
        np.any(lagged_repeats, axis=0) & ~adjacent_repeats,
    )
    counts = [segment_sums(mask, words.offsets) for mask in word_masks]
    counts.append(
        _repeated_trigrams(
            hashes[~adjacent_repeats],
            sizes_to_offsets(~adjacent_repeats)[words.offsets],
        )
    )
    word_ratios = np.column_stack(counts) / np.maximum(words.counts, 1)[:, None]
    return np.sqrt(np.column_stack([char_ratios, word_ratios]))


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _repeated_trigrams(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the word trigrams in each text that duplicate an earlier one in that text."""
    trigram_hashes = hashes
    positions = concat_ranges(0, np.diff(offsets))
    for lag in (1, 2):
        trigram_hashes = trigram_hashes * GOLDEN_RATIO_64 + np.roll(hashes, lag) * (
            positions >= lag
        )
    return np.diff(offsets) - np.diff(
        deduplicate_hashes_per_text(trigram_hashes, offsets)[1]
    )


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled sample using best-bin estimation.

    A classifier is trained to separate the two samples. Assuming its top-scoring rows are all
    positive, the ratio of the samples' tail fractions above a high threshold equals the prior.
    The threshold with the lowest upper confidence bound on that ratio is used.
    """
    weights = np.zeros(positive.shape[1])
    optimiser = Adagrad(weights, rate=0.5)
    for _ in range(_TRAINING_STEPS):
        _, pos_grad = _logistic_loss(positive, weights, 1)
        _, unlabelled_grad = _logistic_loss(unlabelled, weights, -1)
        optimiser.step(
            pos_grad + unlabelled_grad + _PRIOR_DECAY * weights / len(positive) ** 0.5
        )

    pos_scores = np.sort(positive @ weights)
    unlabelled_scores = np.sort(unlabelled @ weights)
    pos_tail = 1 - np.searchsorted(pos_scores, pos_scores) / len(pos_scores)
    unlabelled_tail = 1 - np.searchsorted(unlabelled_scores, pos_scores) / len(
        unlabelled_scores
    )
    radius = np.sqrt(np.log(4 / (1 - _PRIOR_CONFIDENCE)) / 2)
    error_margin = radius * (len(pos_scores) ** -0.5 + len(unlabelled_scores) ** -0.5)
    best_idx = np.argmin((unlabelled_tail + error_margin) / pos_tail)
    return float(min(unlabelled_tail[best_idx] / pos_tail[best_idx], 1))


def _minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    weights = np.zeros(positive.shape[1])
    optimiser = Adagrad(weights, rate=0.5)
    best_risk, best_weights = np.inf, weights
    for _ in range(_TRAINING_STEPS):
        pos_loss, pos_grad = _logistic_loss(positive, weights, 1)
        unlabelled_loss, unlabelled_grad = _logistic_loss(unlabelled, weights, -1)
        pos_as_neg_loss, pos_as_neg_grad = _logistic_loss(positive, weights, -1)
        neg_risk = unlabelled_loss - prior * pos_as_neg_loss
        neg_grad = unlabelled_grad - prior * pos_as_neg_grad
        risk = (
            prior * pos_loss + max(neg_risk, 0) + _WEIGHT_DECAY / 2 * weights @ weights
        )
        if risk < best_risk:
            best_risk, best_weights = risk, weights.copy()
        # A risk estimate below zero indicates overfitting, so apply gradient ascent to that term.
        grad = prior * pos_grad + neg_grad if neg_risk >= 0 else -neg_grad
        optimiser.step(grad + _WEIGHT_DECAY * weights)
    return best_weights


def _logistic_loss(
    features: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, using ``label`` (1 or -1) for every row."""
    neg_margins = -label * (features @ weights)
    return np.logaddexp(0, neg_margins).mean(), -label * sigmoid(
        neg_margins
    ) @ features / len(features)


def _feature_lists(texts: pa.Array) -> Columns:
    offsets = _NUM_FEATURES * np.arange(len(texts) + 1)
    return {"features": to_list_array(text_features(texts).ravel(), offsets)}
