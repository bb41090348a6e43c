"""PII detection with regular expressions and a semi-Markov conditional random field (semi-CRF).

Regexes detect plain email addresses, IPv4 addresses, card numbers and international phone numbers.
The model detects PII that depends on format and context: national phone numbers, obfuscated emails,
IPv6, social security and bank account numbers, credentials and names that follow a cue. It scores
each candidate segment on span-level features, such as shape, digit count, checksum and preceding
cue, then jointly decodes all entity boundaries and labels in a passage by dynamic programming.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import KeyHashTable, sizes_to_offsets
from starmart.llm.corpus import text_of
from starmart.llm.pii_examples import generate_synthetic_examples
from starmart.llm.pii_features import Candidates, find_candidate_passages
from starmart.llm.pii_patterns import KINDS, Span, find_pattern_spans
from starmart.llm.semi_crf import IMPOSSIBLE, OUTSIDE, Lattice
from starmart.llm.tasks import Columns, with_computed_columns
from starmart.llm.training import Adagrad, sample_by_hash
from starmart.llm.words import decode_texts

_LABELS = (None, *KINDS)
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, learned: boolean>>"
)

_EPOCHS = 2
_PASSAGE_BATCH_SIZE = 32
_CARRIER_CHARACTERS = 300

# Minimum fraction of training batches a feature must occur in. Rarer features would only overfit.
_MIN_FEATURE_SHARE = 0.05


@dataclass(frozen=True)
class PiiModel:
    """Semi-CRF with a feature-by-label weight matrix. Unknown features share the last row."""

    features: KeyHashTable
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, *, sample_rows: int = 3500, text_column: str = "text"
    ) -> PiiModel:
        """Train on ``sample_rows`` synthetic examples built from up to that many document excerpts.

        Documents are sampled by text hash. Empty input falls back to a short English word list.
        """
        text = text_of(text_column)
        key = F.xxhash64(text)
        start = (
            F.pmod(key, F.greatest(F.length(text) - _CARRIER_CHARACTERS, F.lit(1))) + 1
        )
        excerpt = F.substring(text, start.cast("int"), F.lit(_CARRIER_CHARACTERS))
        excerpts = docs.select(key.alias("key"), excerpt.alias("excerpt"))
        sample = (
            sample_by_hash(excerpts, F.col("key"), sample_rows)
            .toArrow()["excerpt"]
            .combine_chunks()
        )
        return cls.fit(
            generate_synthetic_examples(sorted(set(decode_texts(sample))), sample_rows)
        )

    @classmethod
    def fit(cls, examples: Iterable[tuple[str, Sequence[Span]]]) -> PiiModel:
        """Fit the model to short annotated texts by maximising conditional likelihood.

        Spans must not overlap. A span that is not a candidate segment is treated as non-PII.
        """
        batches = [_labelled_candidates(batch) for batch in _batched(list(examples))]
        batch_features = [
            np.zeros(0, np.uint64),
            *(np.unique(batch.features) for batch, _ in batches),
        ]
        hashes, batch_counts = np.unique(
            np.concatenate(batch_features), return_counts=True
        )
        features = KeyHashTable.of(
            hashes[batch_counts >= _MIN_FEATURE_SHARE * len(batches)]
        )
        weights = np.zeros((len(features.keys) + 1, len(_LABELS)))
        model = cls(features, weights, np.zeros((len(_LABELS), len(_LABELS))))

        weight_optimizer = Adagrad(model.weights, 0.5, initial_square=0.1)
        transition_optimizer = Adagrad(model.transitions, 0.5, initial_square=0.1)
        transition_counts = [_count_transitions(*batch) for batch in batches]
        for (candidates, targets), observed_transitions in (
            list(zip(batches, transition_counts)) * _EPOCHS
        ):
            feature_ids = model._rows(candidates)
            marginals, expected_transitions = model._lattice(
                candidates, feature_ids
            ).marginals()
            residuals = np.repeat((marginals - targets).T, feature_ids.shape[1], axis=1)
            gradients = [
                np.bincount(feature_ids.ravel(), row, len(weights)) for row in residuals
            ]
            weight_optimizer.step(np.column_stack(gradients))
            transition_optimizer.step(expected_transitions - observed_transitions)
        return model

    def find(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace ``spans``, an array of (``kind``, ``start``, ``end``, ``learned``).

        Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then in
        ``KINDS`` order. All regex matches are included; model predictions are flagged ``learned``
        and never overlap another span. Null and empty texts have no spans. Each row is scanned in
        full and independently, so duplicates get the same result. Empty input gives empty output.
        """

        def compute_spans(texts: pa.Array) -> Columns:
            return {"spans": self.spans(decode_texts(texts))}

        return with_computed_columns(
            docs, text_of(text_column), compute_spans, _SPANS_SCHEMA
        )

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the PII spans detected in each text."""
        passages = [
            (i, passage)
            for i, text in enumerate(texts)
            for passage in find_candidate_passages(text)
        ]
        passages.sort(key=lambda item: item[1].stop - item[1].start)
        predictions: list[list[Span]] = [[] for _ in texts]
        for batch in _batched(passages):
            candidates = Candidates.of([texts[i][p.start : p.stop] for i, p in batch])
            lattice = self._lattice(candidates, self._rows(candidates))
            for seq_id, first, end, label in lattice.best_entities():
                (i, passage), tokens = batch[seq_id], candidates.tokens[seq_id]
                # An entity at an overlapping edge may be truncated; the other passage covers it.
                if (
                    passage.shares_start
                    and first == 0
                    or passage.shares_end
                    and end == len(tokens)
                ):
                    continue
                start = passage.start + tokens[first][0]
                stop = passage.start + tokens[end - 1][1]
                predictions[i].append(Span(_LABELS[label], start, stop, True))
        return [
            _merge_spans(find_pattern_spans(text), spans)
            for text, spans in zip(texts, predictions)
        ]

    def _rows(self, candidates: Candidates) -> np.ndarray:
        feature_ids = self.features.find(candidates.features.ravel()) % len(
            self.weights
        )
        return feature_ids.reshape(candidates.features.shape)

    def _lattice(self, candidates: Candidates, feature_ids: np.ndarray) -> Lattice:
        scores = sum(self.weights[column] for column in feature_ids.T)
        scores[candidates.segments.size > 1, OUTSIDE] = IMPOSSIBLE
        scores[~candidates.may_be_entity, OUTSIDE + 1 :] = IMPOSSIBLE
        return Lattice(
            candidates.lengths, candidates.segments, scores, self.transitions
        )


def _batched(passages: list) -> Iterator[list]:
    for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
        yield passages[start : start + _PASSAGE_BATCH_SIZE]


def _labelled_candidates(
    examples: Sequence[tuple[str, Sequence[Span]]],
) -> tuple[Candidates, np.ndarray]:
    """Return the examples' candidate segments and a segment-by-label ground-truth mask."""
    candidates = Candidates.of([text for text, _ in examples])
    kinds = {
        (i, s.start, s.end): s.kind
        for i, (_, spans) in enumerate(examples)
        for s in spans
    }
    seq_ids, starts, sizes = candidates.segments
    first_token = sizes_to_offsets(candidates.lengths)[seq_ids] + starts
    targets = np.zeros((len(sizes), len(_LABELS)), bool)
    is_outside = np.ones(candidates.lengths.sum(), bool)
    for segment, (i, start, size) in enumerate(
        np.column_stack(candidates.segments).tolist()
    ):
        tokens = candidates.tokens[i]
        kind = kinds.get((i, tokens[start][0], tokens[start + size - 1][1]))
        if kind and candidates.may_be_entity[segment]:
            targets[segment, _LABELS.index(kind)] = True
            is_outside[first_token[segment] :][:size] = False
    targets[:, OUTSIDE] = (sizes == 1) & is_outside[first_token]
    return candidates, targets


def _count_transitions(candidates: Candidates, targets: np.ndarray) -> np.ndarray:
    """Count label transitions using the marginals of a lattice restricted to the ground truth."""
    scores = np.where(targets, 0, IMPOSSIBLE)
    zero_transitions = np.zeros((len(_LABELS), len(_LABELS)))
    return Lattice(
        candidates.lengths, candidates.segments, scores, zero_transitions
    ).marginals()[1]


def _merge_spans(matches: list[Span], predictions: list[Span]) -> list[Span]:
    """Keep all regex matches and greedily add non-overlapping predictions from left to right."""
    matches = sorted(matches, key=lambda span: span.order)
    starts = [span.start for span in matches]
    running_max_end = list(accumulate((span.end for span in matches), max, initial=0))
    accepted, prev_end = [], 0
    for span in sorted(predictions, key=lambda span: (span.start, -span.end)):
        if span.start >= max(prev_end, running_max_end[bisect_left(starts, span.end)]):
            accepted.append(span)
            prev_end = span.end
    return sorted(matches + accepted, key=lambda span: span.order)
