"""PII detection with weak supervision (based on Ratner et al., NeurIPS 2016).

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates
each labeler's accuracy from their agreement across the corpus, which gives every candidate a
soft label. A logistic span classifier is trained on those labels and makes the final prediction.
Well-formed e-mail addresses, IP addresses, card numbers and international phone numbers are
always reported, regardless of the classifier's score.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import hash_to_unit_interval
from starcast.llm.arrays import Ragged, lengths_to_offsets, sigmoid
from starcast.llm.frames import (
    broadcast,
    store,
    make_text_udf,
    expand_struct,
    replace_text,
)
from starcast.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    LINE_PREFILTER_PATTERN,
    Candidate,
    find_candidates,
)

MAX_EXAMPLES = 20_000
N_FEATURES = 1 << 18

# CLASS_PRIOR is the prior probability that a candidate is PII. Each labeler's accuracy estimate is
# smoothed towards PRIOR_ACCURACY with a weight of PRIOR_PSEUDOCOUNT votes.
CLASS_PRIOR = 0.35
PRIOR_ACCURACY = 0.85
PRIOR_PSEUDOCOUNT = 20

_WORD_SHAPE_RULES = (
    (re.compile(r"[^\W\d_A-Z]+"), "x"),
    (re.compile("[A-Z]+"), "X"),
    (re.compile(r"\d"), "9"),
)
_PII_SPANS_SCHEMA = """
    pii array<struct<kind: string, start: long, end: long, certain: boolean, probability: double>>
"""
_LABELER_VOTES_SCHEMA = (
    "ballots array<struct<kind: string, votes: array<int>, features: array<long>>>"
)


def _iter_candidates(texts: pa.Array) -> Iterator[tuple[int, int, Candidate]]:
    """Yield (row index, offset of the line within its text, candidate) for every candidate."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    first_line_indices = lengths_to_offsets(line_lists.value_lengths())
    char_offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    matched = np.flatnonzero(pc.match_substring_regex(lines, LINE_PREFILTER_PATTERN))
    rows = np.searchsorted(first_line_indices, matched, "right") - 1
    line_offsets = char_offsets[matched] - char_offsets[first_line_indices[rows]]
    for row, line_offset, line in zip(
        rows.tolist(), line_offsets.tolist(), lines.take(matched).to_pylist()
    ):
        yield from ((row, line_offset, span) for span in find_candidates(line))


def _hash_features(names: Sequence[str]) -> list[int]:
    return [zlib.crc32(name.encode()) % N_FEATURES for name in names]


def _extract_span_features(span: Candidate) -> list[int]:
    """Return hashed shape, prefix, suffix and context features, independent of the labelers."""
    shape = span.text
    for pattern, replacement in _WORD_SHAPE_RULES:
        shape = pattern.sub(replacement, shape)
    features = [f"shape {shape}", f"head {span.text[:4]}", f"tail {span.text[-4:]}"]
    features += [f"after {word}" for word in span.words_before]
    return _hash_features([f"{span.kind} {feature}" for feature in features])


def _apply_labelers(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS]


def _logit(probability):
    return np.log(probability / (1 - probability))


def estimate_labeler_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, by EM on vote rows weighted by ``counts``.

    Rows with fewer than two votes are ignored, since a single vote says nothing about accuracy.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(500):
        posterior = sigmoid(_logit(CLASS_PRIOR) + votes @ _logit(accuracies))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        updated = (n_correct + PRIOR_ACCURACY * PRIOR_PSEUDOCOUNT) / (
            counts @ (votes != 0) + PRIOR_PSEUDOCOUNT
        )
        accuracies, previous = updated.clip(0.5, 0.999), accuracies
        if np.allclose(accuracies, previous, rtol=0, atol=1e-9):
            break
    return accuracies


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler ``accuracies`` and the classifier's weights for votes and span features."""

    accuracies: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    @classmethod
    def train(
        cls, accuracies: np.ndarray, votes: np.ndarray, features: Ragged
    ) -> "PiiModel":
        """Fit the classifier to the soft labels with Adagrad, initialised from the weighted vote.

        Each example is also used with its votes masked. This forces the features to be predictive
        on their own, so the classifier can detect spans on which all labelers abstain.
        """
        labels = sigmoid(_logit(CLASS_PRIOR) + votes @ _logit(accuracies))
        feature_ids, columns = np.unique(features.values, return_inverse=True)
        initial_weights = np.append(_logit(accuracies), np.zeros(len(feature_ids)))
        weights = initial_weights.copy()
        squared_grad_sum = np.ones(len(initial_weights))
        rows = features.rows
        vote_coefs = weights[: len(accuracies)]
        feature_coefs = weights[len(accuracies) :]
        for _ in range(150):
            masked_logits = _logit(CLASS_PRIOR) + np.bincount(
                rows, feature_coefs[columns], len(labels)
            )
            errors = sigmoid(masked_logits + votes @ vote_coefs) - labels
            total_errors = errors + sigmoid(masked_logits) - labels
            gradient = (
                np.append(errors @ votes, np.bincount(columns, total_errors[rows]))
                + weights
                - initial_weights
            )
            squared_grad_sum += gradient**2
            weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
        feature_weights = np.zeros(N_FEATURES, dtype=np.float32)
        feature_weights[feature_ids] = feature_coefs
        return cls(accuracies, vote_coefs.copy(), feature_weights)

    def reliabilities(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeler, keyed by name."""
        return {
            labeler.__name__: float(accuracy)
            for labeler, accuracy in zip(LABELERS, self.accuracies)
        }

    def probability(self, span: Candidate) -> float:
        """Return the predicted probability that a candidate is PII."""
        feature_score = self.feature_weights[_extract_span_features(span)].sum()
        return float(
            sigmoid(
                _logit(CLASS_PRIOR)
                + feature_score
                + self.vote_weights @ _apply_labelers(span)
            )
        )

    def spans(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's (kind, start, end, certain, probability), sorted by kind and start."""
        spans_by_row = [[] for _ in range(len(texts))]
        for row, line_offset, span in _iter_candidates(texts):
            probability = self.probability(span)
            if span.certain or probability > 0.5:
                bounds = line_offset + span.start, line_offset + span.end
                spans_by_row[row].append(
                    (span.kind, *bounds, span.certain, probability)
                )
        return [
            sorted(row_spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))
            for row_spans in spans_by_row
        ]

    def redact(self, texts: pa.Array) -> list[str | None]:
        """Return the texts with each PII span replaced by a placeholder for its kind."""
        redacted = texts.to_pylist()
        for row, spans in enumerate(self.spans(texts)):
            parts, cursor = [], 0
            for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
                if start >= cursor:
                    parts += [redacted[row][cursor:start], f"[{kind.upper()}]"]
                cursor = max(cursor, end)
            if parts:
                redacted[row] = "".join([*parts, redacted[row][cursor:]])
        return redacted


def _ballots(texts: pa.Array) -> dict:
    candidates_by_row = [[] for _ in range(len(texts))]
    for row, _, span in _iter_candidates(texts):
        candidates_by_row[row].append(
            (span.kind, _apply_labelers(span), _extract_span_features(span))
        )
    return {"ballots": candidates_by_row}


def _to_vote_matrix(table: pa.Table) -> np.ndarray:
    return Ragged.from_lists(table["votes"]).values.reshape(-1, len(LABELERS))


def fit_pii_model(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> PiiModel:
    """Fit a PII model on the unlabelled ``text`` column. An empty corpus yields the priors.

    Labeler accuracies are estimated from all candidates, aggregated by kind and vote pattern into
    at most a few thousand rows. The classifier is trained on up to ``max_examples`` candidates,
    sampled by hash and stratified roughly evenly across those groups.
    """
    labeled_df = docs.select(
        make_text_udf(_ballots, _LABELER_VOTES_SCHEMA)("text").alias("found")
    )
    candidates_df = store(
        labeled_df.select(F.inline("found.ballots"))
        .groupBy("kind", "votes", "features")
        .count()
    )
    count_aggs = F.sum("count").alias("n"), F.count("*").alias("n_distinct")
    vote_patterns_df = store(candidates_df.groupBy("kind", "votes").agg(*count_aggs))
    pattern_counts = vote_patterns_df.orderBy("kind", "votes").toArrow()
    accuracies = estimate_labeler_accuracies(
        _to_vote_matrix(pattern_counts), pattern_counts["n"].to_numpy()
    )

    sample_rank = hash_to_unit_interval("votes", "features") * F.col("n_distinct")
    examples = (
        candidates_df.join(F.broadcast(vote_patterns_df), ["kind", "votes"])
        .filter(sample_rank < max_examples / max(len(pattern_counts), 1))
        .orderBy(sample_rank)
        .limit(max_examples)
        .toArrow()
    )
    return PiiModel.train(
        accuracies, _to_vote_matrix(examples), Ragged.from_lists(examples["features"])
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``pii`` column with the PII spans found in each full ``text``, without a shuffle.

    A span is (kind, start, end, certain, probability), with offsets in code points and an exclusive
    end. Spans are sorted by kind and start, and may overlap. Null or empty texts have no spans, and
    duplicate rows get identical results. Unless ``certain``, a candidate needs a probability
    strictly above 0.5.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    spans_udf = make_text_udf(
        lambda texts: {"pii": broadcast_model.value.spans(texts)}, _PII_SPANS_SCHEMA
    )
    return expand_struct(docs, spans_udf("text"))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace :func:`find_pii` spans with placeholders like ``[EMAIL]``, merging any overlaps."""
    broadcast_model = broadcast(docs.sparkSession, model)
    redact_udf = make_text_udf(
        lambda texts: {"text": broadcast_model.value.redact(texts)}, "text string"
    )
    return replace_text(docs, redact_udf("text")["text"])
