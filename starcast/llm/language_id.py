"""Language identification for multilingual texts (based on Lui et al., TACL 2014).

Each language is modelled as a distribution over hashed byte n-grams. A text is a sequence of short
segments, each drawn from one language, and expectation-maximisation (EM) estimates the language
proportions. Languages are selected greedily for each text, most likely first, as long as the gain
in log likelihood exceeds a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from starcast.llm.frames import broadcast, make_text_udf, expand_struct
from starcast.llm.text import SPACE, iter_text_slices, to_space_prefixed_bytes

UNDETERMINED = "und"
NGRAM_BYTES = (2, 4)
BUCKET_BITS = 17
SEGMENT_BYTES = 32

# Each language adds 0.5 MB to the broadcast model.
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is spread uniformly to cover unseen n-grams.
SMOOTHING = 0.01

# An additional language must gain this much log likelihood, plus half the log of the segment count.
LANGUAGE_PENALTY = 8.0

_EM_TOLERANCE = 1e-3
_MAX_EM_ITERATIONS = 200
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


def _ngram_buckets(texts: pa.Array) -> Ragged:
    """Return the hash buckets of the n-grams starting at each byte, right-padding with spaces."""
    text_bytes = to_space_prefixed_bytes(pc.ascii_lower(texts))
    padded = np.append(text_bytes.values, np.full(3, SPACE, dtype=np.uint8))
    ngrams = np.ndarray(len(text_bytes.values), "<u4", padded, strides=(1,)).copy()
    for n_remaining in (1, 2, 3):
        tail_positions = (text_bytes.offsets[1:] - n_remaining)[
            text_bytes.lengths >= n_remaining
        ]
        ngrams.view(np.uint8).reshape(-1, 4)[tail_positions, n_remaining:] = SPACE
    buckets = np.empty((len(ngrams), len(NGRAM_BYTES)), dtype=np.int64)
    for column, n_bytes in enumerate(NGRAM_BYTES):
        hashes = (ngrams & np.uint32((1 << 8 * n_bytes) - 1)) * np.uint32(0x9E3779B1)
        buckets[:, column] = hashes >> (32 - BUCKET_BITS)
    return Ragged(buckets.ravel(), text_bytes.offsets * len(NGRAM_BYTES))


def estimate_proportions(
    likelihoods: Ragged, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's ``allowed`` languages and return its proportions and log likelihood.

    ``likelihoods`` holds a segments-by-languages matrix for each text. Convergence is checked per
    text, so a result does not depend on the other texts in the batch.
    """
    proportions = allowed / allowed.sum(axis=1, keepdims=True)
    active = np.flatnonzero(allowed.sum(axis=1) > 1)
    for _ in range(_MAX_EM_ITERATIONS):
        if not len(active):
            break
        lengths = likelihoods.lengths[active]
        joint = likelihoods.values[concat_ranges(likelihoods.offsets[active], lengths)]
        joint *= proportions[active].repeat(lengths, axis=0)
        joint /= np.einsum("sl->s", joint)[:, None]
        updated = (
            np.add.reduceat(joint, lengths_to_offsets(lengths)[:-1]) / lengths[:, None]
        )
        delta = np.abs(updated - proportions[active]).max(axis=1)
        proportions[active] = updated
        active = active[delta > _EM_TOLERANCE]
    marginals = np.einsum(
        "sl,sl->s", likelihoods.values, proportions.repeat(likelihoods.lengths, axis=0)
    )
    return proportions, np.add.reduceat(np.log(marginals), likelihoods.offsets[:-1])


def select_languages(likelihoods: Ragged) -> np.ndarray:
    """Select languages by penalised likelihood and return each text's proportions, 0 if unselected."""
    n_texts = len(likelihoods)
    n_languages = likelihoods.values.shape[1]
    unrestricted, _ = estimate_proportions(
        likelihoods, np.ones((n_texts, n_languages), dtype=bool)
    )
    rank = np.argsort(-unrestricted, axis=1, kind="stable").argsort(axis=1)
    proportions, log_likelihood = estimate_proportions(likelihoods, rank < 1)
    penalty = LANGUAGE_PENALTY + np.log(likelihoods.lengths) / 2
    is_improving = np.ones(n_texts, dtype=bool)
    for n_selected in range(2, n_languages + 1):
        new_proportions, new_log_likelihood = estimate_proportions(
            likelihoods, rank < np.where(is_improving, n_selected, 1)[:, None]
        )
        is_improving &= new_log_likelihood - log_likelihood > penalty
        if not is_improving.any():
            break
        proportions[is_improving], log_likelihood[is_improving] = (
            new_proportions[is_improving],
            new_log_likelihood[is_improving],
        )
    return proportions


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of every n-gram bucket in each of the sorted ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    def segment_evidence(self, texts: pa.Array) -> Ragged:
        """Return segments-by-languages log likelihoods, scaled to correct for n-gram overlap."""
        buckets = _ngram_buckets(texts)
        step = SEGMENT_BYTES * len(NGRAM_BYTES)
        n_segments = np.maximum(buckets.lengths // step, 1)
        starts = buckets.offsets[:-1].repeat(n_segments) + step * concat_ranges(
            np.zeros_like(n_segments), n_segments
        )
        sums = [
            np.add.reduceat(row.take(buckets.values), starts)
            for row in self.log_probabilities
        ]
        sums = np.array(sums, dtype=np.float64) / sum(NGRAM_BYTES)
        return Ragged(
            np.ascontiguousarray((sums - sums.max(axis=0)).T),
            lengths_to_offsets(n_segments),
        )

    def identify(self, texts: pa.Array) -> dict:
        """Compute the output columns of :func:`identify_languages` for a batch of texts."""
        n_texts = len(texts)
        if not self.languages:
            defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "mixture": []}
            return {name: [value] * n_texts for name, value in defaults.items()}
        log_likelihoods = self.segment_evidence(texts)
        likelihoods = log_likelihoods.holding(np.exp(log_likelihoods.values))
        proportions = select_languages(likelihoods)
        main_lang = proportions.argmax(axis=1)
        text_indices = np.arange(n_texts)

        # Weight segments by their main-language posterior, so confidence reflects only those segments.
        joint = likelihoods.values * proportions.repeat(log_likelihoods.lengths, axis=0)
        main_posterior = joint[
            np.arange(len(joint)), main_lang[log_likelihoods.rows]
        ] / np.einsum("sl->s", joint)
        logits = np.add.reduceat(
            log_likelihoods.values * main_posterior[:, None],
            log_likelihoods.offsets[:-1],
        )
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        )
        proportions *= has_letter[:, None]
        rows, columns = proportions.nonzero()
        columns = columns[np.lexsort((-proportions[rows, columns], rows))]
        labels = pa.array([*self.languages, UNDETERMINED])
        mixture_entries = pc.make_struct(
            labels.take(columns),
            proportions[rows, columns],
            field_names=["lang", "share"],
        )
        return {
            "lang_pred": labels.take(
                np.where(has_letter, main_lang, len(self.languages))
            ),
            "score": proportions[text_indices, main_lang]
            * odds[text_indices, main_lang]
            / odds.sum(axis=1),
            "mixture": Ragged(
                mixture_entries,
                lengths_to_offsets(np.count_nonzero(proportions, axis=1)),
            ).to_lists(),
        }


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, dtype=np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                counts_by_lang[lang.as_py()] += np.bincount(
                    _ngram_buckets(texts).values, None, 1 << BUCKET_BITS
                )
    for lang, counts in counts_by_lang.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )


def fit_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model from the n-gram counts of each full ``text`` by ``lang``, including duplicate rows.

    Rows with a null language or a null or empty text are ignored. Raises ``ValueError`` if there
    are more than ``max_languages`` distinct labels, which usually indicates the wrong column.
    """
    if docs.select("lang").dropna().distinct().count() > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; raise max_languages"
        )
    labelled_docs = (
        docs.select(F.col("lang").cast("string"), "text").dropna().filter("text != ''")
    )
    counts = labelled_docs.mapInArrow(_count_ngrams, "lang string, bucket long, n long")
    counts = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = counts["lang"].unique().sort()
    frequencies = np.zeros((len(languages), 1 << BUCKET_BITS), dtype=np.float32)
    lang_indices = pc.index_in(counts["lang"], languages).to_numpy()
    frequencies[lang_indices, counts["bucket"].to_numpy()] = counts["n"]
    frequencies *= (1 - SMOOTHING) / frequencies.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages.to_pylist(), np.log(frequencies + SMOOTHING / frequencies.shape[1])
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``mixture`` based on the full ``text``, without a shuffle.

    ``mixture`` lists the selected languages by descending share, with ties broken by name, and
    ``lang_pred`` is the first. ``score`` is that language's share times the probability that its
    segments are classified correctly. If the text is null or has no letters, or the model has no
    languages, the result is "und" with score 0 and an empty mixture. Duplicate rows get the same
    result.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    predict_udf = make_text_udf(
        lambda texts: broadcast_model.value.identify(texts), _PREDICTION_SCHEMA
    )
    return expand_struct(docs, predict_udf("text"))
