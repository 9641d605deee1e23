"""Score toxicity with a k-nearest-neighbour classifier over TF-IDF cosine similarity.

Terms are lowercased words plus their four- and six-byte prefixes, which act as language-agnostic
stems. A few offensive words barely affect cosine similarity over a full vocabulary, so only
discriminative terms are kept and all other words map to a single out-of-vocabulary (OOV) term.
Neighbour search in that space is exact. Votes use Dudani's distance weighting, and Platt scaling
fitted on leave-one-out votes converts the toxic vote share into a probability.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import (
    HashSet,
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    sigmoid,
)
from starcast.llm.block_max import BlockMaxIndex
from starcast.llm.frames import (
    broadcast,
    store,
    make_text_udf,
    unique_column_name,
    expand_struct,
)
from starcast.llm.text import (
    ALPHANUMERIC_TABLE,
    Words,
    minhash_bands,
    shingles,
    iter_text_slices,
)
from starcast.operators.batches import matrix_to_lists
from starcast.operators.skew import repartition_for_parallelism

TOXICITY_THRESHOLD = 0.3
STEM_BYTES = (4, 6)
MIN_ODDS_RATIO = 2.0

_SCORE_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, cosine: double, toxic: boolean>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. The three ``max_*`` limits cap the broadcast model at about 100 MB.

    Training uses the first ``max_examples`` labelled documents ordered by id hash, truncated to at
    most ``max_postings`` postings in total. The calibration slope and intercept are fitted on up
    to ``n_calibration`` of these examples.
    """

    n_neighbours: int = 15
    n_evidence: int = 3
    max_examples: int = 40_000
    max_terms: int = 8192
    max_postings: int = 5_000_000
    n_calibration: int = 4000


def _hash_terms(texts: pa.Array) -> list[Ragged]:
    """Return each text's word hashes, followed by its stem hashes for each prefix length."""
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)
    return [words.hashes(), *(words.stems(n_bytes) for n_bytes in STEM_BYTES)]


def count_terms(vocabulary: HashSet, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's term ids and counts. OOV words share the id ``len(vocabulary)``."""
    term_groups = _hash_terms(texts)
    n_terms = len(vocabulary) + 1
    matches = [vocabulary.find(group.values) for group in term_groups]
    in_vocab = [
        group.at(positions).holding(terms)
        for group, (positions, terms) in zip(term_groups, matches)
    ]
    flat_indices = np.concatenate(
        [group.rows * n_terms + group.values for group in in_vocab]
    )
    n_oov = term_groups[0].lengths - in_vocab[0].lengths
    oov_rows = np.flatnonzero(n_oov)
    increments = np.append(np.ones(len(flat_indices)), n_oov[oov_rows])
    flat_indices, inverse = np.unique(
        np.append(flat_indices, oov_rows * n_terms + n_terms - 1), return_inverse=True
    )
    offsets = np.searchsorted(flat_indices, n_terms * np.arange(len(texts) + 1))
    return Ragged(flat_indices % n_terms, offsets), np.bincount(
        inverse, increments
    ).astype(np.int64)


def tf_idf(terms: Ragged, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute the weights (1 + ln tf) * idf, L2-normalised per row."""
    weights = (1 + np.log(counts)) * idf[terms.values]
    rows = terms.rows
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]


@dataclass(frozen=True)
class ToxicityModel:
    """Labelled examples sorted by ``doc_ids``, with their search index and calibration."""

    settings: ToxicitySettings
    vocabulary: HashSet
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    is_toxic: np.ndarray
    slope: float = 0.0
    intercept: float = -math.inf

    def toxic_share(self, neighbours: np.ndarray, cosines: np.ndarray) -> float:
        """Return the toxic vote share, weighting by similarity margin over neighbour k + 1."""
        k = self.settings.n_neighbours
        weights = cosines[:k] - (cosines[k] if len(neighbours) > k else 0)
        weights = weights if weights.any() else np.ones_like(weights)
        return (
            weights @ self.is_toxic[neighbours[:k]] / weights.sum()
            if len(neighbours)
            else 0.0
        )

    def score(self, texts: pa.Array) -> dict:
        """Return each text's ``score`` and ``evidence``, searching once per distinct vector."""
        terms, counts = count_terms(self.vocabulary, texts)
        weights = terms.holding(tf_idf(terms, counts, self.idf))
        unique_rows, inverse = np.unique(
            _first_duplicate_indices(terms, weights), return_inverse=True
        )
        shares = []
        evidence = []
        top_k = self.settings.n_neighbours + 1
        for row in unique_rows:
            neighbours, cosines = self.index.search(terms[row], weights[row], top_k)
            evidence_rows = neighbours[: self.settings.n_evidence]
            columns = self.doc_ids[evidence_rows], cosines, self.is_toxic[evidence_rows]
            shares.append(self.toxic_share(neighbours, cosines))
            evidence.append(list(zip(*(column.tolist() for column in columns))))
        scores = sigmoid(self.slope * np.array(shares) + self.intercept)
        return {"score": scores[inverse], "evidence": [evidence[i] for i in inverse]}


def _first_duplicate_indices(terms: Ragged, weights: Ragged) -> list[int]:
    """Return, for each row, the index of the first row with an identical vector."""
    keys = (terms[row].tobytes() + weights[row].tobytes() for row in range(len(terms)))
    seen = {}
    return [seen.setdefault(key, row) for row, key in enumerate(keys)]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a bounded (doc_id, is_toxic, text) sample, keeping the first of any near-duplicates.

    Duplicates would make the neutral words of a toxic text look toxic and make the calibration
    overconfident.
    """
    sampled_labels = (
        labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("is_toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text")).filter(
        "text != ''"
    )
    texts = texts.join(F.broadcast(sampled_labels), "doc_id")

    def compute_bands(texts: pa.Array) -> dict:
        shingle_sets = shingles(Words.of(texts, ALPHANUMERIC_TABLE).hashes(), 5)
        return {
            "bands": matrix_to_lists(minhash_bands(shingle_sets, 16, 3).view(np.int64))
        }

    sample = texts.groupBy("doc_id", "is_toxic").agg(F.min("text").alias("text"))
    sample = store(
        expand_struct(sample, make_text_udf(compute_bands, "bands array<long>")("text"))
    )
    min_id_counts = (
        sample.select("doc_id", "is_toxic", F.explode("bands").alias("band"))
        .groupBy("is_toxic", "band")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    deduplicated = sample.join(F.broadcast(store(min_id_counts)), "doc_id").filter(
        "count = size(bands)"
    )
    return repartition_for_parallelism(
        deduplicated.select("doc_id", "is_toxic", "text"), "doc_id"
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (False, True):
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["is_toxic"], is_toxic)), 1 << 22
            ):
                doc_terms = np.concatenate(
                    [group.distinct().values for group in _hash_terms(texts)]
                )
                terms, n = np.unique(doc_terms, return_counts=True)
                yield pa.record_batch(
                    {"term": terms.view(np.int64), "n": n, "n_toxic": n * is_toxic}
                )


def _log_likelihood(n_toxic: Column, n: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``n`` labels at their observed toxic rate."""
    return sum(
        F.zeroifnull(k * F.log(F.try_divide(k, n))) for k in (n_toxic, n - n_toxic)
    )


def _select_vocabulary(examples: DataFrame, max_terms: int) -> HashSet:
    """Select terms whose presence improves the label log-likelihood by more than ln(n).

    On large samples even common words pass that test, so terms must also meet ``MIN_ODDS_RATIO``
    in either direction.
    """
    n_all, n_all_toxic = examples.agg(F.count("*"), F.count_if("is_toxic")).first()
    n, n_toxic = F.sum("n"), F.sum("n_toxic")
    gain = (
        _log_likelihood(n_toxic, n)
        + _log_likelihood(n_all_toxic - n_toxic, n_all - n)
        - _log_likelihood(F.lit(n_all_toxic), F.lit(n_all))
    )
    odds_with = (n_toxic + 0.5) / (n - n_toxic + 0.5)
    odds_without = (n_all_toxic - n_toxic + 0.5) / (
        n_all - n_all_toxic - n + n_toxic + 0.5
    )
    terms = (
        examples.mapInArrow(
            _count_document_frequencies, "term long, n long, n_toxic long"
        )
        .groupBy("term")
        .agg(gain.alias("gain"), F.abs(F.log(odds_with / odds_without)).alias("shift"))
        .filter(F.col("shift") >= math.log(MIN_ODDS_RATIO))
        .filter(F.col("gain") > math.log(max(n_all, 1)))
        .orderBy(F.desc("gain"), "term")
        .limit(max_terms)
    )
    return HashSet(terms.toArrow()["term"].to_numpy().view(np.uint64))


def _collect_example_term_counts(
    examples: DataFrame, vocabulary: HashSet, max_postings: int
) -> pa.Table:
    """Collect (doc_id, is_toxic, terms, counts) rows up to ``max_postings``, sorted by id."""
    bc_vocabulary = broadcast(examples.sparkSession, vocabulary)

    def count_batch(texts: pa.Array) -> dict:
        terms, counts = count_terms(bc_vocabulary.value, texts)
        return {"terms": terms.to_lists(), "counts": terms.holding(counts).to_lists()}

    counts = make_text_udf(count_batch, "terms array<long>, counts array<long>")("text")
    term_counts = store(
        expand_struct(examples, counts).drop("text").filter(F.size("terms") > 0)
    )
    rank = F.xxhash64("doc_id")
    sizes = (
        term_counts.select(rank.alias("rank"), F.size("terms"))
        .toArrow()
        .sort_by("rank")
    )
    cutoff = np.searchsorted(np.cumsum(sizes[1]), max_postings, "right")
    if cutoff < len(sizes):
        term_counts = term_counts.filter(rank < sizes["rank"][cutoff].as_py())
    return term_counts.toArrow().sort_by("doc_id")


def _fit_platt_scaling(shares: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic slope and intercept to smoothed labels using Newton's method."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([shares, np.ones_like(shares)])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(features @ coefficients)
        hessian = (features.T * probs * (1 - probs)) @ features + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, features.T @ (targets - probs))
    return coefficients


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the (doc_id, text) rows that have a (doc_id, toxic) label.

    Null ids, null labels and texts without words are ignored. An id with conflicting labels is
    treated as toxic, and an id with multiple texts is used once. If there are no toxic examples,
    the model scores every text as 0.
    """
    examples = _sample_training_examples(docs, labels, settings.max_examples)
    vocabulary = _select_vocabulary(examples, settings.max_terms)
    table = _collect_example_term_counts(examples, vocabulary, settings.max_postings)
    return _build_calibrated_model(table, vocabulary, settings)


def _build_calibrated_model(
    table: pa.Table, vocabulary: HashSet, settings: ToxicitySettings
) -> ToxicityModel:
    terms = Ragged.from_lists(table["terms"])
    counts = Ragged.from_lists(table["counts"]).values
    doc_ids = table["doc_id"].to_numpy()
    is_toxic = table["is_toxic"].to_numpy()
    doc_freqs = np.bincount(terms.values, minlength=len(vocabulary) + 1)
    idf = 1 + np.log((1 + len(table)) / (1 + doc_freqs))
    weights = terms.holding(tf_idf(terms, counts, idf))

    # A search returns at most top_k identical vectors, so further duplicates are not indexed.
    top_k = settings.n_neighbours + 2
    n_seen = Counter()
    indexed = []
    for row, canonical_row in enumerate(_first_duplicate_indices(terms, weights)):
        n_seen[canonical_row] += 1
        if n_seen[canonical_row] <= top_k:
            indexed.append(row)
    lengths = terms.lengths[indexed]
    postings = concat_ranges(terms.offsets[indexed], lengths)
    vectors = Ragged(terms.values[postings], lengths_to_offsets(lengths))
    index = BlockMaxIndex.build(vectors, weights.values[postings], len(idf))
    model = ToxicityModel(
        settings, vocabulary, idf, index, doc_ids[indexed], is_toxic[indexed]
    )
    if not is_toxic.any():
        return model

    calibration_rows = np.random.default_rng(0).permutation(len(table))[
        : settings.n_calibration
    ]
    shares = np.zeros(len(table))
    for row in calibration_rows:
        neighbours, cosines = index.search(terms[row], weights[row], top_k)
        not_self = model.doc_ids[neighbours] != doc_ids[row]
        shares[row] = model.toxic_share(neighbours[not_self], cosines[not_self])
    slope, intercept = _fit_platt_scaling(
        shares[calibration_rows], is_toxic[calibration_rows]
    )
    return replace(model, slope=slope, intercept=intercept)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    bc_model = broadcast(docs.sparkSession, model)
    return make_text_udf(lambda texts: bc_model.value.score(texts), _SCORE_SCHEMA)(
        "text"
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the nearest examples as ``evidence``, without a shuffle.

    Only ``text`` is read, and it is not truncated. A null or empty text has no neighbours and is
    scored with a toxic vote share of 0. Similarity ties are broken by id, and duplicate rows get
    the same score.
    """
    return expand_struct(docs, _predict_toxicity(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows that :func:`score_toxicity` scores below ``threshold``, preserving the schema."""
    temp_col = unique_column_name(docs, "verdict")
    scored = docs.withColumn(temp_col, _predict_toxicity(docs, model))
    return scored.filter(F.col(temp_col)["score"] < threshold).drop(temp_col)
