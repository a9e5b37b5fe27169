"""Toxicity scoring with weak supervision.

1. Extend the generic labeling functions (LFs) with lexicons learned from labeled toxic documents.
2. Apply the LFs to every document in the corpus. A generative label model estimates their
   accuracies and dependencies from the vote pattern counts.
3. Train a logistic regression on the label model's posteriors, using the LF votes, all terms
   associated with those soft labels, and the text length as features. It can therefore detect abuse
   that no LF covers, and distinguish sustained abuse from a long text with one incidental match.

A score depends only on the text, which is never truncated. Null and empty texts get the score of a
text with no toxic content. Null labels are ignored, and conflicting labels resolve to toxic. Exact
and near duplicates are deduplicated for training, but every row is scored. Empty input produces
empty output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from shopmill.llm.arrays import to_list_array, mix64
from shopmill.llm.label_model import LabelModel, sigmoid
from shopmill.llm.shingles import JaccardSimilarity
from shopmill.llm.tables import checkpoint_step, unwrap_rows
from shopmill.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    STEM_LENGTHS,
    LexiconLabelingFunction,
    TermIndex,
    LabelingFunction,
    get_lexicon_terms,
    apply_labeling_functions,
)
from shopmill.llm.words import split_batches, slice_by_text_size
from shopmill.sources.scratch import scratch_scope

# At most 2 ** MAX_LABELING_FUNCTIONS vote patterns are collected to the driver.
MAX_LABELING_FUNCTIONS = 20
_NUM_LEARNED_LEXICONS = 4
_MULTI_MATCH_THRESHOLDS = (2, 3)
_MAX_USER_LABELING_FUNCTIONS = (
    MAX_LABELING_FUNCTIONS - _NUM_LEARNED_LEXICONS - len(_MULTI_MATCH_THRESHOLDS)
)

# Thresholds for a candidate toxic term: the fraction of its occurrences that are toxic, the factor
# by which it raises the odds of toxicity, and its support (about two or more toxic documents).
_MIN_PRECISION = 0.5
_MIN_ODDS_RATIO = 4
_MIN_TOXIC_DOCS = 1.5
_SIGNIFICANCE_LEVEL = 1e-6

_NUM_MIN_HASHES = 4

# Three summary features follow the LF and term features: the number of words matching any term, the
# number of exact (non-stem) matches, and the text length. The length feature saturates, so padding
# cannot hide abuse.
_NUM_SUMMARY_FEATURES = 3
_LONG_TEXT_WORDS = 500

_SINGLE_WORD_EXAMPLE_WEIGHT = 0.05
_PENALTY, _SLIGHT_PENALTY = 1.0, 0.01
_STEPS, _STEP_SIZE = 600, 1.0

# A sparse matrix in COO format: text indices, feature indices and values.
_SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear classifier and the label model that generated its training labels.

    ``weights`` are ordered as: labeling functions, ``terms``, two match counts and text length.
    """

    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel
    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that the text is toxic."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self._score(texts[rows]) for rows in slice_by_text_size(texts)]
                )
            )

        # Mark as nondeterministic so that a downstream filter on the score does not run the UDF twice.
        return toxicity.asNondeterministic()(text)

    def _score(self, texts: pa.Array) -> np.ndarray:
        text_idx, feature_idx, values = _extract_features(
            self.voters, self.terms, TermIndex(texts)
        )
        return sigmoid(
            self.bias
            + np.bincount(text_idx, self.weights[feature_idx] * values, len(texts))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    sample_docs: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id, text``) and optional 0/1 ``labels`` (``doc_id, toxic``).

    The label model is fit on all documents. Lexicons are learned from at most ``sample_docs``
    labeled documents, and the classifier from at most twice that many documents in total. Both use
    up to ``max_terms`` terms.
    """
    if len(lfs) > _MAX_USER_LABELING_FUNCTIONS:
        raise ValueError(f"at most {_MAX_USER_LABELING_FUNCTIONS} voters can be given")
    with scratch_scope(docs.sparkSession):
        sample = _sample_training_data(docs, labels, sample_docs)
        labeled_df = sample.filter(isnotnull("toxic"))
        lfs = _with_learned_lexicons(lfs, _select_toxic_terms(labeled_df, max_terms))
        label_model = _fit_label_model(docs, labeled_df, lfs)
        soft_label = coalesce("toxic", _posterior(label_model, lfs))
        training_df = checkpoint_step(sample.withColumn("toxic", soft_label))
        terms = _select_toxic_terms(training_df, max_terms)
        examples = _build_training_matrix(
            training_df, lambda term_index: _extract_features(lfs, terms, term_index)
        )
    weights, bias = _fit_logistic_regression(
        *examples, len(lfs) + len(terms) + _NUM_SUMMARY_FEATURES
    )
    return ToxicityModel(lfs, label_model, terms, weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``score`` and ``predicted``, which is 1 when ``score >= threshold``."""
    scored = docs.select(struct("*").alias("row"), model.score("text").alias("score"))
    return unwrap_rows(
        scored, score=col("score"), predicted=(col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(model.score("text") < threshold)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame | None, sample_docs: int
) -> DataFrame:
    """Sample ``text, toxic`` rows by hash, deduplicating texts that share a MinHash value."""
    is_sampled = pmod(xxhash64("text"), lit(max(docs.count(), 1))) < sample_docs
    if labels is None:
        sample = docs.filter(is_sampled).select(
            "text", lit(None).cast("double").alias("toxic")
        )
    else:
        sampled_labels = (
            labels.select("doc_id", "toxic")
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("toxic").cast("double").alias("toxic"))
            .orderBy(xxhash64("doc_id"))
            .limit(sample_docs)
        )
        sample = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id", "left"
        )
        sample = sample.filter(is_sampled | isnotnull("toxic"))
    distinct_texts = sample.groupBy("text").agg(F.max("toxic").alias("toxic"))
    priority = struct(
        isnull("toxic").alias("unlabelled"), xxhash64("text").alias("draw")
    )
    hashed = checkpoint_step(
        distinct_texts.withColumns({"turn": priority, "hashes": _min_hashes("text")})
    )
    representatives = (
        hashed.select("turn", posexplode("hashes"))
        .groupBy("pos", "col")
        .agg(F.min("turn").alias("turn"))
        .groupBy("turn")
        .count()
        .filter(col("count") == _NUM_MIN_HASHES)
        .orderBy("turn")
        .limit(2 * sample_docs)
    )
    return hashed.join(
        broadcast(checkpoint_step(representatives)), "turn", "left_semi"
    ).select("text", "toxic")


def _min_hashes(text_col: str) -> Column:
    salts = np.arange(_NUM_MIN_HASHES, dtype=np.uint64)[:, None]

    @arrow_udf("array<bigint>")
    def min_hashes(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            shingles
            for rows in slice_by_text_size(texts)
            for shingles in JaccardSimilarity().sets(texts[rows])
        )
        signatures = [
            mix64(shingles + salts).min(axis=1, initial=np.iinfo(np.uint64).max)
            for shingles in shingle_sets
        ]
        offsets = _NUM_MIN_HASHES * np.arange(len(texts) + 1)
        return to_list_array(np.concatenate(signatures).view(np.int64), offsets)

    return min_hashes(text_col)


def _select_toxic_terms(labeled_df: DataFrame, max_terms: int) -> tuple[str, ...]:
    """Select the terms that predict toxicity in ``text, toxic`` rows, most frequent first.

    Many rare terms occur only in toxic texts by chance. A term is therefore kept only if its
    association is statistically significant, or if it covers toxic texts that no better term does.
    """
    base_rate = labeled_df.agg(F.round(avg("toxic"), 9)).first()[0]
    if base_rate in (None, 0, 1):
        return ()
    min_odds = _MIN_ODDS_RATIO * base_rate / (1 - base_rate)
    min_precision = max(_MIN_PRECISION, min_odds / (1 + min_odds))
    occurrences = col("uses")
    toxic_occurrences = col("toxic_uses")
    count_columns = ("docs", "uses", "toxic_docs", "toxic_uses")
    # A stem is no more informative than a word unless it matches several words in some text.
    is_informative = ~col("term").endswith("*") | (occurrences > col("docs"))
    candidates = (
        labeled_df.mapInArrow(
            _count_terms, f"term string, {' double, '.join(count_columns)} double"
        )
        .groupBy("term")
        .agg(*(F.round(F.sum(name), 6).alias(name) for name in count_columns))
        .filter(
            (col("toxic_docs") >= _MIN_TOXIC_DOCS)
            & (toxic_occurrences >= occurrences * min_precision)
        )
        .filter(is_informative)
        .orderBy(toxic_occurrences.desc(), occurrences, F.length("term").desc(), "term")
        .limit(max_terms)
    )
    terms = [row["term"] for row in candidates.collect()]
    if not terms:
        return ()
    (text_idx, term_idx, counts), labels = _build_training_matrix(
        labeled_df, lambda index: index.find(terms).words_per_term()
    )
    toxic_counts, clean_counts = (
        np.bincount(term_idx, counts * probs[text_idx], len(terms))
        for probs in (labels, 1 - labels)
    )
    is_selected = _log_likelihood_ratio(
        toxic_counts, clean_counts, base_rate
    ) > -math.log(_SIGNIFICANCE_LEVEL)
    false_positives = np.bincount(term_idx, 1 - labels[text_idx], len(terms))
    uncovered = labels.copy()
    while True:
        uncovered[text_idx[is_selected[term_idx]]] = 0
        gains = (
            np.bincount(term_idx, uncovered[text_idx], len(terms)) - false_positives
        ).round(6)
        if gains.max() < _MIN_TOXIC_DOCS:
            break
        is_selected[gains.argmax()] = True
    term_counts = np.column_stack([toxic_counts, clean_counts])
    return _prune_redundant_stems(
        {terms[i]: term_counts[i] for i in np.flatnonzero(is_selected)}
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches):
        labels = docs["toxic"].to_numpy()
        for terms, matches in TermIndex(docs["text"]).list_all():
            text_idx, term_idx, counts = matches.words_per_term()
            metrics = {"docs": np.ones(len(text_idx)), "uses": counts}
            metrics |= {
                f"toxic_{name}": values * labels[text_idx]
                for name, values in metrics.items()
            }
            sums = {
                name: np.bincount(term_idx, values).astype(float)
                for name, values in metrics.items()
            }
            yield pa.record_batch({"term": terms, **sums})


def _prune_redundant_stems(term_counts: dict[str, np.ndarray]) -> tuple[str, ...]:
    """Filter stems by their toxic and clean counts after subtracting those of longer retained terms.

    Each such term still counts as one toxic occurrence, since a stem that matches many toxic words
    is likely to match unseen ones too.
    """
    residuals = {term: counts.copy() for term, counts in term_counts.items()}
    for term in sorted(term_counts, key=lambda t: (-len(t), t.endswith("*"))):
        toxic_count, clean_count = residuals[term]
        if toxic_count < max(
            _MIN_TOXIC_DOCS, (toxic_count + clean_count) * _MIN_PRECISION
        ):
            del residuals[term]
            continue
        for stem in {
            f"{term[:length]}*" for length in STEM_LENGTHS if length < len(term)
        } - {term}:
            if stem in residuals:
                residuals[stem] -= (toxic_count - 1, clean_count)
    return tuple(residuals)


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the signed log-likelihood ratio of the toxic and clean counts against the base rate."""
    observed = np.stack([toxic_counts, clean_counts]) + _SIGNIFICANCE_LEVEL
    expected = (
        np.outer([base_rate, 1 - base_rate], toxic_counts + clean_counts)
        + _SIGNIFICANCE_LEVEL
    )
    return (observed * np.log(observed / expected)).sum(axis=0) * np.sign(
        observed - expected
    )[0]


def _with_learned_lexicons(
    lfs: Sequence[LabelingFunction], terms: Sequence[str]
) -> tuple[LabelingFunction, ...]:
    """Add lexicon LFs that split the terms round-robin, and LFs that require several term matches.

    Terms with a common prefix go to the same lexicon; otherwise one word could trigger several votes.
    """
    prefixes = list(dict.fromkeys(term[: min(STEM_LENGTHS)] for term in terms))
    prefix_groups = [
        tuple(prefixes[i::_NUM_LEARNED_LEXICONS]) for i in range(_NUM_LEARNED_LEXICONS)
    ]
    learned_lfs = [
        LexiconLabelingFunction(
            f"learned {number}", tuple(term for term in terms if term.startswith(group))
        )
        for number, group in enumerate(prefix_groups, start=1)
    ]
    all_terms = get_lexicon_terms([*lfs, *learned_lfs])
    multi_match_lfs = [
        LexiconLabelingFunction(f"{n} abusive words", all_terms, n)
        for n in _MULTI_MATCH_THRESHOLDS
    ]
    return (*lfs, *(lf for lf in learned_lfs if lf.terms), *multi_match_lfs)


def _fit_label_model(
    docs: DataFrame, labeled_df: DataFrame, lfs: Sequence[LabelingFunction]
) -> LabelModel:
    bit_masks = 1 << np.arange(len(lfs))

    def compute_vote_patterns(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            patterns = (
                apply_labeling_functions(lfs, TermIndex(batch["text"])) @ bit_masks
            )
            yield pa.record_batch({"pattern": patterns, "toxic": batch["toxic"]})

    pattern_counts = (
        docs.select("text")
        .unionByName(labeled_df, allowMissingColumns=True)
        .mapInArrow(compute_vote_patterns, "pattern bigint, toxic double")
        .groupBy("pattern")
        .agg(*(count_if(col("toxic").eqNullSafe(label)) for label in (None, 0, 1)))
    )
    table = np.array(sorted(pattern_counts.collect()), np.int64).reshape(-1, 4).T
    return LabelModel.fit(table[0][:, None] & bit_masks > 0, table[1], table[2:])


def _posterior(label_model: LabelModel, lfs: Sequence[LabelingFunction]) -> Column:
    @arrow_udf("double")
    def posterior(texts: pa.Array) -> pa.Array:
        votes = [
            apply_labeling_functions(lfs, TermIndex(texts[rows]))
            for rows in slice_by_text_size(texts)
        ]
        return pa.array(label_model.posterior(np.concatenate(votes)))

    return posterior("text")


def _extract_features(
    lfs: Sequence[LabelingFunction], terms: Sequence[str], term_index: TermIndex
) -> _SparseEntries:
    matches = term_index.find(terms)
    vote_text_idx, lf_idx = np.nonzero(apply_labeling_functions(lfs, term_index))
    text_idx, term_idx, _ = matches.words_per_term()
    all_text_idx = np.arange(matches.texts)
    summary_offset = len(lfs) + len(terms)
    is_exact_term = np.array([not term.endswith("*") for term in terms], bool)
    blocks = [
        (vote_text_idx, lf_idx, 1.0),
        (text_idx, len(lfs) + term_idx, 1.0),
        (all_text_idx, summary_offset, np.log2(1 + matches.words_per_text())),
        (
            all_text_idx,
            summary_offset + 1,
            np.log2(1 + matches.words_per_text(is_exact_term)),
        ),
        (
            all_text_idx,
            summary_offset + 2,
            term_index.lengths / (term_index.lengths + _LONG_TEXT_WORDS),
        ),
    ]
    return tuple(
        map(
            np.concatenate,
            zip(*(np.broadcast_arrays(*block) for block in blocks), strict=True),
        )
    )


def _build_training_matrix(
    labeled_df: DataFrame, featurize: Callable[[TermIndex], _SparseEntries]
) -> tuple[_SparseEntries, np.ndarray]:
    """Collect the bounded sample to the driver as a sparse feature matrix and its soft labels."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in split_batches(batches):
            text_idx, feature_idx, feature_values = featurize(TermIndex(docs["text"]))
            order = np.argsort(text_idx, kind="stable")
            offsets = text_idx[order].searchsorted(np.arange(len(docs) + 1))
            list_columns = [
                to_list_array(feature_idx[order], offsets),
                to_list_array(feature_values[order] * 1.0, offsets),
            ]
            yield pa.record_batch(
                [docs["draw"], docs["toxic"], *list_columns], column_names
            )

    column_names = ["draw", "toxic", "features", "values"]
    schema = "draw bigint, toxic double, features array<bigint>, values array<double>"
    features_df = labeled_df.withColumn("draw", xxhash64("text")).mapInArrow(
        featurize_batches, schema
    )
    _, labels, features, values = features_df.toArrow().sort_by("draw").columns
    entries = (
        pc.list_parent_indices(features),
        pc.list_flatten(features),
        pc.list_flatten(values),
    )
    return tuple(column.to_numpy() for column in entries), labels.to_numpy()


def _fit_logistic_regression(
    entries: _SparseEntries, labels: np.ndarray, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to soft labels using AdaGrad with L2 regularization.

    Two low-weight synthetic examples act as priors where the sample is uninformative: an empty text
    is clean, and a text with a single matching word is toxic.
    """
    single_word_example = np.broadcast_arrays(
        len(labels) + 1, num_features - _NUM_SUMMARY_FEATURES + np.arange(2), 1.0
    )
    text_idx, feature_idx, values = (
        np.append(*column) for column in zip(entries, single_word_example, strict=True)
    )
    sample_weights = np.append(
        np.ones(len(labels) + 1), _SINGLE_WORD_EXAMPLE_WEIGHT * labels.sum()
    )
    labels = np.append(labels, [0, 1])
    # Regularize the match count and the bias only lightly; all other weights get the full penalty.
    penalty = np.full(num_features + 1, _PENALTY)
    penalty[[num_features - _NUM_SUMMARY_FEATURES, -1]] = _SLIGHT_PENALTY
    weights = np.zeros(num_features + 1)
    squared_gradient_sum = np.full(num_features + 1, 1e-8)
    for _ in range(_STEPS):
        scores = sigmoid(
            weights[-1]
            + np.bincount(text_idx, weights[feature_idx] * values, len(labels))
        )
        error = (scores - labels) * sample_weights
        gradient = np.append(
            np.bincount(feature_idx, error[text_idx] * values, num_features),
            error.sum(),
        )
        gradient += penalty * weights
        squared_gradient_sum += gradient**2
        weights -= _STEP_SIZE * gradient / np.sqrt(squared_gradient_sum)
    return weights[:-1], float(weights[-1])
