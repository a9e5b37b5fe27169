import random

import numpy as np
import pyarrow as pa
import pytest

from shopmill.llm import jobs
from shopmill.llm.label_model import LabelModel
from shopmill.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from shopmill.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    TermIndex,
    apply_labeling_functions,
)
from shopmill.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    random_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_corpus(toxic_terms, num_docs=400):
    """Generate synthetic documents, inserting three toxic terms into every fifth one."""
    rng, rows = random.Random(0), []
    for doc_id in range(num_docs):
        words = random_words(rng, rng.randint(5, 80), 800)
        for term in rng.sample(toxic_terms, 3) if doc_id % 5 == 0 else ():
            words.insert(rng.randrange(len(words)), term)
        rows.append((doc_id, " ".join(words)))
    return rows


def predict_labels(spark, model, texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [row.predicted for row in scored_df.orderBy("doc_id").collect()]


def test_labeling_functions_match_words_stems_and_patterns():
    # Synthetic test data.
    texts = ["«IDIOTIC»", "well,trash!", "trashcan", "I will hurt you, loser", None, ""]
    votes = apply_labeling_functions(
        DEFAULT_LABELING_FUNCTIONS, TermIndex(pa.array(texts))
    )
    names = [
        [lf.name for lf, vote in zip(DEFAULT_LABELING_FUNCTIONS, row) if vote]
        for row in votes
    ]
    assert names == [["stupidity"], ["contempt"], [], ["mockery", "threat"], [], []]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.7, 0.4], [0.02, 0.01, 0.05, 0.02, 0.2]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)])
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        y_true @ votes.astype(int) / votes.sum(0), abs=0.03
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]], bool)
    )
    assert p_correlated < 0.1 < 0.9 < p_independent
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.97


def test_weak_supervision_learns_terms_not_covered_by_labeling_functions(spark):
    rows = make_corpus(["idiot", "loser", "trash", "vile", "bastard", "grobnak"])
    model = fit_toxicity_model(documents(spark, rows))
    assert predict_labels(spark, model, ["w1 grobnak w2", "w1 w2", "idiot loser"]) == [
        1,
        0,
        1,
    ]


def test_learns_stems_from_labels_despite_edge_cases_and_near_duplicates(spark):
    rows = make_corpus([f"zork{suffix}" for suffix in "abcdefghijkl"])
    benign_text = " ".join(f"calm{i}" for i in range(200))
    near_duplicates = [
        (1_000 + i, f"zorka zorkb {benign_text} {i}") for i in range(200)
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 1_000))
        for doc_id, _ in rows[:200] + near_duplicates
    ]
    labels += [(None, 1), (301, None), (0, 0), (5, 1), (9_999, 1)]
    rows += [
        *near_duplicates,
        *enumerate(EDGE_CASE_TEXTS, 2_001),
        rows[5],
        (None, "w1"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "toxic", "turn")
    model = fit_toxicity_model(docs_df, create_literal_df(spark, labels, LABEL_SCHEMA))

    def is_toxic(text):
        return "zork" in (text or "")

    scored = score_toxicity(docs_df, model).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == is_toxic(row.text) for row in scored
    )
    assert predict_labels(
        spark, model, [benign_text, "w1 " * 500_000 + "zorkz zorky"]
    ) == [0, 1]
    expected_df = docs_df.filter("text IS NULL OR text NOT LIKE '%zork%'")
    assert collect_multiset(drop_toxic(docs_df, model)) == collect_multiset(expected_df)


def test_class_imbalance_does_not_flag_common_words_as_toxic(spark):
    rows = [
        (doc_id, f"the {text}")
        for doc_id, text in make_corpus(["zork", "grob", "blat", "snev"])
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0))
        for doc_id, _ in rows
        if doc_id % 5 == 0 or doc_id < 50
    ]
    model = fit_toxicity_model(
        documents(spark, rows), create_literal_df(spark, labels, LABEL_SCHEMA)
    )
    assert predict_labels(spark, model, ["the w1 w2", "the zork grob blat"]) == [0, 1]


def test_model_fit_on_empty_corpus_predicts_non_toxic(spark):
    model = fit_toxicity_model(
        documents(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert predict_labels(spark, model, []) == []
    assert predict_labels(spark, model, ["w1", None]) == [0, 0]


def test_job_meets_held_out_f1_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores_df = jobs.score_document_toxicity(spark, sample_dir)
    confusion = collect_multiset(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.9
    )

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = labels_df["toxic"].bitwiseXOR(jobs.is_held_out().cast("int"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_multiset(
        jobs.score_document_toxicity(spark, str(tmp_path))
    ) == collect_multiset(scores_df)
