import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from shopmill.llm import jobs, mixing
from shopmill.llm.mixing import assign_cyclic_weights, mix_sources
from shopmill.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"


def make_corpus():
    rng = random.Random(1)
    sources = ["big"] * 300 + ["Tiny"] * 3 + ["é"] * 60 + [None] * 60 + ["z"] * 9
    rows = [
        (doc_id, "w " * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [(1_000 + i, text, "big") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_cases,
        rows[5],
        rows[5],
        (None, "no id", "é"),
        (2_000, None, "silent"),
    ]


def expected_allocations(sizes, weights, budget):
    """Allocate the budget by weight, cap each source at three times its size, and redistribute the excess."""
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if per_weight * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: per_weight * weights[source] for source in uncapped
            }
        targets |= {source: 3 * sizes[source] for source in over_cap}


def test_weights_cycle_by_code_point_with_null_last(spark):
    weights_df = assign_cyclic_weights(
        create_literal_df(spark, make_corpus(), SCHEMA), [5, 2, 1]
    )
    assert dict(weights_df.collect()) == {
        "Tiny": 5,
        "big": 2,
        "silent": 1,
        "z": 5,
        "é": 2,
        None: 1,
    }


def test_sources_meet_targets_and_are_evenly_interleaved(spark, many_partitions):
    rows = make_corpus()
    weights = {"Tiny": 5, "big": 2, "silent": 1, "z": 5, "é": 2, None: 1}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = expected_allocations(sizes, weights, sizes.total())
    docs_df = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA), "target", "weight"
    )
    mix = mix_sources(docs_df.repartition(4), weights)

    report = mix.report().collect()
    assert Counter(
        (row.doc_id, row.size, row.source_size) for row in report
    ) == Counter(
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, text, source in rows
    )
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert sizes.total() - 30 < sum(row.taken for row in report) <= sizes.total()
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source and row.size]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=30)
        assert all(
            row.copies <= min(3, other.copies + 1)
            for row in source_rows
            for other in source_rows
        )

    mixed_df = mix.documents()
    assert mixed_df.columns == docs_df.columns
    mixed_rows = mixed_df.collect()
    assert len(mixed_rows) == sum(row.copies for row in report)
    emitted_words = Counter()
    for row in mixed_rows:
        emitted_words[row.source] += len(split_words(row.text))
        progress = emitted_words.total() / sizes.total()
        assert all(
            abs(emitted_words[source] - progress * targets[source]) < 60
            for source in targets
        )

    assert (
        mix_sources(docs_df.repartition(7), weights).documents().collect() == mixed_rows
    )


@pytest.mark.parametrize("budget", [40, 2_500, 16_000])
def test_pruning_unreachable_copies_does_not_change_mix(spark, monkeypatch, budget):
    docs_df = create_literal_df(
        spark, [*make_corpus(), (3_000, "w " * 400, "z")], SCHEMA
    )
    weights = {"Tiny": 5, "big": 2, "z": 5, "é": 2, None: 1}
    mix = mix_sources(docs_df, weights, budget)
    monkeypatch.setattr(mixing, "_reach", lambda *_: lit(1 << 60))
    assert collect_multiset(mix.queue) == collect_multiset(
        mixing._weighted_fair_queue(mix.sized, mix.targets, budget, 3, seed=0)
    )


def test_unweighted_sources_are_not_sampled_and_excess_budget_is_unused(spark):
    docs_df = create_literal_df(
        spark, [(1, "a b", "x"), (2, "c", "y"), (3, "d", "z")], SCHEMA
    )
    report_df = mix_sources(
        docs_df, {"x": 1, "y": 0, "absent": 9}, budget=99, max_epochs=2
    ).report()
    assert set(collect_multiset(report_df, "doc_id", "target", "taken")) == {
        (1, 4, 4),
        (2, 0, 0),
        (3, 0, 0),
    }


def test_empty_input_returns_empty_mix(spark):
    docs_df = create_literal_df(spark, [], SCHEMA)
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df, [1]))
    assert mix.report().isEmpty() and mix.documents().isEmpty()


def test_job_samples_each_source_close_to_target(spark, sample_dir):
    report_pdf = jobs.mix_document_sources(spark, sample_dir).toPandas()
    assert (report_pdf["taken"] <= 3 * report_pdf["size"]).all()
    for _, source_pdf in report_pdf.groupby("source"):
        assert (
            abs(source_pdf["taken"].sum() - source_pdf["target"].iloc[0])
            < source_pdf["size"].max()
        )
