"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative token count (including that document) divided by the source's token target.
Sorting all documents by finish time interleaves the sources so that any contiguous range of the
mix has the target proportions. The mix is truncated at the token budget.

Both running totals are computed over sorted ranges, so no task holds an entire source. Copies too
far back in their queue to fit within the budget are pruned before sorting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from shopmill.llm.tables import checkpoint_step, unwrap_rows
from shopmill.llm.words import word_count
from shopmill.operators.joins import join_aggregate
from shopmill.operators.ordering import with_row_numbers, with_running_totals
from shopmill.session import create_literal_df


@dataclass(frozen=True)
class MixResult:
    """The result of mixing sources, with its intermediate DataFrames.

    Attributes:
        sized: ``row_no, doc_id, source, size, row`` for every input row.
        targets: ``source, source_size, largest, weight, target`` for every source, where
            ``largest`` is the size of its largest document.
        queue: ``row_no, epoch, finish, position`` for every document copy selected for the mix.
    """

    sized: DataFrame
    targets: DataFrame
    queue: DataFrame

    def documents(self) -> DataFrame:
        """Return the input rows in mix order, one row per selected copy."""
        selected_df = self.sized.select("row_no", "row").join(self.queue, "row_no")
        return unwrap_rows(selected_df.orderBy("position"))

    def report(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, copies`` per input row."""
        copy_counts_df = self.queue.groupBy("row_no").agg(count("*").alias("copies"))
        report_df = self.sized.join(copy_counts_df, "row_no", "left").fillna(
            {"copies": 0}
        )
        selected_tokens = (col("size") * col("copies")).alias("taken")
        return join_aggregate(report_df, self.targets, ["source"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            selected_tokens,
            "source",
            "copies",
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Mix whole documents so that each source's token count approximates its share of the budget.

    Args:
        docs: ``doc_id, source`` and any other columns, which ``MixResult.documents`` preserves.
        weights: ``source, weight``. Null is treated as a regular source. Sources without a
            positive weight are excluded, and duplicate entries for a source are summed.
        budget: Maximum number of tokens in the mix. Defaults to the input's total token count.
        max_epochs: Maximum number of copies of a document. Any share that a source cannot fill
            within this limit is redistributed to the other sources by weight.
        size: Token count of each document. Defaults to the word count of ``text``.
        seed: Random seed for the document order. The mix is independent of input partitioning.

    Each source falls short of its target by less than one of its documents. Documents with a null
    or zero size are excluded. Duplicate rows and rows with a null id count as separate documents.
    Ties in finish time are broken by source, and an empty input produces an empty mix.
    """
    if max_epochs < 1 or (budget is not None and budget < 0):
        raise ValueError("max_epochs must be at least 1 and the budget at least 0")
    size = word_count("text") if size is None else size
    sized_df = checkpoint_step(
        docs.select(
            "doc_id",
            "source",
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            struct("*").alias("row"),
        ).withColumn("row_no", monotonically_increasing_id())
    )
    sources_df = _aggregate_sources(sized_df, weights)
    if budget is None:
        budget = sources_df.agg(F.sum("source_size")).first()[0] or 0
    targets_df = _with_token_targets(sources_df, budget, max_epochs)
    return MixResult(
        sized_df,
        targets_df,
        _weighted_fair_queue(sized_df, targets_df, budget, max_epochs, seed),
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in source order (nulls last)."""
    sources_df = checkpoint_step(docs.select("source").distinct())
    numbered_df = with_row_numbers(
        sources_df, [asc_nulls_last("source")], "number", start=0
    )
    weight = lit([float(weight) for weight in weight_cycle])[
        col("number") % len(weight_cycle)
    ]
    return numbered_df.select("source", weight.alias("weight"))


def _aggregate_sources(sized_df: DataFrame, weights: DataFrame | Mapping) -> DataFrame:
    if isinstance(weights, Mapping):
        weights = create_literal_df(
            sized_df.sparkSession, weights.items(), "source string, weight double"
        )
    weight = greatest(F.sum("weight").cast("double"), lit(0.0))
    return checkpoint_step(
        sized_df.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.max("size").alias("largest"),
            weight.alias("weight"),
        )
        .dropna(subset="source_size")
    )


def _with_token_targets(
    sources_df: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per weight until the budget is allocated."""
    token_cap = col("source_size") * max_epochs
    weight = col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = token_cap <= weight * tokens_per_weight
        capped_tokens, uncapped_weight = sources_df.agg(
            F.sum(when(is_capped, token_cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_tokens_per_weight = (
            (budget - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources_df.withColumn(
                "target", least(token_cap.cast("double"), weight * tokens_per_weight)
            )
        tokens_per_weight = next_tokens_per_weight


def _reach(targets_df: DataFrame, budget: int) -> Column:
    """Return an upper bound on the number of tokens each source can contribute to the mix.

    At virtual time 1, each source is within one document of its target. After that, it can
    contribute at most the remaining budget.
    """
    guaranteed_tokens = greatest(floor("target") - col("largest"), lit(0))
    return ceil("target") + (
        budget - (targets_df.agg(F.sum(guaranteed_tokens)).first()[0] or 0)
    )


def _weighted_fair_queue(
    sized_df: DataFrame, targets_df: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    active_sources_df = targets_df.filter(col("target") > 0).select(
        "source", "source_size", "target"
    )
    max_tokens = _reach(targets_df, budget)
    copies_df = checkpoint_step(
        join_aggregate(
            sized_df.drop("row").filter(col("size") > 0), active_sources_df, ["source"]
        )
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .filter(col("epoch") * col("source_size") <= max_tokens)
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id", "size"))
        .drop("source_size")
    )
    sort_keys = ["epoch", "draw", "doc_id", "row_no"]
    cumulative_df = with_running_totals(
        copies_df, sort_keys, {"served": col("size")}, group_by=["source"]
    )
    finish_time = (col("served") / col("target")).alias("finish")
    # Keep each source's first copy past the token bound, since it may determine where the mix ends.
    candidates_df = cumulative_df.filter(col("served") - col("size") <= max_tokens)
    finish_times_df = candidates_df.select(
        "row_no", "epoch", "source", "size", finish_time
    )
    totals = {"spent": col("size"), "number": lit(1)}
    interleaved_df = with_running_totals(
        finish_times_df, ["finish", asc_nulls_last("source")], totals
    )
    position = (col("number") - 1).alias("position")
    return interleaved_df.filter(col("spent") <= budget).select(
        "row_no", "epoch", "finish", position
    )
