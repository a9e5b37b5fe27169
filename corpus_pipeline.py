"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is called as ``stage(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input
tables, and processes the full output of the previous stage. All stages but the last preserve their
input columns. See each operator for how it handles null, empty, duplicate and very long rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from shopmill.llm import jaccard, mixing, packing, substrings, toxicity
from shopmill.llm.jobs import SOURCE_WEIGHTS, DEFAULT_TOKENIZER, read_training_labels
from shopmill.llm.tables import read_table, checkpoint_step, unwrap_rows
from shopmill.llm.tokenizing import read_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a weakly supervised classifier flags as toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that appear in an earlier document, and update ``n_chars``.

    A document is dropped if all of its words are removed.
    """
    deduped_df = substrings.deduplicate_substrings(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    should_keep = (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        new_length = when(col("n_removed") > 0, length("text"))
        updated_columns["n_chars"] = new_length.otherwise(col("row.n_chars"))
    return unwrap_rows(deduped_df.filter(should_keep), **updated_columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources according to their weights. Each document appears 0 to 3 times."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return one row per chunk, with its tokens."""
    return packing.explode_chunks(
        packing.pack_documents(docs, read_tokenizer(DEFAULT_TOKENIZER))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs
