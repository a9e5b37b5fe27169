"""Jobs that run the corpus operators on a directory of tables, called as ``job(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding). When an operator's output is large, its job
returns counts and digests that can be used to audit that output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, trim

from shopmill.llm import (
    jaccard,
    mixing,
    neighbours,
    packing,
    sharding,
    substrings,
    toxicity,
    warc,
)
from shopmill.llm.shingles import JaccardSimilarity
from shopmill.llm.tables import read_table, checkpoint_step
from shopmill.llm.tokenizing import read_tokenizer
from shopmill.llm.words import word_count
from shopmill.sources.scratch import new_scratch_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def is_held_out() -> Column:
    """Return true for the 20% of ids held out for evaluation, and false for a null id."""
    hash_bucket = crc32(col("doc_id").cast("string").cast("binary")) % 5
    return hash_bucket.eqNullSafe(0)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding held-out labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.near_duplicates(docs, JaccardSimilarity(width, threshold))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 256) -> DataFrame:
    """Assign each document to a shard, and report its assignment if one more shard were added."""
    docs = read_table(spark, data_dir, "documents")
    resharded = sharding.assign_shards(docs, sharding.ShardTable.build(shards + 1))
    resharded = resharded.withColumn("shard_after_growth", col("shard"))
    return sharding.assign_shards(resharded, sharding.ShardTable.build(shards))


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return each record's metadata.

    Without ``out_dir``, the archive is temporary and lasts only as long as the Spark application.
    """
    archive_dir = out_dir or new_scratch_path(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_warc(spark, archive_dir).withColumn(
        "payload_digest", sha2("payload", 256)
    )
    resolved = warc.resolve_revisits(
        checkpoint_step(records.drop("payload", "url")), "payload_digest"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mix_document_sources(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Report the words sampled from each document for a weighted mix the size of the corpus.

    Weights are assigned round-robin to the sources, sorted by name.
    """
    docs = read_table(spark, data_dir, "documents")
    word_counts = docs.select("doc_id", "source", word_count("text").alias("words"))
    mix = mixing.mix_sources(
        word_counts, mixing.assign_cyclic_weights(docs, weights), size=col("words")
    )
    return mix.report()


def pack_training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = DEFAULT_TOKENIZER,
    length: int = 1024,
) -> DataFrame:
    """Pack all documents into sequences and return one row per chunk, with a token checksum."""
    docs = read_table(spark, data_dir, "documents")
    sequences = packing.pack_documents(
        docs, read_tokenizer(tokenizer), packing.PackingConfig(length)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return packing.explode_chunks(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def search_embeddings(
    spark: SparkSession,
    data_dir: str,
    every: int = 20,
    k: int = 20,
    recall: float = 0.95,
) -> DataFrame:
    """Find the nearest neighbours of each vector whose id is divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % every == 0)
    return neighbours.find_nearest_neighbours(vectors, queries, k, recall)


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove passages that appear in an earlier document, and hash the remaining words."""
    docs = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .fillna("", ["text"])
    )
    normalised_text = trim(
        regexp_replace("text", r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " ")
    )
    return substrings.deduplicate_substrings(docs, window).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )
