"""Predict a product's category from its name, using a decision list over words.

A name usually has one discriminative word among brands and adjectives, so the highest-confidence
word determines the prediction (Yarowsky, "Decision Lists for Lexical Ambiguity Resolution", 1994).
The model is a table with one row per word and is applied with a join, so there is no limit on the
vocabulary size or the number of categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    struct,
)

from shopmill.functions.rules import first_matching_label
from shopmill.sources.scratch import materialize

# Absolute discount subtracted from each count, so that rare words do not get high confidence.
_DISCOUNT = 0.75


def learn_word_rules(labelled_df: DataFrame) -> DataFrame:
    """Return ``word, confidence, category_id`` with the most frequent category for each word."""
    return (
        labelled_df.select("category_id", explode(_words()).alias("word"))
        .groupBy("word", "category_id")
        .agg(count("*").alias("products"))
        .groupBy("word")
        .agg(
            ((F.max("products") - _DISCOUNT) / (F.sum("products") + 1)).alias(
                "confidence"
            ),
            F.max(struct("products", "category_id"))["category_id"].alias(
                "category_id"
            ),
        )
    )


def predict_categories(products: DataFrame, is_held_out: Column) -> DataFrame:
    """Return ``product_id, category_id, data_split, predicted_category_id`` for every product.

    The model is trained on labelled products that do not match ``is_held_out``. A name with no
    known words falls back to the most frequent category in the training set.
    """
    split = first_matching_label(
        {"unlabelled": col("category_id").isNull(), "test": is_held_out}, "train"
    )
    products = products.withColumn("data_split", split)
    train_df = products.filter(col("data_split") == "train")
    category_counts = train_df.groupBy("category_id").count()
    top_category = category_counts.orderBy(desc("count"), "category_id").first()
    fallback = lit(top_category.category_id if top_category else None)
    rule = struct("confidence", "category_id").alias("rule")
    rules = materialize(learn_word_rules(train_df).select("word", rule))
    group_cols = ["product_id", "category_id", "data_split"]
    return (
        products.select(*group_cols, explode_outer(_words()).alias("word"))
        .join(rules, "word", "left")
        .groupBy(*group_cols)
        .agg(
            coalesce(F.max("rule")["category_id"], fallback).alias(
                "predicted_category_id"
            )
        )
    )


def _words() -> Column:
    return array_distinct(regexp_extract_all(lower("name"), lit(r"\p{L}+"), 0))
