import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shopmill.llm.jobs import DEFAULT_TOKENIZER
from shopmill.llm.packing import TOKEN_DTYPE
from shopmill.llm.tables import checkpoint_step
from shopmill.llm.tokenizing import read_tokenizer
from shopmill.session import create_literal_df
from tests.llm.support import random_words, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_tables(spark, data_dir, texts, toxic_ids):
    rows = [
        (
            doc_id,
            text,
            None,
            ["a", "b", None][(doc_id or 0) % 3],
            len(text) if text else None,
        )
        for doc_id, text in texts
    ]
    docs_df = create_literal_df(spark, rows, SCHEMA)
    docs_df = with_conflicting_columns(
        docs_df, "score", "n_words", "n_removed", "repeats"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in texts]
    create_literal_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # Synthetic corpus with injected toxic text, duplicates and a shared passage.
    rng = random.Random(0)
    clean = {doc_id: " ".join(random_words(rng, 150)) for doc_id in range(60)}
    toxic = {
        100 + i: " ".join([*random_words(rng, 40), "idiot trash"]) for i in range(12)
    }
    passage = " ".join(clean[2].split()[20:80])
    unique_suffix = " ".join(random_words(rng, 90))
    duplicates = {
        200: clean[0],
        201: clean[1] + " more",
        202: f"{passage} {unique_suffix}",
        203: passage,
    }
    edge_cases = {300: None, 301: "", None: "without an id"}
    texts = [*(clean | toxic | duplicates | edge_cases).items(), (5, clean[5])]
    data_dir = write_tables(spark, tmp_path, texts, toxic)

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema, outputs = docs_df.dtypes, {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = checkpoint_step(stage(spark, docs_df, data_dir))
        outputs[stage_name] = docs_df.collect()

    def texts_after(stage_name):
        assert all(
            row.score == row.n_words == row.row == "mine" for row in outputs[stage_name]
        )
        return Counter((row.doc_id, row.text) for row in outputs[stage_name])

    assert texts_after("toxicity") == Counter(
        doc for doc in texts if doc[0] not in toxic
    )
    deduplicated = clean | edge_cases | {202: duplicates[202], 203: passage}
    assert texts_after("near_duplicates") == Counter(deduplicated.items())
    assert texts_after("substring_dedup") == Counter(
        (clean | edge_cases | {202: unique_suffix}).items()
    )
    assert all(
        row.n_chars == len(row.text) for row in outputs["substring_dedup"] if row.text
    )
    mixed = texts_after("source_mixing")
    assert set(mixed) < set(texts_after("substring_dedup")) and max(mixed.values()) == 2
    tokenizer = Tokenizer.from_str(read_tokenizer(DEFAULT_TOKENIZER))
    assert Counter(
        (row.doc_id, *token)
        for row in outputs["packing"]
        for token in enumerate(
            np.frombuffer(row.token_ids, TOKEN_DTYPE).tolist(), row.start
        )
    ) == Counter(
        (doc_id, *token)
        for doc_id, text in mixed.elements()
        for token in enumerate([*tokenizer.encode(text).ids, 0])
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], ())).isEmpty()
