import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bandcast.llm import jobs
from bandcast.llm.byte_bpe import ByteBpe
from bandcast.sources.workspace import materialize
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
)


def junk(text):
    return text.replace(" ", "### ")


def insulting(text):
    """Prefix every line of the text with a made-up insult."""
    return "Grubwit, " + text.replace("\n", "\nGrubwit, ")


def create_documents_with_metadata(spark, rows):
    return create_documents_df(spark, rows).select(
        "*",
        F.lit(None).cast("string").alias("lang"),
        F.lit("web").alias("source"),
        F.length("text").cast("long").alias("n_chars"),
    )


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(0)
    clean_text = generate_text(rng, 300)
    passage = generate_text(rng, 60)
    unique_prefix = generate_text(rng, 200)
    return {
        1_000: f"{clean_text}\n{passage}",
        1_001: junk(generate_text(rng, 100)),
        1_002: insulting(generate_text(rng, 100)),
        1_003: f"{clean_text}\n{passage}",
        1_004: apply_random_edits(rng, f"{clean_text}\n{passage}", 2),
        1_005: f"{unique_prefix} {passage}",
        1_006: passage,
        1_007: None,
    }


@pytest.fixture(scope="module")
def corpus_dir(spark, planted, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    transforms = [junk, insulting, str, str, str, str]
    rows = [
        (doc_id, transforms[doc_id % 6](generate_text(rng, 120)))
        for doc_id in range(300)
    ]
    create_documents_with_metadata(spark, rows + list(planted.items())).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    category = F.col("id") % 6
    labels_df = spark.range(300).select(
        "id", (category != 0).cast("int"), (category == 1).cast("int")
    )
    labels_df.toDF("doc_id", "quality", "toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_removes_injected_defects_and_keeps_clean_documents(
    spark, corpus_dir, planted
):
    token_bytes = ByteBpe.load(jobs.PACKING_VOCABULARY).token_bytes
    texts = {}
    for row in records(
        corpus_pipeline.run(spark, corpus_dir).orderBy("doc_id", "piece")
    ):
        tokens = (
            token_bytes[token_id] for token_id in np.frombuffer(row["ids"], "<u4")
        )
        texts[row["doc_id"]] = texts.get(row["doc_id"], b"") + b"".join(tokens)

    assert list(texts) == [doc_id for doc_id in range(300) if doc_id % 6 > 1] + [
        1_000,
        1_005,
    ]
    eod_token = token_bytes[jobs.END_OF_DOCUMENT]
    assert texts[1_000] == planted[1_000].encode() + eod_token
    assert (
        texts[1_005] == planted[1_005].removesuffix(planted[1_006]).encode() + eod_token
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_cleaning_stage_handles_edge_cases_and_preserves_schema(
    spark, corpus_dir, name, stage
):
    extra_cols = ("quality", "toxicity", "kept", "kept_bytes", "has_text")
    docs = with_conflicting_columns(
        create_documents_with_metadata(spark, make_edge_case_documents()), *extra_cols
    )
    result_df = stage(spark, docs, corpus_dir)
    actual = records(result_df)
    assert result_df.dtypes == docs.dtypes and preserves_conflicting_columns(actual)
    assert all(row[column] == "mine" for row in actual for column in extra_cols)
    assert all((row["n_chars"] or 0) == len(row["text"] or "") for row in actual)
    assert (None in [row["text"] for row in actual]) == (name != "quality_rules")
    assert {7, 13} <= {row["doc_id"] for row in actual}


def test_all_stages_handle_empty_input(spark, corpus_dir):
    docs = create_documents_with_metadata(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.isEmpty()
