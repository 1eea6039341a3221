"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables used
to train the two filters. Every stage except the last preserves the input columns.

All stages process texts without truncation and return empty output for empty input. Columns
other than ``doc_id`` and ``text`` may be null and may have any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandcast.llm import jobs
from bandcast.llm.near_duplicates.clustering import drop_near_duplicates
from bandcast.llm.packing import pack_chunks
from bandcast.llm.quality.rules import assess_quality
from bandcast.llm.repeats.removal import RepeatSettings, remove_repeats
from bandcast.llm.rows import unnest_columns, nest_columns
from bandcast.llm.tables import read_corpus_table
from bandcast.llm.toxicity.classifier import score_toxicity
from bandcast.sources.workspace import create_scratch_dir, store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate.

    Null and empty texts count as short. Ids are ignored, so duplicate rows get the same result.
    """
    nested_df = nest_columns(docs, (), text=F.col("text"))
    assessed_df = assess_quality(nested_df, jobs.train_line_labeller(spark, sf_dir))
    return unnest_columns(assessed_df.filter("quality.kept"), ())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or higher.

    Null and empty texts are kept. Ids are ignored, so duplicate rows get the same result.
    """
    nested_df = nest_columns(docs, (), text=F.col("text"))
    scored_df = score_toxicity(nested_df, jobs.train_toxicity_model(spark, sf_dir))
    return unnest_columns(scored_df.filter(~F.col("toxicity.toxic")), ())


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Rows with no words or a null id are kept. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a smaller id.

    Characters are never split, and ``n_chars`` is updated to match. Documents that lose all their
    text are dropped; null and empty texts pass through unchanged. Rows with the same id are not
    deduplicated against each other, and null ids sort last.
    """
    text = F.col("text")
    nested_df = nest_columns(
        docs, ["text"], doc_id=F.col("doc_id"), text=text, has_text=text.isNotNull()
    )
    has_removals = F.size("removed_spans") > 0
    remaining_text = F.col("kept_bytes").cast("string")
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["text"] = F.when(F.col("has_text"), remaining_text)
    if "n_chars" in columns:
        columns["n_chars"] = F.when(has_removals, F.length(remaining_text)).otherwise(
            columns["n_chars"]
        )
    return (
        remove_repeats(nested_df, RepeatSettings(whole_characters=True))
        .filter(~has_removals | (remaining_text != ""))
        .select(*(expr.alias(name) for name, expr in columns.items()))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with token ids, sequence and offset.

    A null or empty text yields one chunk containing only the end-of-document token. Every row is
    packed, even if its id is null or duplicated.
    """
    return pack_chunks(jobs.tokenize_and_chunk_documents(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is kept as Parquet until the next is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        scratch_dir = create_scratch_dir(spark)
        docs = store(stage(spark, docs, sf_dir), scratch_dir.path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = scratch_dir
    return docs
