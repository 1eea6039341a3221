"""Jobs that run each corpus operator on a full table and return a summary report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandcast.llm.archives.index import merge_capture_index
from bandcast.llm.archives.warc import read_archives, write_archives
from bandcast.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from bandcast.llm.near_duplicates.clustering import (
    NearDuplicateSettings,
    cluster_near_duplicates,
)
from bandcast.llm.packing import encode_and_chunk, pack_chunks
from bandcast.llm.quality.crf import ChainCrf
from bandcast.llm.quality.rules import assess_quality, fit_line_labeller
from bandcast.llm.repeats.removal import remove_repeats
from bandcast.llm.sharding import assign_shards
from bandcast.llm.tables import read_corpus_table, read_labels
from bandcast.llm.top_k import quantize, top_k_search
from bandcast.llm.toxicity.classifier import ToxicityModel, fit_toxicity, score_toxicity
from bandcast.sources.workspace import resolve_output_dir

N_SHARDS = 24
ID_BYTES = 8

VECTOR_SCALE = 256
QUERY_SPACING = 50
N_NEIGHBOURS = 5

SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 2
PACKING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to 24 shards of roughly equal byte size."""
    sizes_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(_text_bytes()).cast("long") + ID_BYTES).alias("size"),
        F.crc32(_text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    sharded_df = assign_shards(
        sizes_df, F.col("size"), ["doc_id", "size", "text_crc32"], N_SHARDS
    )
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, content line ratio and quality filter result."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    quality_df = assess_quality(documents_df, train_line_labeller(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result_cols = ("base_failed", "kept", "content_share")
    return quality_df.select(
        "doc_id", *(f"quality.{name}" for name in (*count_cols, *result_cols))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes seen in an earlier document; report counts and an output hash."""
    spans = F.col("removed_spans")
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantized inner product."""
    df = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_k_search(
        df.filter(F.col("vec_id") % QUERY_SPACING == 0), df, N_NEIGHBOURS
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and merge the capture index."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    manifest = write_archives(pages_df, resolve_output_dir(spark, output_dir))
    return merge_capture_index(read_archives(manifest, with_payload=False)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "position", "capture_no"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's placement."""
    chunks_df = tokenize_and_chunk_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigram sets have a Jaccard similarity of at least 80%."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents_df, NearDuplicateSettings(shingle_words=2))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out for evaluation."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(documents_df, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "toxicity.score",
        F.col("toxicity.toxic").cast("int").alias("predicted"),
        "toxicity.log_ratio",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report hashes of the token ids and decoded bytes."""
    bpe = ByteBpe.load(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    encoded_df = encode_texts(
        read_corpus_table(spark, data_dir, "documents"), bpe, with_offsets=False
    )
    token_ids = F.col("tokens.ids")
    return decode_tokens(encoded_df, bpe).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def train_line_labeller(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the line-labelling CRF on the documents and quality labels in ``data_dir``."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return fit_line_labeller(documents_df, read_labels(spark, data_dir, "quality"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    train_labels_df = read_labels(spark, data_dir, "toxic").filter(~_is_held_out())
    return fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def tokenize_and_chunk_documents(
    df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split the token ids into chunks that each fit in one sequence."""
    bpe = ByteBpe.load(PACKING_VOCABULARY, tokenizer_dir)
    return encode_and_chunk(df, bpe, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
