"""Document quality scoring and filtering rules."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandcast.llm.arrays import list_array, segment_sums, struct_array, make_text_udf
from bandcast.llm.quality.crf import ChainCrf
from bandcast.llm.quality.lines import FEATURES, Lines
from bandcast.ml.batches import as_list_array, as_matrix

# Lines per synthetic training page, and per run of consecutive lines from a single document.
PAGE_LINES = 16
RUN_LINES = 4

_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "boilerplate array<boolean>, content_share double, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def fit_line_labeller(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    max_lines: int = 40_000,
) -> ChainCrf:
    """Fit a CRF that labels lines as boilerplate (1) or content (0), using only document labels.

    ``labels`` has columns (doc_id, label), where 1 marks a high-quality document. Lines inherit
    their document's class. Short runs of lines are shuffled into synthetic pages so that the model
    also learns label transitions.

    Training uses a hash-based sample of at most ``max_documents`` per class and ``max_lines`` lines
    in total. If either class has no examples, the model labels every line as content.
    """
    positive_df, negative_df = (
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
        for label in (1, 0)
    )
    sample_df = documents.select("doc_id", "text").join(
        F.broadcast(positive_df.union(negative_df)), "doc_id"
    )
    features_udf = make_text_udf(_line_features, "array<array<double>>")
    lines = (
        sample_df.withColumn("lines", features_udf(F.col("text")))
        .select("doc_id", "label", F.posexplode("lines").alias("line", "features"))
        .orderBy(F.xxhash64("doc_id", F.floor(F.col("line") / RUN_LINES)), "line")
        .limit(max_lines)
        .toArrow()
    )
    # Pad the last page by wrapping around to the first lines.
    page_indices = np.resize(
        np.arange(len(lines)), (-(-len(lines) // PAGE_LINES), PAGE_LINES)
    )
    features = as_matrix(lines["features"], len(FEATURES))
    return ChainCrf.fit(
        features[page_indices], 1 - lines["label"].to_numpy()[page_indices]
    )


def assess_quality(
    documents: DataFrame, labeller: ChainCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add a ``quality`` struct column with metrics and filter results for the full ``text``.

    Words are delimited by ASCII whitespace, and lines without words are ignored.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points and ``SYMBOLS``;
    - ``n_dup_lines``: number of lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words in trigrams that occur more than once;
    - ``boilerplate``: per-line labels from the labeller's highest-scoring path;
    - ``content_share``: fraction of ``word_chars`` in non-boilerplate lines;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``kept``: whether the text passes the base checks and has enough content.

    Null and empty texts get zero counts and a zero share, so they fail. Long texts are decoded as a
    single sequence. Ties between paths resolve to content, and the minimum share is inclusive. Rows
    are scored independently, so duplicate rows get the same result and empty input gives empty
    output. Other columns pass through, including nulls; an existing ``quality`` column is replaced.
    """

    def assess_batch(texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        counts = lines.text_statistics()
        is_boilerplate = labeller.decode(lines.features(), lines.offsets)
        content_chars = segment_sums(lines.word_chars * ~is_boilerplate, lines.offsets)
        content_share = content_chars / np.maximum(counts["word_chars"], 1)
        n_words = counts["n_words"]
        is_repetitive = (
            100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | is_repetitive
        return struct_array(
            **counts,
            boilerplate=list_array(lines.offsets, is_boilerplate),
            content_share=content_share,
            base_failed=base_failed,
            kept=~base_failed & (content_share >= rules.min_content_share),
        )

    return documents.withColumn(
        "quality", make_text_udf(assess_batch, _ASSESSMENT_SCHEMA)(F.col("text"))
    )


def _line_features(texts: pa.Array) -> pa.Array:
    lines = Lines(texts)
    return list_array(lines.offsets, as_list_array(lines.features()))
