"""Fitting and applying the toxicity classifier."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandcast.functions.numeric import uniform_hash
from bandcast.llm.arrays import make_text_udf
from bandcast.llm.fitting import minimize
from bandcast.llm.toxicity.kneser_ney import (
    NGRAM_SLICE_BYTES,
    ClassModels,
    count_ngrams,
    ngrams,
    word_starts,
)
from bandcast.sources.workspace import staged

# Mixture weight of the toxic model for each word. Most words in a toxic text are non-toxic, so a
# small weight prevents benign passages from outweighing an insult.
TOXIC_WORD_SHARE = 0.01
# Pseudo-count added to each word count, so one unusual word doesn't flag a very short text.
PRIOR_WORDS = 50
# One of these folds is held out of the initial fit and used for calibration.
CALIBRATION_FOLDS = 4
THRESHOLD = 0.3

# Log ratios span orders of magnitude, so calibration scales them logarithmically above this value.
_RATIO_UNIT = 1e-3
_CALIBRATION_BINS_PER_UNIT = 64
# Fallback (intercept, slope): a log ratio of 0 scores near 0, and 0.05 scores about 0.5.
_DEFAULT_CALIBRATION = (-6.0, 1.3)


class ToxicityModel(NamedTuple):
    models: ClassModels
    intercept: float
    slope: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 200_000,
    max_entries: int = 2_000_000,
) -> ToxicityModel:
    """Fit the toxic and non-toxic language models and calibrate their log-likelihood ratio.

    ``labels`` has one (doc_id, label) row per document, with 1 for toxic. Each class is
    hash-sampled to at most about ``max_documents`` rows, so the ids can be broadcast and the corpus
    is not shuffled. Texts are deduplicated within each class. ``max_entries`` limits the number of
    n-grams in the model, which is also broadcast and takes up to 32 bytes per n-gram.

    Falls back to a default calibration if the holdout set is missing a class. If there are no
    labels, every text scores near 0.
    """
    class_counts = labels.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    sample_key = uniform_hash(0, "doc_id") * F.get(
        F.lit(list(class_counts)), F.col("label").cast("int")
    )
    sampled_labels = F.broadcast(
        labels.select("doc_id", "label").where(sample_key < max_documents)
    )
    labelled = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    with (
        staged(_deduplicate_examples(labelled)) as examples,
        staged(
            count_ngrams(examples).withColumn("label", F.col("group") % 2)
        ) as counts,
    ):
        is_holdout = F.col("group") >= 2
        initial_models = ClassModels.estimate(counts.where(~is_holdout), max_entries)
        calibration = _calibrate(examples.where(is_holdout), initial_models)
        return ToxicityModel(ClassModels.estimate(counts, max_entries), *calibration)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``toxicity`` struct column computed only from ``text``.

    ``log_ratio`` is the per-word log-likelihood ratio of toxic to non-toxic, ``score`` is the
    calibrated probability of toxicity, and ``toxic`` is ``score >= threshold``. Texts that are
    null, empty or contain no letters get a ratio and score of 0. Long texts are not truncated.
    Rows are scored independently, so duplicates get the same score and empty input gives empty
    output. An existing ``toxicity`` column is replaced; all other columns are unchanged.
    """
    ratio = F.col("toxicity")
    logit = model.intercept + model.slope * _scale_log_ratio(ratio)
    score = F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0))
    prediction = F.struct(
        F.coalesce(ratio, F.lit(0.0)).alias("log_ratio"),
        score.alias("score"),
        (score >= threshold).alias("toxic"),
    )
    log_ratio = _make_log_ratio_udf(documents.sparkSession, model.models)(F.col("text"))
    return documents.withColumn("toxicity", log_ratio).withColumn(
        "toxicity", prediction
    )


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Return distinct (text, label, group) rows. The group is the label, plus 2 if held out."""
    examples = labelled.select("text", "label").distinct()
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    return examples.withColumn("group", F.col("label") + 2 * is_holdout.cast("int"))


def _make_log_ratio_udf(
    spark: SparkSession, models: ClassModels
) -> Callable[[Column], Column]:
    """Build a UDF for a text's length-normalised log-likelihood ratio (null if it has no letters)."""
    broadcast_models = spark.sparkContext.broadcast(tuple(models))

    def compute_log_ratios(texts: pa.Array) -> pa.Array:
        grams, text_indices = ngrams(texts)
        codes, unique_grams = pd.factorize(grams)
        non_toxic_probs, toxic_probs = ClassModels(*broadcast_models.value).predict(
            unique_grams
        )
        word_offsets = word_starts(grams)
        word_log_ratios = np.add.reduceat(
            np.log(toxic_probs / non_toxic_probs)[codes], word_offsets
        )
        mixture = np.logaddexp(
            np.log(TOXIC_WORD_SHARE) + word_log_ratios, np.log1p(-TOXIC_WORD_SHARE)
        )
        sums, word_counts = (
            np.bincount(text_indices[word_offsets], weights, len(texts))
            for weights in (mixture, None)
        )
        return pa.array(sums / (word_counts + PRIOR_WORDS), mask=word_counts == 0)

    log_ratio_udf = make_text_udf(compute_log_ratios, "double", NGRAM_SLICE_BYTES)
    return lambda text: log_ratio_udf(F.make_valid_utf8(text))


def _scale_log_ratio(log_ratio: Column) -> Column:
    return F.asinh(log_ratio / _RATIO_UNIT)


def _calibrate(examples: DataFrame, models: ClassModels) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of the scaled log ratios and return (intercept, slope)."""
    log_ratio_udf = _make_log_ratio_udf(examples.sparkSession, models)
    binned = F.round(
        _scale_log_ratio(log_ratio_udf(F.col("text"))) * _CALIBRATION_BINS_PER_UNIT
    )
    histogram = (
        examples.select(binned.alias("bin"), "label").dropna().groupBy("bin", "label")
    )
    bins, labels, counts = (
        np.array(sorted(histogram.count().collect())).reshape(-1, 3).T
    )
    n_toxic = counts @ labels
    n_non_toxic = counts @ (1 - labels)
    if not n_toxic or not n_non_toxic:
        return _DEFAULT_CALIBRATION
    # Label smoothing keeps the coefficients finite when the classes are separable.
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
    )
    design_matrix = np.column_stack(
        [np.ones(len(bins)), bins / _CALIBRATION_BINS_PER_UNIT]
    )
    weights = counts / counts.sum()

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ parameters
        softplus = np.logaddexp(0, logits)
        errors = np.exp(logits - softplus) - targets
        return (
            weights @ (softplus - targets * logits),
            (weights * errors) @ design_matrix,
        )

    return tuple(minimize(compute_loss_and_gradient, np.zeros(2)).tolist())
