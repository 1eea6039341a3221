import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bandcast.llm import jobs
from bandcast.llm.quality.crf import ChainCrf
from bandcast.llm.quality.lines import Lines
from bandcast.llm.quality.rules import assess_quality, fit_line_labeller
from bandcast.llm.tables import read_corpus_table, read_labels
from bandcast.session import create_small_df
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    records,
    read_parquet_records,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labeller(spark, medium_dir):
    labels_df = read_labels(spark, medium_dir, "quality").filter("doc_id % 2 = 0")
    return fit_line_labeller(
        read_corpus_table(spark, medium_dir, "documents"), labels_df
    )


def reference_statistics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, key in enumerate(trigrams)
        if counts[key] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def compute_path_scores(model, features):
    scores = features @ model.weights
    paths = itertools.product((0, 1), repeat=len(features))
    return {
        path: scores @ path + model.transitions[path[:-1], path[1:]].sum()
        for path in paths
    }


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aé#  \n\r\xa0", max_size=40), max_size=5))
def test_text_statistics_match_reference(texts):
    actual = Lines(pa.array(texts, pa.string()).cast(pa.binary())).text_statistics()
    assert pa.table(actual).to_pylist() == [
        reference_statistics(text or "") for text in texts
    ]


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    model = ChainCrf.from_vector(rng.normal(size=7))
    features = rng.normal(size=(12, 3))
    actual = model.decode(features, np.array([0, 0, 2, 12]))
    for doc_slice in (slice(0, 2), slice(2, 12)):
        scores = compute_path_scores(model, features[doc_slice])
        assert tuple(actual[doc_slice]) == max(scores, key=scores.get)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=7)
    features = rng.normal(size=(2, 6, 3))

    def log_partition(vector):
        scores = (
            compute_path_scores(ChainCrf.from_vector(vector), page).values()
            for page in features
        )
        return sum(np.logaddexp.reduce(list(values)) for values in scores)

    log_z, gradient = ChainCrf.from_vector(parameters).expectations(features)
    numerical_gradient = [
        (log_partition(parameters + step) - log_z) / 1e-6 for step in 1e-6 * np.eye(7)
    ]
    assert log_z == pytest.approx(log_partition(parameters))
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-4)


def test_content_share_predicts_held_out_labels(spark, medium_dir, labeller):
    assessed_df = assess_quality(
        read_corpus_table(spark, medium_dir, "documents"), labeller
    )
    shares = dict(assessed_df.select("doc_id", "quality.content_share").collect())
    held_out = [
        row for row in read_parquet_records(medium_dir, "labels") if row["doc_id"] % 2
    ]
    for label in (0, 1):
        predictions = [
            shares[row["doc_id"]] >= 0.5 for row in held_out if row["quality"] == label
        ]
        assert np.mean(predictions) == pytest.approx(label, abs=0.05)


def test_labels_boilerplate_lines_and_filters_by_content_share(spark, labeller):
    rng = random.Random(0)

    def make_menu(n_words):
        return generate_text(rng, n_words).replace(" ", " | ").replace(".", "")

    pages = [
        (0, f"{generate_text(rng, 180)}\n{make_menu(54)}"),
        (1, f"{generate_text(rng, 54)}\n{make_menu(180)}"),
    ]
    assessed_df = assess_quality(create_documents_df(spark, pages), labeller).orderBy(
        "doc_id"
    )
    article, portal = (row["quality"] for row in records(assessed_df))
    assert article["boilerplate"] == [False] * 10 + [True] * 3 and article["kept"]
    assert portal["boilerplate"] == [False] * 3 + [True] * 10
    assert not portal["base_failed"] and not portal["kept"]


def test_handles_edge_case_documents(spark, labeller):
    df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents()), "quality"
    )
    actual = records(assess_quality(df, labeller))
    assert len(actual) == len(
        make_edge_case_documents()
    ) and preserves_conflicting_columns(actual)
    for row in actual:
        quality = row["quality"]
        counts = reference_statistics(row["text"] or "")
        assert quality.items() >= counts.items()
        should_fail = (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert (quality["base_failed"], quality["kept"]) == (
            should_fail,
            not should_fail,
        )


@pytest.mark.parametrize("labels", [[], [(7, 0), (0, 1)]])
def test_labels_all_lines_as_content_when_training_class_is_missing(spark, labels):
    df = create_documents_df(spark, make_edge_case_documents()[:12])
    model = fit_line_labeller(
        df, create_small_df(spark, labels, "doc_id long, label int")
    )
    actual = records(assess_quality(df, model))
    assert not any(any(row["quality"]["boilerplate"]) for row in actual)
    assert records(assess_quality(create_documents_df(spark, []), model)) == []


def test_quality_job_reports_statistics_for_every_document(spark, small_dir):
    rows_by_id = {
        row["doc_id"]: row for row in records(jobs.document_quality(spark, small_dir))
    }
    for row in read_parquet_records(small_dir, "documents"):
        assert (
            rows_by_id.pop(row["doc_id"]).items()
            >= reference_statistics(row["text"]).items()
        )
    assert not rows_by_id
