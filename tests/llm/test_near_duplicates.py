import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bandcast.llm import jobs, jobs_sql
from bandcast.llm.near_duplicates import clustering
from bandcast.llm.near_duplicates.clustering import (
    NearDuplicateSettings,
    cluster_near_duplicates,
    drop_near_duplicates,
)
from bandcast.llm.near_duplicates.components import connected_components
from bandcast.llm.near_duplicates.shingles import (
    ShingleSets,
    band_keys,
    cluster_similar_texts,
)
from bandcast.operators import joins
from bandcast.session import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    records,
    run_corpus_sql,
    with_conflicting_columns,
)


def reference_shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_duplicate_groups(texts, size):
    shingle_sets, roots = [reference_shingles(text, size) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            left
            and roots[i] != roots[j]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return roots


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé  \n", max_size=30), min_size=1, max_size=8),
    st.integers(1, 5),
)
def test_shingle_sets_and_jaccard_clustering_match_reference(texts, size):
    shingle_sets = ShingleSets.of(pa.array(texts, pa.binary()), size)
    assert list(np.diff(shingle_sets.offsets)) == [
        len(reference_shingles(text, size)) for text in texts
    ]
    assert len(set(shingle_sets.digests())) == len(
        {frozenset(reference_shingles(text, size)) for text in texts}
    )
    texts = texts + [f"p q r s {text}" for text in texts]
    assert list(
        cluster_similar_texts(pa.array(texts, pa.binary()), size, 80)
    ) == brute_force_duplicate_groups(texts, size)


def test_min_max_hash_similarity_estimate_is_unbiased():
    def make_text(pair_id, start):
        return " ".join(f"{pair_id}-{word}" for word in range(start, start + 18))

    texts = [make_text(pair_id, start) for pair_id in range(2_000) for start in (0, 2)]
    signatures = ShingleSets.of(pa.array(texts, pa.binary()), 1).signatures(144, seed=0)
    matches = signatures[::2] == signatures[1::2]
    assert [matches[:, offset::2].mean() for offset in (0, 1)] == pytest.approx(
        [0.8, 0.8], abs=0.004
    )
    assert matches.mean(axis=1).var() < 1.05 * 0.8 * 0.2 / 288
    keys = band_keys(signatures, 48)
    assert (keys[::2] == keys[1::2]).any(axis=1).all()


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(chain)]
    edges += [(999, leaf) for leaf in range(500, 800)]
    edges_df = create_small_df(spark, edges, "node long, parent long")
    roots = dict(connected_components(edges_df).collect())
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 800), 999], 500
    )


@pytest.mark.parametrize("size, broadcast_values", [(2, 0), (5, 10**6)])
def test_large_cluster_with_small_slices_matches_brute_force(
    spark, monkeypatch, size, broadcast_values
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", broadcast_values)
    rng = random.Random(size)
    texts = [generate_text(rng, 40 * size)]
    for _ in range(200):
        texts.append(
            apply_random_edits(
                rng, rng.choice([texts[0], rng.choice(texts)]), rng.randint(0, 6)
            )
        )
    rng.shuffle(texts)
    dedup_settings = NearDuplicateSettings(shingle_words=size, slice_documents=12)
    result_df = cluster_near_duplicates(
        create_documents_df(spark, list(enumerate(texts))), dedup_settings
    )
    assert [
        row.component_id for row in sorted(result_df.collect())
    ] == brute_force_duplicate_groups(texts, size)


def make_templated_page(page_id, n_unique_words):
    """Build a synthetic page of 104 shared template words followed by page-specific words."""
    unique_words = (f"p{page_id}w{word}" for word in range(n_unique_words))
    return " ".join([*(f"t{word}" for word in range(104)), *unique_words])


@pytest.fixture
def tiled_nodes(monkeypatch):
    """Record the nodes passed to each exact-comparison step."""
    nodes_per_step = []
    links_in_tiles = clustering._links_in_tiles

    def record_nodes(sliced_df, *args):
        nodes_per_step.append({row.node for row in sliced_df.collect()})
        return links_in_tiles(sliced_df, *args)

    monkeypatch.setattr(clustering, "_links_in_tiles", record_nodes)
    return nodes_per_step


def test_prunes_comparisons_for_pages_sharing_only_a_template(spark, tiled_nodes):
    # A page with 25 unique words has a Jaccard similarity of exactly 0.8 with the template alone.
    texts = [
        make_templated_page(page_id, 25 if page_id < 5 else 26)
        for page_id in range(150)
    ]
    texts += [
        make_templated_page(0, 0),
        *(make_templated_page(page_id, 30) for page_id in range(5, 10)),
    ]
    df = create_documents_df(
        spark, [*enumerate(texts), (5, make_templated_page(999, 27))]
    )
    result_df = cluster_near_duplicates(df, NearDuplicateSettings(slice_documents=12))
    assert [
        row.component_id for row in sorted(set(result_df.drop("n_shingles").collect()))
    ] == (brute_force_duplicate_groups(texts, 5))
    assert len(tiled_nodes[0]) == 156 and tiled_nodes[1] == {
        *range(10),
        *range(150, 156),
    }


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    df = create_documents_df(spark, list(enumerate(texts)))
    result_df = cluster_near_duplicates(df, NearDuplicateSettings(shingle_words=2))
    assert [row.component_id for row in sorted(result_df.collect())] == [0, 0, 2, 3]


def test_deduplicates_edge_case_documents(spark):
    rows = make_edge_case_documents()
    df = with_conflicting_columns(create_documents_df(spark, rows), "kept", "digest")
    clustered = cluster_near_duplicates(df).collect()
    assert Counter(row[:2] for row in clustered) == Counter(
        (doc_id, len(reference_shingles(text, 5))) for doc_id, text in rows
    )
    dropped = {row.doc_id: row.component_id for row in clustered if not row.kept}
    assert dropped == {4: 3, 8: 7, 11: 7, None: 15}

    deduplicated = records(drop_near_duplicates(df))
    expected = {row for row in rows if row[0] not in (4, 8, 11)}
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        expected
    )
    assert (
        preserves_conflicting_columns(deduplicated)
        and list(deduplicated[0]) == df.columns
    )


def test_empty_input_returns_no_clusters(spark):
    assert records(cluster_near_duplicates(create_documents_df(spark, []))) == []


def test_near_duplicate_job_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(jobs.near_duplicate_groups(spark, medium_dir), expected)
