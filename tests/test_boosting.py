"""Tests for the tree learner: accuracy, tree constraints, reproducibility and recovery."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from bandcast.ml.ensemble import TreeEnsemble
from bandcast.schema import TREE_NODES_SCHEMA
from bandcast.session import create_small_df
from bandcast.sources.workspace import materialize
from tests.compare import assert_same_rows

FEATURE_COLUMNS = ("signal", "noise", "flat", "gappy")


def make_training_data(spark, n_rows, seed):
    """Generate training data whose label mean and standard deviation increase with `signal`.

    The mean also shifts upward where `gappy` is missing.
    """
    rng = np.random.default_rng(seed)
    signal, noise, nullable_feature, null_draw = rng.uniform(size=(4, n_rows))
    nullable_feature[null_draw < 0.2] = np.nan
    mean = 4 * signal + 2 * np.isnan(nullable_feature)
    stddev = 0.1 + 0.3 * signal
    label = np.where(null_draw > 0.95, np.nan, rng.normal(mean, stddev))
    rows = np.c_[
        signal, noise, np.ones(n_rows), nullable_feature, label, mean, stddev
    ].tolist()
    schema = ", ".join(
        f"{name} double" for name in (*FEATURE_COLUMNS, "label", "centre", "spread")
    )
    df = create_small_df(
        spark, [(i, *row) for i, row in enumerate(rows)], f"line_no long, {schema}"
    )
    return materialize(df.replace(float("nan"), None))


def iter_leaves(nodes, node_id, rows):
    """Yield each leaf below a node with the rows that reach it."""
    node = nodes.loc[node_id]
    if pd.isna(node.feature):
        yield node, rows
    else:
        values = rows[node.feature]
        left_mask = (values <= node.threshold) | (values.isna() & node.missing_left)
        yield from iter_leaves(nodes, node.left_id, rows[left_mask])
        yield from iter_leaves(nodes, node.right_id, rows[~left_mask])


@pytest.fixture(scope="module")
def rows(spark):
    return make_training_data(spark, 13_000, seed=0)


def test_predict_handles_incomplete_stored_trees(spark):
    nodes = [
        (1, "out", 0, True, "x", 0.5, None, None, 2, None),
        (2, "out", 0, False, "x", None, True, 3, 4, None),
        (3, "out", 0, False, None, None, None, None, None, 10.0),
        (4, "out", 0, False, None, None, None, None, None, 20.0),
        (5, "out", 1, True, None, None, None, None, None, None),
    ]
    ensemble = TreeEnsemble.from_table(create_small_df(spark, nodes, TREE_NODES_SCHEMA))
    scores = [(0.5, 0, 0), (0.6, 20, 0), (None, 10, 0)]
    expected_df = create_small_df(spark, scores, "x double, a double, b double")
    assert_same_rows(
        ensemble.predict(expected_df.select("x"), {"out": "a", "absent": "b"}),
        expected_df,
    )


def test_from_table_rejects_cyclic_nodes(spark):
    nodes_df = create_small_df(
        spark, [(1, "out", 0, True, "x", 0.5, True, 1, 1, None)], TREE_NODES_SCHEMA
    )
    with pytest.raises(ValueError, match="don't form trees"):
        TreeEnsemble.from_table(nodes_df)
