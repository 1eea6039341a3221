"""Deterministic samples and subsets for charts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandcast.functions.numeric import uniform_hash
from bandcast.operators.series import lag_columns, with_series_windows
from bandcast.schema import DATE_COL, LINE_NO, LOW, PRODUCT_ID


def oversampling_fraction(sample_size: int, n_rows: int) -> float:
    """Return a fraction that yields at least ``sample_size`` rows, with a ten-sigma margin."""
    return min((sample_size + 10 * math.sqrt(sample_size) + 50) / max(n_rows, 1), 1.0)


def draw_rows(
    df: DataFrame, sample_size: int = 5_000, seed: int = 42, key_col: str = LINE_NO
) -> DataFrame:
    """Uniformly sample exactly ``sample_size`` rows (all, if fewer) by hashing their unique key."""
    key_hash = uniform_hash(seed, key_col)
    # Without the filter, every partition would send ``sample_size`` rows to the final merge.
    candidates_df = df.filter(key_hash < oversampling_fraction(sample_size, df.count()))
    return candidates_df.orderBy(key_hash, key_col).limit(sample_size)


def filter_and_select(
    df: DataFrame, condition: Column, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Select the given columns from the rows that match the condition."""
    return df.filter(condition).select(*columns)


def get_product_price_history(history_df: DataFrame, row_index: int = 100) -> DataFrame:
    """Return the lower price bound and its lag, in file order, for the product at a 0-based row index."""
    prices_df = history_df.select(LINE_NO, PRODUCT_ID, DATE_COL, LOW)
    selected_rows = prices_df.orderBy(LINE_NO).offset(row_index).limit(1).collect()
    product_df = filter_and_select(
        prices_df, F.col(PRODUCT_ID).isin([row[PRODUCT_ID] for row in selected_rows])
    )
    return with_series_windows(
        product_df, lambda w: lag_columns(w, [LOW]), reach=1, order=[F.col(LINE_NO)]
    )
