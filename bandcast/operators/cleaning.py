"""Row filters, null filling and type normalisation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from bandcast.functions.bands import Band
from bandcast.functions.numeric import finite_or_null
from bandcast.schema import CUTOFF, DATE_COL, LOW, PRODUCT_ID


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({name: finite_or_null(F.col(name)) for name in float_cols})


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast the product id to string and the date column to date."""
    return df.withColumns(
        {PRODUCT_ID: F.col(PRODUCT_ID).cast("string"), DATE_COL: F.to_date(DATE_COL)}
    )


def split_at_cutoff(
    df: DataFrame, cutoff: date = CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before the cutoff and rows on or after it, dropping those with null dates."""
    return df.filter(F.col(DATE_COL) < cutoff), df.filter(F.col(DATE_COL) >= cutoff)


def keep_positive_prices(df: DataFrame) -> DataFrame:
    """Keep rows whose band has a positive lower bound."""
    return df.filter(F.col(LOW) > 0)


def keep_ordered_bands(df: DataFrame) -> DataFrame:
    """Keep rows where both prices are non-null and low <= high. Zero width is allowed."""
    return df.filter(~Band.of().crossed)


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    # Unlike ``dropna``, these predicates are pushed down to the Parquet scan.
    for name in cols:
        df = df.filter(F.col(name).isNotNull())
    return df


def fill_constant(
    df: DataFrame, value: float = 0, cols: Sequence[str] | None = None
) -> DataFrame:
    """Fill missing values in the given columns, or in all numeric columns by default."""
    return df.fillna(value, subset=None if cols is None else list(cols))


def clean_history(history: DataFrame) -> DataFrame:
    """Prepare history for analysis: keep ordered bands and fill missing numeric values with 0."""
    return fill_constant(keep_ordered_bands(history))


def band_validation_status() -> Column:
    """Return the first validation check that the observed band fails, or 'ok'."""
    band = Band.of()
    return (
        F.when(~band.complete, "missing")
        .when(band.low <= 0, "nonpositive")
        .when(band.crossed, "crossed")
        .otherwise("ok")
    )
