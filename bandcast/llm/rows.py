"""Helpers for passing input columns through an operator without name collisions."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bandcast.functions.fields import named


def nest_columns(
    df: DataFrame, exclude_cols: Collection[str], **working_cols: Column
) -> DataFrame:
    """Nest all columns except ``exclude_cols`` in a ``row`` struct, and add the working columns."""
    passthrough_cols = [name for name in df.columns if name.lower() not in exclude_cols]
    row = F.struct(*map(named, passthrough_cols))
    return df.select(
        row.alias("row"), *(expr.alias(name) for name, expr in working_cols.items())
    )


def unnest_columns(nested_df: DataFrame, added_cols: Collection[str]) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, followed by ``added_cols``."""
    return nested_df.select("row.*", *added_cols)


def cast_to_schema(table: pa.Table, schema: StructType) -> pa.Table:
    """Cast a task's Arrow output to the schema Spark expects.

    Pass-through timestamps arrive in the session time zone, but must be returned in UTC.
    """
    return table.cast(to_arrow_schema(schema))
