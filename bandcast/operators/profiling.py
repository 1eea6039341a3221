"""Column profiles, histograms and density grids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandcast.functions.numeric import equal_width_bin, double_literal
from bandcast.functions.reshape import as_rows
from bandcast.operators.joins import join_group_totals
from bandcast.operators.quantiles import Quantile, exact_quantiles
from bandcast.session import create_small_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
_SKETCH_SIZE = 16_384


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the table's shape and exact null and distinct counts for each column.

    All columns are unpivoted into one aggregation, with one value column per data type to avoid
    casting to string.
    """
    dtypes = list(dict.fromkeys(field.dataType for field in df.schema))
    stack_rows = []
    for column_no, field in enumerate(df.schema, start=1):
        value_exprs = [
            f"`{field.name}`" if dtype == field.dataType else "NULL" for dtype in dtypes
        ]
        stack_rows.append(
            f"{column_no}, `{field.name}` IS NULL, {', '.join(value_exprs)}"
        )
    stacked_df = df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
    ).withColumnsRenamed({"col0": "column_no", "col1": "missing"})
    counts_df = (
        stacked_df.groupBy(*stacked_df.columns)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("missing"), F.col("count"))).alias("n_missing"),
            F.count_if(~F.col("missing")).alias("n_distinct"),
        )
    )
    columns_df = create_small_df(
        df.sparkSession,
        [
            (name, column_no, len(stack_rows))
            for column_no, name in enumerate(df.columns, start=1)
        ],
        "column_name string, column_no int, n_columns int",
    )
    return join_group_totals(columns_df, counts_df, ["column_no"]).select(
        "column_name", "column_no", "n_rows", "n_columns", "n_missing", "n_distinct"
    )


def histograms(df: DataFrame, measures: Mapping[str, tuple[Column, int]]) -> DataFrame:
    """Count rows in equal-width bins, including empty bins, for each ``name: (value, n_bins)``."""
    bounds = _collect_min_max(df, [value for value, _ in measures.values()])
    bin_rows, bin_exprs = [], []
    for (name, (value, n_bins)), (low, high) in zip(measures.items(), bounds):
        if low is None:
            continue
        if low == high:
            low, high = low - 0.5, high + 0.5
        edges = [low + step * (high - low) / n_bins for step in range(n_bins + 1)]
        bin_rows += [
            (len(bin_exprs), name, i, edges[i], edges[i + 1]) for i in range(n_bins)
        ]
        bin_exprs.append(equal_width_bin(value, low, high, n_bins))
    binned_df = df.select(
        F.posexplode(F.array(*bin_exprs).cast("array<int>")).alias("place", "bin_no")
    )
    counts_df = binned_df.groupBy("place", "bin_no").agg(F.count("*").alias("n_rows"))
    schema = (
        "place int, measure_name string, bin_no int, bin_low double, bin_high double"
    )
    all_bins_df = create_small_df(df.sparkSession, bin_rows, schema)
    return join_group_totals(all_bins_df, counts_df, ["place", "bin_no"]).select(
        "measure_name", "bin_no", "bin_low", "bin_high", "n_rows"
    )


def density_grids(
    df: DataFrame,
    views: Mapping[str, tuple[Column, Column]],
    n_bins: int = 100,
    also: Sequence[Column] = (),
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Count the rows in every non-empty cell of a square grid, for each ``name: (x, y)``.

    Groups in ``by`` are counted separately on the same grid. If given, ``weight`` is summed
    instead of counting rows.
    """
    axes = [axis for pair in views.values() for axis in pair]
    bin_exprs = [
        equal_width_bin(axis, *bounds, n_bins)
        for axis, bounds in zip(axes, _collect_min_max(df, axes))
    ]
    cells = [
        {"view_name": F.lit(name), "x_bin": x, "y_bin": y}
        for name, x, y in zip(views, bin_exprs[::2], bin_exprs[1::2])
    ]
    grouped = df.select("*", as_rows(cells)).groupBy("view_name", *by, "x_bin", "y_bin")
    n_rows = F.count("*") if weight is None else F.sum(weight)
    return grouped.agg(n_rows.alias("n_rows"), *also)


def describe(df: DataFrame, value: Column, prefix: str) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min, max and exact quartiles."""
    agg_funcs = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    summary_df = exact_quantiles(
        df,
        {name: Quantile(value, level) for name, level in QUARTILES.items()},
        also=[
            F.count(value).alias("n_values"),
            *(func(value).alias(name) for name, func in agg_funcs.items()),
        ],
    )
    stat_names = ("mean", "std", "min", *QUARTILES, "max")
    return summary_df.select(
        "n_values", *(F.col(name).alias(f"{prefix}_{name}") for name in stat_names)
    )


def approx_quartiles(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Compute each expression's approximate quartiles and exact count, min and max in one pass."""
    summaries = []
    for name, value in values.items():
        sketch = F.kll_sketch_agg_double(value, _SKETCH_SIZE)
        levels = list(QUARTILES.values())
        estimates = F.when(
            F.count(value) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(levels))
        )
        summaries.append(
            {
                "column_name": F.lit(name),
                "n_values": F.count(value),
                "min_value": F.min(value),
                **{quartile: estimates[i] for i, quartile in enumerate(QUARTILES)},
                "max_value": F.max(value),
            }
        )
    return df.select(as_rows(summaries))


def compare_columns(
    history_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Summarize each column in both datasets and count scoring values outside the historical range."""
    values = [F.col(name).cast("double") for name in columns]
    agg_funcs = (F.count, F.avg, F.stddev_samp, F.min, F.max)
    history_stats = history_df.agg(
        *(F.struct(*(func(value) for func in agg_funcs)) for value in values)
    ).first()
    summaries = [
        {
            "column_name": F.lit(name),
            "history_count": F.lit(count).cast("long"),
            "history_mean": double_literal(mean),
            "history_std": double_literal(std),
            "scoring_count": F.count(value),
            "scoring_mean": F.avg(value),
            "scoring_std": F.stddev_samp(value),
            "n_outside": F.count(value)
            - F.count_if(value.between(double_literal(low), double_literal(high))),
        }
        for name, value, (count, mean, std, low, high) in zip(
            columns, values, history_stats
        )
    ]
    return scoring_df.select(as_rows(summaries))


def _collect_min_max(
    df: DataFrame, values: Sequence[Column]
) -> list[list[float | None]]:
    return list(
        df.agg(*(F.array(F.min(value), F.max(value)) for value in values)).first()
    )
