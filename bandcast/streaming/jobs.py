"""Streaming jobs.

Each call processes the files that have arrived since the last call with the same ``output_dir``,
and returns the stored result. There are no watermarks: late rows are never dropped, and the
result doesn't depend on arrival order, batch size or restarts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandcast.functions.bands import Band
from bandcast.ml.features import LAGS, TRAILING_MEANS
from bandcast.ml.forecaster import ImportedBandModel
from bandcast.operators.grading import iou_by_day
from bandcast.operators.ranges import spread, repartition_by_key
from bandcast.operators.series import TRAILING_ROWS, is_rare
from bandcast.operators.summaries import band_mean_aggs
from bandcast.schema import (
    DATE_COL,
    HISTORY_RECORD_SCHEMA,
    LINE_NO,
    PRICES,
    PRODUCT_ID,
    RAW_PRICES,
    RUN_ID,
    STORE_COUNT,
)
from bandcast.session import run_concurrently, create_small_df
from bandcast.sources.csv_lines import accepted_records, parse_lines, rejected_lines
from bandcast.sources.files import Files
from bandcast.sources.tables import read_history, read_run_bands, read_table, table_path
from bandcast.sources.versioned import (
    MergeOnReadTable,
    VersionedTable,
    upsert_by_key,
    week_partition,
)
from bandcast.sources.workspace import resolve_output_dir, staged
from bandcast.streaming.runner import append_to_files, for_each_batch, read_stream


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append parsed history lines to the ``records`` table, and malformed ones to ``rejected``."""
    base_dir = resolve_output_dir(spark, output_dir)
    lines = read_stream(spark, data_dir, "history_csv")
    schema = accepted_records(parse_lines(lines, HISTORY_RECORD_SCHEMA)).schema
    records = VersionedTable(spark, f"{base_dir}/records", schema)
    rejected = VersionedTable(spark, f"{base_dir}/rejected", lines.schema)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(parse_lines(spread(batch_df), HISTORY_RECORD_SCHEMA)) as parsed_df:
            rejected.append(rejected_lines(parsed_df), batch_id)
            records.append(accepted_records(parsed_df), batch_id)

    for_each_batch(lines, ingest_batch, base_dir, "records")
    return records.read().select(
        LINE_NO, "file_name", PRODUCT_ID, DATE_COL, *PRICES, STORE_COUNT
    )


def stream_panel_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest row per product and day into ``panel``; send null dates to ``undated``."""
    base_dir = resolve_output_dir(spark, output_dir)
    stream_df = read_stream(spark, data_dir, "price_history")
    dated_df = stream_df.filter(F.col(DATE_COL).isNotNull()).withColumn(
        "n_versions", F.lit(1).cast("long")
    )
    # Use the target table as state: a state store would hold a second copy of the whole panel.
    panel = VersionedTable(
        spark, f"{base_dir}/panel", dated_df.schema, week_partition(DATE_COL)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        panel.merge(
            batch_df,
            lambda stored, new: _get_latest_versions(stored.unionByName(new)),
            batch_id,
        )

    run_concurrently(
        spark,
        lambda: for_each_batch(dated_df, upsert_batch, base_dir, "panel"),
        lambda: append_to_files(
            stream_df.filter(F.col(DATE_COL).isNull()), base_dir, "undated"
        ),
    )
    return panel.read().select(
        PRODUCT_ID, DATE_COL, LINE_NO, *PRICES, STORE_COUNT, "n_versions"
    )


def stream_recent_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``recent_prices``: lag, trailing mean and rare flag for each product's next row."""
    base_dir = resolve_output_dir(spark, output_dir)
    stream_df = read_stream(spark, data_dir, "price_history")
    dated_df = stream_df.filter(F.col(DATE_COL).isNotNull()).select(
        PRODUCT_ID, DATE_COL, LINE_NO, *PRICES
    )
    schema = _aggregate_recent_prices(
        create_small_df(spark, [], dated_df.schema)
    ).schema
    table = MergeOnReadTable(
        spark, f"{base_dir}/recent_prices", schema, PRODUCT_ID, _merge_recent_prices
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(_aggregate_recent_prices(batch_df)) as updates_df:
            table.add(updates_df, batch_id)

    for_each_batch(dated_df, merge_batch, base_dir, "recent_prices")
    return table.read().drop("recent_rows")


def stream_daily_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``daily_means``: daily counts of invalid bands and the mean of positive bands."""
    band = Band.of()
    stream_df = read_stream(spark, data_dir, "price_history")
    positive_band = Band(
        F.when(band.low > 0, band.low), F.when(band.low > 0, band.high)
    )
    daily_df = (
        stream_df.filter(F.col(DATE_COL).isNotNull())
        .groupBy(DATE_COL)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(band.low <= 0).alias("n_nonpositive"),
            F.count_if(band.low == band.high).alias("n_zero_width"),
            *band_mean_aggs(positive_band),
        )
    )
    return _upsert_streaming_aggregate(
        daily_df, [DATE_COL], resolve_output_dir(spark, output_dir), "daily_means"
    )


def stream_run_iou(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``run_iou``: each run's daily mean IoU, updated as actual prices arrive.

    Run bands are stored once, sorted by line number, so each batch reads only its own line range.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    actuals_df = read_stream(spark, data_dir, "price_history")
    empty_actuals_df = create_small_df(spark, [], actuals_df.schema)
    schema = iou_by_day(read_run_bands(spark, data_dir), empty_actuals_df).schema
    table = VersionedTable(spark, f"{base_dir}/run_iou", schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        bands = _get_sorted_run_bands(spark, data_dir, f"{base_dir}/ordered_bands")
        batch_bands = bands.filter(
            F.col(LINE_NO).between(
                *batch_df.agg(F.min(LINE_NO), F.max(LINE_NO)).first()
            )
        )
        with staged(iou_by_day(batch_bands, batch_df)) as scores:
            table.merge(scores, _merge_daily_scores, batch_id)

    for_each_batch(
        actuals_df.select(LINE_NO, DATE_COL, *PRICES), merge_batch, base_dir, "run_iou"
    )
    return table.read()


def stream_band_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming rows with the stored tree model and append the repaired bands to ``bands``."""
    base_dir = resolve_output_dir(spark, output_dir)
    stream_df = read_stream(spark, data_dir, "scoring_rows")
    model = ImportedBandModel.of(
        read_table(spark, data_dir, "tree_nodes"), read_history(spark, data_dir)
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        bands = model.transform(spread(batch_df)).withColumns(
            Band.of(RAW_PRICES).repaired().named()
        )
        return bands.select(LINE_NO, PRODUCT_ID, DATE_COL, *PRICES)

    schema = score_batch(create_small_df(spark, [], stream_df.schema)).schema
    table = VersionedTable(spark, f"{base_dir}/bands", schema)
    for_each_batch(
        stream_df,
        lambda batch_df, batch_id: table.append(score_batch(batch_df), batch_id),
        base_dir,
        "bands",
    )
    return table.read()


def _upsert_streaming_aggregate(
    agg_df: DataFrame, keys: list[str], base_dir: str, table_name: str
) -> DataFrame:
    """Materialize a streaming aggregate by upserting the groups updated in each micro-batch."""
    table = VersionedTable(
        agg_df.sparkSession, f"{base_dir}/{table_name}", agg_df.schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Staging also consumes a replayed batch, which is required for its state to be committed.
        with staged(batch_df) as updates_df:
            table.merge(updates_df, upsert_by_key(keys), batch_id)

    for_each_batch(agg_df, upsert_batch, base_dir, table_name)
    return table.read()


def _get_latest_versions(df: DataFrame) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in (PRODUCT_ID, DATE_COL, "n_versions")
    ]
    # max_by on a struct requires a sort. Shuffle first, or each scan task sorts its entire input.
    latest_df = (
        repartition_by_key(df, [PRODUCT_ID, DATE_COL])
        .groupBy(PRODUCT_ID, DATE_COL)
        .agg(
            F.max_by(F.struct(*value_cols), LINE_NO).alias("latest"),
            F.sum("n_versions").alias("n_versions"),
        )
    )
    return latest_df.select(PRODUCT_ID, DATE_COL, "latest.*", "n_versions")


def _aggregate_recent_prices(
    df: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return each product's row count, latest seven rows and the features derived from them."""
    if counts is None:
        counts = df.groupBy(PRODUCT_ID).agg(F.count("*").alias("n_rows"))
    # Spark also applies the rank limit before the shuffle, which limits skew from hot products.
    recency_rank = F.row_number().over(
        Window.partitionBy(PRODUCT_ID).orderBy(F.desc(DATE_COL), F.desc(LINE_NO))
    )
    is_latest = F.col("age") == 1
    recent_df = (
        df.withColumn("age", recency_rank)
        .filter(F.col("age") <= TRAILING_ROWS)
        .groupBy(PRODUCT_ID)
        .agg(
            F.max(DATE_COL).alias("last_dt"),
            *(
                F.max(F.when(is_latest, F.col(price))).alias(lag)
                for price, lag in zip(PRICES, LAGS)
            ),
            *(F.avg(price).alias(mean) for price, mean in zip(PRICES, TRAILING_MEANS)),
            F.collect_list(F.struct(DATE_COL, LINE_NO, *PRICES)).alias("recent_rows"),
        )
    )
    return counts.withColumn("is_rare_product", is_rare(F.col("n_rows"))).join(
        recent_df, PRODUCT_ID
    )


def _merge_recent_prices(states: DataFrame) -> DataFrame:
    counts = states.groupBy(PRODUCT_ID).agg(F.sum("n_rows").alias("n_rows"))
    return _aggregate_recent_prices(
        states.select(PRODUCT_ID, F.inline("recent_rows")), counts
    )


def _get_sorted_run_bands(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Return distinct run bands sorted by line number, cached on disk until the source changes."""
    fs = Files(spark)
    source_path = table_path(data_dir, "run_bands")
    cache_dir = f"{path}/{fs.size(source_path)}-{fs.modified_at(source_path)}"
    bands = read_run_bands(spark, data_dir)
    table = MergeOnReadTable(
        spark, cache_dir, bands.schema, LINE_NO, DataFrame.distinct
    )
    if table.version < 0:
        table.replace(bands)
    return table.read()


def _merge_daily_scores(stored: DataFrame, new: DataFrame) -> DataFrame:
    n_scored = F.sum("n_scored")
    weighted_mean = F.sum(F.col("n_scored") * F.col("mean_iou")) / n_scored
    grouped = stored.unionByName(new).groupBy(RUN_ID, DATE_COL)
    return grouped.agg(n_scored.alias("n_scored"), weighted_mean.alias("mean_iou"))
