"""A persisted last-price snapshot, updated incrementally from new batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bandcast.functions.calendar import date_sort_key
from bandcast.operators.joins import lookup_join
from bandcast.operators.last_prices import last_in_series, snapshot_columns
from bandcast.operators.series import (
    follows_priced_row,
    with_series_windows,
    series_order,
)
from bandcast.schema import DATE_COL, LINE_NO, PRICES, PRODUCT_ID
from bandcast.sources.versioned import MergeOnReadTable
from bandcast.sources.workspace import staged

# Batches with up to this many products use an IN filter, which is pushed down to the scan.
MAX_LISTED_PRODUCTS = 10_000

_ROW_COLUMNS = (LINE_NO, DATE_COL, *PRICES)
# Each product stores its last seen row as well as its last usable row. The last seen row determines
# whether the next row is usable, and is the high-water mark for rows already merged.
_SNAPSHOT_SCHEMA = """
    product_id bigint,
    last_usable struct<line_no: bigint, dt: date, price_p05_last: double, price_p95_last: double>,
    last_seen struct<line_no: bigint, dt: date, price_p05: double, price_p95: double>,
    change_kind string
"""


class IncrementalSnapshot:
    """Maintains the last usable dated row of each product without rereading old history."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType.fromDDL(_SNAPSHOT_SCHEMA)
        self._table = MergeOnReadTable(
            spark, folder, schema, PRODUCT_ID, _get_latest_states
        )

    def write(self, history: DataFrame) -> None:
        """Overwrite the snapshot from the given history, marking every product as 'unchanged'."""
        states_df = _aggregate_product_states(_select_dated_rows(history))
        self._table.replace(states_df.withColumn("change_kind", F.lit("unchanged")))

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert product states from the rows after each product's high-water mark.

        Only the products in the batch are read and written.
        """
        batch_df = _select_dated_rows(batch_df)
        with staged(self._stored_rows(batch_df)) as stored_df:
            last_seen_df = stored_df.select(PRODUCT_ID, "last_seen")
            is_new = F.col("last_seen").isNull() | (
                F.struct(*series_order()) > _high_water_mark()
            )
            new_df = (
                lookup_join(batch_df, last_seen_df, [PRODUCT_ID])
                .filter(is_new)
                .drop("last_seen")
            )
            with staged(
                new_df.unionByName(last_seen_df.select(PRODUCT_ID, "last_seen.*"))
            ) as series_df:
                updates_df = _aggregate_product_states(series_df).join(
                    last_seen_df, [PRODUCT_ID, "last_seen"], "left_anti"
                )
                with staged(_merge_product_states(stored_df, updates_df)) as changes_df:
                    self._table.add(changes_df)

    def read(self) -> DataFrame:
        """Return the snapshot, with each row's ``change_kind`` since the last ``write``."""
        usable_df = self._table.read().filter(F.col("last_usable").isNotNull())
        return usable_df.select(PRODUCT_ID, "last_usable.*", "change_kind")

    def _stored_rows(self, batch_df: DataFrame) -> DataFrame:
        products_df = batch_df.select(PRODUCT_ID).distinct()
        stored_df = self._table.read()
        product_ids = [
            row[0] for row in products_df.limit(MAX_LISTED_PRODUCTS + 1).collect()
        ]
        if len(product_ids) <= MAX_LISTED_PRODUCTS:
            return stored_df.filter(F.col(PRODUCT_ID).isin(product_ids))
        return stored_df.join(products_df, PRODUCT_ID, "left_semi")


def _high_water_mark() -> Column:
    return F.struct(date_sort_key(F.col("last_seen.dt")), "last_seen.line_no")


def _get_latest_states(rows: DataFrame) -> DataFrame:
    state = F.struct("last_usable", "last_seen", "change_kind")
    latest_df = rows.groupBy(PRODUCT_ID).agg(
        F.max_by(state, _high_water_mark()).alias("state")
    )
    return latest_df.select(PRODUCT_ID, "state.*")


def _select_dated_rows(history: DataFrame) -> DataFrame:
    return history.filter(F.col(DATE_COL).isNotNull()).select(PRODUCT_ID, *_ROW_COLUMNS)


def _aggregate_product_states(rows: DataFrame) -> DataFrame:
    flagged_df = with_series_windows(
        rows, lambda w: {"usable": follows_priced_row(w)}, reach=1
    )
    return flagged_df.groupBy(PRODUCT_ID).agg(
        last_in_series(*snapshot_columns(), where=F.col("usable")).alias("last_usable"),
        last_in_series(*_ROW_COLUMNS).alias("last_seen"),
    )


def _merge_product_states(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    old_usable = F.col("old_usable")
    new_usable = F.col("last_usable")
    change_kind = (
        F.when(new_usable.isNull(), F.col("change_kind"))
        .when(old_usable.isNull() | (F.col("change_kind") == "inserted"), "inserted")
        .otherwise("updated")
    )
    previous_df = stored_df.select(
        PRODUCT_ID, new_usable.alias("old_usable"), "change_kind"
    )
    return updates_df.join(previous_df, PRODUCT_ID, "left").select(
        PRODUCT_ID,
        F.coalesce(new_usable, old_usable).alias("last_usable"),
        "last_seen",
        change_kind.alias("change_kind"),
    )
