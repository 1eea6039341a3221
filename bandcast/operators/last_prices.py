"""Last known price band per product, with a median fallback for cold starts."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandcast.functions.numeric import double_literal
from bandcast.operators.joins import lookup_join
from bandcast.operators.quantiles import exact_medians
from bandcast.operators.series import series_order, filter_usable_rows
from bandcast.schema import DATE_COL, LAST_PRICES, LINE_NO, PRICES, PRODUCT_ID
from bandcast.session import run_concurrently, create_small_df
from bandcast.sources.workspace import materialize, staged, store

COLD_START = "is_cold_start"


def last_in_series(*columns: Column | str, where: Column | None = None) -> Column:
    """Build an aggregate returning the columns of the group's last row in series order as a struct."""
    sort_key = F.struct(*series_order())
    return F.max_by(
        F.struct(*columns), sort_key if where is None else F.when(where, sort_key)
    )


def snapshot_columns() -> list[Column | str]:
    """Return the columns stored in a snapshot."""
    return [
        LINE_NO,
        DATE_COL,
        *(F.col(price).alias(alias) for price, alias in zip(PRICES, LAST_PRICES)),
    ]


def get_latest_observations(
    df: DataFrame, by: Sequence[str] = (PRODUCT_ID,)
) -> DataFrame:
    """Return the latest row per group (product by default). Null prices are not forward-filled."""
    latest_df = df.groupBy(*by).agg(last_in_series(*snapshot_columns()).alias("last"))
    return latest_df.select(*by, "last.*")


class LastPriceEstimator(Estimator):
    """Builds a snapshot of each product's last usable band from the price history."""

    def _fit(self, dataset: DataFrame) -> "LastPriceModel":
        with staged(
            filter_usable_rows(dataset.select(LINE_NO, PRODUCT_ID, DATE_COL, *PRICES))
        ) as usable_df:
            snapshot, medians = run_concurrently(
                dataset.sparkSession,
                lambda: materialize(get_latest_observations(usable_df)),
                lambda: exact_medians(
                    usable_df, dict(zip(LAST_PRICES, map(F.col, PRICES)))
                ),
            )
        return LastPriceModel(snapshot, medians)


class LastPriceModel(Model):
    """Adds ``price_p05_last``, ``price_p95_last`` and ``is_cold_start`` to rows of any date."""

    def __init__(self, snapshot: DataFrame, medians: dict[str, float | None]):
        super().__init__()
        self.snapshot, self.medians = snapshot, medians

    @cached_property
    def n_products(self) -> int:
        return self.snapshot.count()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lookup_df = self.snapshot.select(
            PRODUCT_ID, *LAST_PRICES, F.lit(False).alias(COLD_START)
        )
        imputed_prices = {
            name: F.coalesce(name, double_literal(self.medians[name]))
            for name in LAST_PRICES
        }
        return lookup_join(
            dataset, lookup_df, [PRODUCT_ID], self.n_products
        ).withColumns({**imputed_prices, COLD_START: F.col(COLD_START).isNull()})

    def save(self, folder: str) -> None:
        """Write the snapshot and the medians as tables in the folder."""
        spark = self.snapshot.sparkSession
        medians_df = create_small_df(
            spark, self.medians.items(), "price string, median double"
        )
        run_concurrently(
            spark,
            lambda: store(self.snapshot, f"{folder}/last_prices"),
            lambda: store(medians_df, f"{folder}/price_medians"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LastPriceModel":
        medians = dict(spark.read.parquet(f"{folder}/price_medians").collect())
        return cls(spark.read.parquet(f"{folder}/last_prices"), medians)
