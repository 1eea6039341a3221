"""Column names and table schemas for the price panel."""

from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LINE_NO = "line_no"
PRODUCT_ID = "product_id"
DATE_COL = "dt"
RUN_ID = "run_id"
ROW_ID = "row_id"

# A band is the interval between the 5th and 95th percentiles of a product's prices across stores.
LOW, HIGH = PRICES = ("price_p05", "price_p95")
QUANTILE_LEVELS = {LOW: 0.05, HIGH: 0.95}
LAST_PRICES = ("price_p05_last", "price_p95_last")
RAW_PRICES = ("raw_p05", "raw_p95")
PREDICTED_PRICES = ("pred_p05", "pred_p95")

STORE_COUNT = "n_stores"
ACTIVITY, HOLIDAY = FLAGS = ("activity_flag", "holiday_flag")
RAIN, TEMPERATURE, HUMIDITY, WIND = WEATHER = (
    "precpt",
    "avg_temperature",
    "avg_humidity",
    "avg_wind_level",
)
COVARIATES = (STORE_COUNT, *FLAGS, *WEATHER)

# The category hierarchy, coarse to fine.
HIERARCHY_LEVELS = (
    "management_group_id",
    "first_category_id",
    "second_category_id",
    "third_category_id",
)
MANAGEMENT_GROUP = HIERARCHY_LEVELS[0]
FINEST_CATEGORY = HIERARCHY_LEVELS[-1]

# Calendar fields and their periods for cyclical encoding.
CALENDAR_PERIODS = {"dow": 7, "day_of_month": 31, "week_of_year": 52, "month": 12}

# First day of the validation period.
CUTOFF = date(2024, 5, 9)


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


HISTORY_RECORD_SCHEMA = StructType(
    _make_fields(LongType(), PRODUCT_ID)
    + _make_fields(DateType(), DATE_COL)
    + _make_fields(DoubleType(), *PRICES, STORE_COUNT)
    + _make_fields(IntegerType(), *FLAGS)
    + _make_fields(DoubleType(), *WEATHER)
    + _make_fields(LongType(), *HIERARCHY_LEVELS)
    + _make_fields(IntegerType(), *CALENDAR_PERIODS)
)
SCORING_RECORD_SCHEMA = StructType(
    [field for field in HISTORY_RECORD_SCHEMA if field.name not in PRICES]
)

HISTORY_SCHEMA = StructType(
    _make_fields(LongType(), LINE_NO) + HISTORY_RECORD_SCHEMA.fields
)
SCORING_SCHEMA = StructType(
    _make_fields(LongType(), LINE_NO) + SCORING_RECORD_SCHEMA.fields
)
CSV_LINES_SCHEMA = StructType(
    _make_fields(LongType(), LINE_NO)
    + _make_fields(StringType(), "file_name", "line_text")
)
RUN_BANDS_SCHEMA = StructType(
    _make_fields(LongType(), LINE_NO, RUN_ID)
    + _make_fields(DoubleType(), *PREDICTED_PRICES)
)
SUBMISSION_SCHEMA = StructType(
    _make_fields(LongType(), ROW_ID) + _make_fields(DoubleType(), *PRICES)
)

TREE_NODES_SCHEMA = StructType(
    [
        StructField("node_id", LongType()),
        StructField("bound_name", StringType()),
        StructField("tree_no", IntegerType()),
        StructField("is_root", BooleanType()),
        StructField("feature", StringType()),
        StructField("threshold", DoubleType()),
        StructField("missing_left", BooleanType()),
        StructField("left_id", LongType()),
        StructField("right_id", LongType()),
        StructField("leaf_value", DoubleType()),
    ]
)
