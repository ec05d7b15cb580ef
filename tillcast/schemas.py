"""Explicit schemas for the input tables, and column groups shared across jobs.

All timestamps are wall-clock times (TIMESTAMP_NTZ), so no result depends on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
FLOATS = ArrayType(FloatType())
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
WALL_CLOCK = TimestampNTZType()

# Hourly measures reported by a station, and the subset included in the fact table.
WEATHER_MEASURES = (
    "temp_c",
    "dwpt",
    "rhum",
    "prcp",
    "snow",
    "wdir",
    "wspd",
    "wpgt",
    "pres",
    "tsun",
    "coco",
)
FACT_MEASURES = ("temp_c", "dwpt", "rhum", "prcp", "snow", "wspd", "pres")

# Fact table columns that describe the context of a sale.
SALE_CONTEXT_COLUMNS = (
    "transaction_id",
    "weekday_weekend",
    *FACT_MEASURES,
    "is_holiday",
)

SHOP_KEY = ("shop_id",)
SHOP_ITEM_KEY = ("shop_id", "item_id")


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with ``columns`` appended."""
    return StructType([*schema, *struct_of(**columns)])


TILL_LINES = struct_of(
    line_no=BIGINT,
    shop_id=BIGINT,
    transaction_no=BIGINT,
    item=STRING,
    date_time=STRING,
    period_day=STRING,
    weekday_weekend=STRING,
)
TILL_FILES = struct_of(
    file_id=BIGINT, shop_id=BIGINT, file_name=STRING, landed_at=WALL_CLOCK, body=STRING
)
SALES_FACT = struct_of(
    line_no=BIGINT,
    shop_id=BIGINT,
    transaction_id=BIGINT,
    date_time=WALL_CLOCK,
    weekday_weekend=INT,
    **dict.fromkeys(FACT_MEASURES, DOUBLE),
    is_holiday=INT,
    item_id=BIGINT,
)
SHOPS = struct_of(
    shop_id=BIGINT, shop_name=STRING, lat=DOUBLE, lon=DOUBLE, station_id=STRING
)
STATIONS = struct_of(
    station_id=STRING,
    station_name=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    fetch_from=DATE,
    fetch_to=DATE,
)
WEATHER_HOURLY = struct_of(
    station_id=STRING, obs_time=WALL_CLOCK, **dict.fromkeys(WEATHER_MEASURES, DOUBLE)
)
RESPONSES = struct_of(
    response_id=BIGINT,
    endpoint=STRING,
    shop_id=BIGINT,
    station_id=STRING,
    chunk_no=INT,
    fetched_at=WALL_CLOCK,
    status_code=INT,
    body=STRING,
)
HOLIDAYS = struct_of(title=STRING, holiday_date=DATE, notes=STRING, bunting=BOOLEAN)
ITEM_DICTIONARY = struct_of(item=STRING, item_id=BIGINT)
SAVED_TREES = struct_of(
    tree_no=BIGINT,
    split_feature=ArrayType(STRING),
    threshold=ArrayType(DOUBLE),
    left_child=ArrayType(INT),
    right_child=ArrayType(INT),
    leaf_value=ArrayType(DOUBLE),
)
RNN_WEIGHTS = struct_of(
    model_name=STRING, tensor_name=STRING, shape=ArrayType(INT), weights=FLOATS
)

INPUT_TABLES = {
    "till_lines": TILL_LINES,
    "till_files": TILL_FILES,
    "sales_history": SALES_FACT,
    "shops": SHOPS,
    "stations": STATIONS,
    "weather_hourly": WEATHER_HOURLY,
    "responses": RESPONSES,
    "holidays": HOLIDAYS,
    "item_dictionary": ITEM_DICTIONARY,
    "saved_trees": SAVED_TREES,
    "rnn_weights": RNN_WEIGHTS,
}
