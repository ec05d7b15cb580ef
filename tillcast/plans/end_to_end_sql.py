"""DuckDB reference queries for the end-to-end jobs, run against views of the input tables."""

from tillcast.plans.enrichment_sql import NUMBERED_ITEMS, SALES_FACT
from tillcast.plans.features_sql import DAILY_TRAINING_TABLE, LINE_FEATURES
from tillcast.plans.holidays_sql import PUBLISHED_HOLIDAYS
from tillcast.plans.samples_sql import DAILY_SAMPLES, INTRADAY_SAMPLES
from tillcast.plans.tills_sql import INGESTED_LINES
from tillcast.plans.weather_sql import FETCHED_WEATHER, STATION_CHOICES

FACT_FROM_LANDED_INPUT = f"""
    WITH till_lines AS (
        SELECT * REPLACE (strftime(date_time, '%d-%m-%Y %H:%M') AS date_time),
               row_number() OVER (ORDER BY file_id, file_line) AS line_no
        FROM ({INGESTED_LINES})),
    chosen AS ({STATION_CHOICES}), shops AS (FROM chosen),
    weather_hourly AS ({FETCHED_WEATHER}), holidays AS ({PUBLISHED_HOLIDAYS})
    FROM ({SALES_FACT})"""

_SIZE_AGGREGATES = "count(*) AS row_count, count(DISTINCT shop_id) AS shops"

TRAINING_TABLE_SIZES = f"""
    WITH sales_history AS MATERIALIZED ({SALES_FACT}), daily AS ({DAILY_TRAINING_TABLE})
    SELECT 'sales_fact' AS table_name, {_SIZE_AGGREGATES} FROM sales_history
    UNION ALL SELECT 'item_dictionary', count(*), NULL FROM ({NUMBERED_ITEMS})
    UNION ALL SELECT 'tactical_features', {_SIZE_AGGREGATES} FROM ({LINE_FEATURES})
    UNION ALL SELECT 'strategic_train', {_SIZE_AGGREGATES} FROM daily WHERE split = 'train'
    UNION ALL SELECT 'strategic_test', {_SIZE_AGGREGATES} FROM daily WHERE split = 'test'
    UNION ALL SELECT 'tactical_sequences', {_SIZE_AGGREGATES} FROM ({INTRADAY_SAMPLES})
    UNION ALL SELECT 'strategic_sequences', {_SIZE_AGGREGATES} FROM ({DAILY_SAMPLES})"""
