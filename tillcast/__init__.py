"""Retail demand analytics and forecasting on Apache Spark.

Builds a sales fact table, training tables, models and forecasts from till lines, hourly weather and a holiday
calendar. Names refer to two forecast horizons: *tactical* (intraday) and *strategic* (daily).
"""

__version__ = "0.1.0"
