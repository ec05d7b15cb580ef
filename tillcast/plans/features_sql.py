"""DuckDB reference queries for the feature jobs, run against views of the input tables."""

from tillcast.schemas import SALE_CONTEXT_COLUMNS


def _lags_sql(*offsets: int) -> str:
    return ", ".join(
        f"(lag(sales, {k}) OVER series)::DOUBLE AS lag_{k}" for k in offsets
    )


def _rolling_means_sql(column: str, end_offset: int, *window_sizes: int) -> str:
    frames = {
        n: f"(series ROWS BETWEEN {end_offset + n - 1} PRECEDING AND {end_offset} PRECEDING)"
        for n in window_sizes
    }
    return ", ".join(
        f"CASE WHEN count({column}) OVER {frame} = {n} THEN avg({column}) OVER {frame} END AS roll_mean_{n}"
        for n, frame in frames.items()
    )


_HISTORY_COLUMNS = (
    "lag_1",
    "lag_2",
    "lag_3",
    "roll_mean_3",
    "roll_mean_5",
    "roll_mean_10",
)
HAS_CONTEXT = " AND ".join(
    f"NOT isnan({name}::DOUBLE)" for name in SALE_CONTEXT_COLUMNS
)
_IS_COMPLETE = f"{HAS_CONTEXT} AND {' + '.join(_HISTORY_COLUMNS)} IS NOT NULL"

ITEM_SALES = (
    "SELECT * FROM sales_history WHERE date_time IS NOT NULL AND item_id IS NOT NULL"
)

_ITEM_TIMES = f"SELECT shop_id, item_id, date_time, count(*) AS sales FROM ({ITEM_SALES}) GROUP BY ALL"

ITEM_DAYS = f"SELECT shop_id, item_id, date_time::DATE AS sale_date, count(*) AS sales FROM ({ITEM_SALES}) GROUP BY ALL"

LINE_FEATURES = f"""
    WITH lagged AS (
        SELECT *, {_lags_sql(1, 2, 3)}, dense_rank() OVER (ORDER BY item_id) - 1 AS item_code
        FROM ({_ITEM_TIMES}) WINDOW series AS (PARTITION BY shop_id, item_id ORDER BY date_time)),
    averaged AS (
        SELECT *, {_rolling_means_sql("lag_1", 0, 3, 5, 10)}
        FROM lagged WINDOW series AS (PARTITION BY shop_id ORDER BY date_time, item_id))
    SELECT line_no, shop_id, date_time, item_code, sales, {", ".join((*_HISTORY_COLUMNS, *SALE_CONTEXT_COLUMNS))},
           (lead(sales, 10) OVER (PARTITION BY shop_id, item_id ORDER BY date_time, line_no))::DOUBLE AS target
    FROM sales_history JOIN averaged USING (shop_id, item_id, date_time)
    WHERE {_IS_COMPLETE} QUALIFY target IS NOT NULL"""

DROPPED_LINES = f"""
    WITH fates AS (
        SELECT shop_id, CASE WHEN date_time IS NULL OR item_id IS NULL THEN 'uncounted'
                             WHEN line_no IN (SELECT line_no FROM ({LINE_FEATURES})) THEN 'kept'
                             WHEN {HAS_CONTEXT} THEN 'too_few' ELSE 'incomplete' END AS fate
        FROM sales_history)
    SELECT shop_id, count(*) AS lines, count(*) FILTER (fate = 'uncounted') AS no_time_or_item,
           count(*) FILTER (fate = 'incomplete') AS incomplete_context,
           count(*) FILTER (fate = 'too_few') AS no_history_or_target, count(*) FILTER (fate = 'kept') AS kept
    FROM fates GROUP BY shop_id"""

ITEM_TIME_FEATURES = f"""
    WITH first_lines AS (
        SELECT *, count(*) OVER moment AS sales FROM ({ITEM_SALES})
        WINDOW moment AS (PARTITION BY shop_id, item_id, date_time) QUALIFY line_no = min(line_no) OVER moment),
    lagged AS (
        SELECT *, {_lags_sql(1, 2, 3)}, {_rolling_means_sql("sales", 1, 3, 5, 10)}
        FROM first_lines WINDOW series AS (PARTITION BY shop_id, item_id ORDER BY date_time))
    SELECT shop_id, item_id, date_time, sales, {", ".join((*_HISTORY_COLUMNS, "line_no", *SALE_CONTEXT_COLUMNS))},
           (lead(sales, 10) OVER (PARTITION BY shop_id, item_id ORDER BY date_time))::DOUBLE AS target
    FROM lagged WHERE {_IS_COMPLETE} QUALIFY target IS NOT NULL"""

_FUTURE_DEMAND_COLUMNS = ", ".join(
    f"""CASE WHEN date_time + INTERVAL {horizon} MINUTE <= max(date_time) OVER (PARTITION BY shop_id)
             THEN sum(sales) OVER (series RANGE BETWEEN CURRENT ROW AND INTERVAL {horizon} MINUTE FOLLOWING) - sales
        END::BIGINT AS next_{horizon}"""
    for horizon in (10, 20, 30)
)

CLOCK_TARGETS = f"""
    SELECT *, {_FUTURE_DEMAND_COLUMNS}
    FROM ({_ITEM_TIMES}) WINDOW series AS (PARTITION BY shop_id, item_id ORDER BY date_time)"""

ITEM_CODES = """
    SELECT if(item_id IS NULL, -1, rank() OVER (ORDER BY item_id NULLS LAST) - 1) AS item_code, item_id, item, lines
    FROM (SELECT item_id, count(*) AS lines FROM sales_history WHERE date_time IS NOT NULL GROUP BY ALL)
    LEFT JOIN item_dictionary USING (item_id)"""

_DAILY_FEATURES_QUERY = f"""
    SELECT *, {_lags_sql(1, 2, 3, 7)}, {_rolling_means_sql("sales", 1, 3, 7)},
           (isodow(sale_date) - 1)::INT AS weekday, day(sale_date)::INT AS day, month(sale_date)::INT AS month
    FROM days WINDOW series AS (PARTITION BY shop_id, item_id ORDER BY sale_date)
    QUALIFY row_number() OVER series > 7"""

DAILY_TRAINING_TABLE = f"""
    WITH days AS ({ITEM_DAYS})
    SELECT *, if(sale_date < max(sale_date) OVER () - 7, 'train', 'test') AS split FROM ({_DAILY_FEATURES_QUERY})"""

CALENDAR_DAY_FEATURES = f"""
    WITH sold AS ({ITEM_DAYS}),
    spans AS (
        SELECT shop_id, item_id, min(sale_date) AS first_day,
               max(max(sale_date)) OVER (PARTITION BY shop_id) AS last_day
        FROM sold GROUP BY shop_id, item_id),
    dates AS (
        SELECT shop_id, item_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS sale_date
        FROM spans),
    days AS (SELECT dates.*, coalesce(sales, 0) AS sales FROM dates LEFT JOIN sold USING (shop_id, item_id, sale_date))
    {_DAILY_FEATURES_QUERY}"""

CHANGED_FEATURES = f"""
    WITH first_load AS (
        SELECT * FROM sales_history QUALIFY row_number() OVER (ORDER BY line_no) <= count(*) OVER () * 9 // 10),
    earlier AS (WITH sales_history AS (FROM first_load), days AS ({ITEM_DAYS}) {_DAILY_FEATURES_QUERY}),
    later AS (WITH days AS ({ITEM_DAYS}) {_DAILY_FEATURES_QUERY})
    SELECT changed.*, earlier.sales AS previous_sales, if(earlier.sales IS NULL, 'insert', 'update') AS change
    FROM (FROM later EXCEPT FROM earlier) changed LEFT JOIN earlier USING (shop_id, item_id, sale_date)"""

# ``s`` is an array of each series' daily sales in descending date order.
FORECAST_SERIES = f"""
    SELECT shop_id, item_id, max(sale_date) AS last_date, list(sales::DOUBLE ORDER BY sale_date DESC) AS s
    FROM ({ITEM_DAYS}) GROUP BY ALL HAVING count(*) >= 14"""

NEXT_DAY_ROWS = f"""
    SELECT shop_id, item_id, last_date + 1 AS forecast_date, s[1] AS lag_1, s[2] AS lag_2, s[3] AS lag_3, s[7] AS lag_7,
           list_avg(s[2:4]) AS roll_mean_3, list_avg(s[2:7]) AS roll_mean_7,
           (isodow(forecast_date) - 1)::INT AS weekday, day(forecast_date)::INT AS day,
           month(forecast_date)::INT AS month, list_avg(s[1:3]) AS aligned_mean_3, list_avg(s[1:7]) AS aligned_mean_7
    FROM ({FORECAST_SERIES})"""
