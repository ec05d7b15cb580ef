"""DuckDB reference queries for the enrichment jobs, run against views of the input tables."""

from tillcast.plans.holidays_sql import MERGED_CALENDAR, MONTH_DAYS
from tillcast.plans.tills_sql import TIMESTAMPED_LINES
from tillcast.plans.weather_sql import MEASURE_COLUMNS, MERGED_WEATHER, READINGS

_LINES_WITH_STATION = f"SELECT l.*, station_id FROM ({TIMESTAMPED_LINES}) l LEFT JOIN shops USING (shop_id)"

_LINES_WITH_WEATHER = f"""
    SELECT l.*, w.* EXCLUDE (station_id)
    FROM ({_LINES_WITH_STATION}) l LEFT JOIN ({READINGS}) w
      ON l.station_id = w.station_id AND date_trunc('hour', date_time) = date_trunc('hour', obs_time)"""

NUMBERED_ITEMS = f"""
    SELECT item, row_number() OVER (ORDER BY min(line_no)) AS item_id, min(line_no) AS first_line_no
    FROM ({TIMESTAMPED_LINES}) WHERE item IS NOT NULL GROUP BY item"""

FACT_BY_SAVED_DICTIONARY = f"""
    SELECT line_no, shop_id, transaction_no AS transaction_id, date_time,
           CASE weekday_weekend WHEN 'weekday' THEN 0 WHEN 'weekend' THEN 1 END AS weekday_weekend,
           temp_c, dwpt, rhum, coalesce(prcp, 0) AS prcp, coalesce(snow, 0) AS snow, wspd, pres,
           (strftime(date_time, '%m-%d') IN ({MONTH_DAYS}))::INT AS is_holiday, item_id
    FROM ({_LINES_WITH_WEATHER}) LEFT JOIN item_dictionary USING (item)"""

SALES_FACT = f"WITH item_dictionary AS ({NUMBERED_ITEMS}) {FACT_BY_SAVED_DICTIONARY}"

REBUILT_FACT = f"""
    WITH merged_weather AS ({MERGED_WEATHER}), merged_calendar AS ({MERGED_CALENDAR})
    FROM (WITH weather_hourly AS (FROM merged_weather), holidays AS (FROM merged_calendar) FROM ({SALES_FACT}))"""

_LINE_CONTEXT = """
    line_no, any_value(is_holiday) AS flag,
    list_sort(list([temp_c, dwpt, rhum, prcp, snow, wspd, pres])) AS readings"""

RESTATED_SALES = f"""
    WITH rebuilt AS ({REBUILT_FACT}),
    earlier AS (SELECT {_LINE_CONTEXT} FROM ({SALES_FACT}) GROUP BY line_no),
    later AS (SELECT {_LINE_CONTEXT} FROM rebuilt GROUP BY line_no)
    SELECT rebuilt.*, len(earlier.readings) AS previous_rows,
           earlier.readings IS DISTINCT FROM later.readings AS weather_changed,
           earlier.flag <> later.flag AS holiday_changed
    FROM rebuilt JOIN earlier USING (line_no) JOIN later USING (line_no)
    WHERE weather_changed OR holiday_changed"""

EXTENDED_DICTIONARY = """
    WITH seen AS (
        SELECT item, min(line_no) AS first_line_no, count(*) AS lines
        FROM till_lines WHERE item IS NOT NULL GROUP BY ALL)
    SELECT item, item_id, false AS is_new, coalesce(lines, 0) AS lines FROM item_dictionary LEFT JOIN seen USING (item)
    UNION ALL
    SELECT item, (SELECT coalesce(max(item_id), 0) FROM item_dictionary) + row_number() OVER (ORDER BY first_line_no),
           true, lines
    FROM seen ANTI JOIN item_dictionary USING (item)"""

FACT_WITH_ITEM_NAMES = "SELECT sales_history.*, item FROM sales_history LEFT JOIN item_dictionary USING (item_id)"

_COVERAGE_COLUMNS = "transaction_no, item, period_day, weekday_weekend, obs_time, temp_c, dwpt, rhum, prcp, snow, wspd, pres"

JOIN_COVERAGE = f"""
    SELECT shop_id, column_name, total_rows, present
    FROM (SELECT shop_id, count(*) AS total_rows, count(COLUMNS(* EXCLUDE (shop_id)))
          FROM (SELECT shop_id, {_COVERAGE_COLUMNS} FROM ({_LINES_WITH_WEATHER})) GROUP BY shop_id)
    UNPIVOT (present FOR column_name IN ({_COVERAGE_COLUMNS}))"""

DUPLICATE_HOURS = f"""
    WITH repeated AS (
        SELECT station_id, date_trunc('hour', obs_time) AS hour_start, count(*) AS weather_rows,
               count(DISTINCT ({MEASURE_COLUMNS})) AS versions
        FROM ({READINGS}) GROUP BY ALL HAVING weather_rows > 1),
    sold AS (SELECT station_id, date_trunc('hour', date_time) AS hour_start, count(*) AS n
             FROM ({_LINES_WITH_STATION}) GROUP BY ALL)
    SELECT repeated.*, coalesce(n, 0) AS lines, lines * (weather_rows - 1) AS extra_rows
    FROM repeated LEFT JOIN sold USING (station_id, hour_start)"""

_AS_OF_JOINS = " ".join(
    f"""ASOF LEFT JOIN (SELECT station_id, obs_time, max({name}) AS {name}
                        FROM readings WHERE {name} IS NOT NULL GROUP BY ALL) last_{name}
        ON l.station_id = last_{name}.station_id AND l.date_time >= last_{name}.obs_time"""
    for name in ("temp_c", "dwpt", "rhum", "wspd", "pres")
)

LAST_KNOWN_WEATHER = f"""
    WITH readings AS ({READINGS})
    SELECT line_no, shop_id, date_time, last_temp_c.obs_time AS temp_observed_at, temp_c, dwpt, rhum, wspd, pres
    FROM ({_LINES_WITH_STATION}) l {_AS_OF_JOINS}"""

DAILY_CONTEXT = f"""
    WITH sold AS (
        SELECT shop_id, station_id, date_time::DATE AS sale_date, count(*) AS sales,
               count(DISTINCT transaction_no) AS transactions
        FROM ({_LINES_WITH_STATION}) GROUP BY ALL),
    hours AS (
        SELECT station_id, obs_time::DATE AS sale_date, hour(obs_time), min(temp_c) AS low, max(temp_c) AS high,
               max(prcp) AS prcp
        FROM ({READINGS}) GROUP BY ALL)
    SELECT shop_id, sale_date, sales, transactions, min(low) AS min_temp, max(high) AS max_temp, sum(prcp) AS rain,
           (strftime(sale_date, '%m-%d') IN ({MONTH_DAYS}))::INT AS is_holiday
    FROM sold LEFT JOIN hours USING (station_id, sale_date)
    GROUP BY shop_id, sale_date, sales, transactions"""

NAME_VARIANTS = """
    SELECT item, lines, first(item) OVER (product ORDER BY lines DESC, first_line_no) AS usual_name,
           (sum(lines) OVER product)::BIGINT AS all_lines
    FROM (SELECT item, count(*) AS lines, min(line_no) AS first_line_no FROM till_lines GROUP BY item)
    WINDOW product AS (PARTITION BY lower(nfc_normalize(trim(item, ' '))))
    QUALIFY lines < all_lines"""
