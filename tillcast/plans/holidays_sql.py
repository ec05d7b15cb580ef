"""DuckDB reference queries for the holiday jobs, run against views of the input tables."""

from tillcast.plans.weather_sql import NEWEST_FIRST, PARSED_RESPONSES

MONTH_DAYS = "SELECT strftime(holiday_date, '%m-%d') FROM holidays WHERE holiday_date IS NOT NULL"
_HOLIDAY_DATES = "SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL"

PUBLISHED_HOLIDAYS = f"""
    WITH newest AS (
        SELECT json_extract(document, '$.scotland.events[*]') AS events
        FROM ({PARSED_RESPONSES}) WHERE endpoint = 'calendar' AND document IS NOT NULL {NEWEST_FIRST} LIMIT 1)
    SELECT event_no, event ->> 'title' AS title, (event ->> 'date')::DATE AS holiday_date,
           nullif(event ->> 'notes', '') AS notes, (event ->> 'bunting')::BOOLEAN AS bunting
    FROM (SELECT generate_subscripts(events, 1)::INT AS event_no, unnest(events) AS event FROM newest)"""

MERGED_CALENDAR = f"""
    WITH published AS (SELECT * EXCLUDE (event_no) FROM ({PUBLISHED_HOLIDAYS}) WHERE holiday_date IS NOT NULL)
    SELECT *, 'published' AS origin FROM published
    UNION SELECT title, holiday_date, nullif(notes, ''), bunting, 'stored' FROM holidays
          WHERE holiday_date IS NOT NULL AND year(holiday_date) NOT IN (SELECT year(holiday_date) FROM published)"""

FLAGGED_DAYS = f"""
    SELECT *, (strftime(sale_date, '%m-%d') IN ({MONTH_DAYS}))::INT AS by_month_day,
           (sale_date IN ({_HOLIDAY_DATES}))::INT AS by_date
    FROM (SELECT shop_id, date_time::DATE AS sale_date, count(*) AS sales
          FROM sales_history WHERE date_time IS NOT NULL GROUP BY ALL)"""

ITEM_UPLIFT = f"""
    WITH sold AS (
        SELECT shop_id, item_id, date_time::DATE AS sale_date, count(*) AS sales
        FROM sales_history WHERE date_time IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL),
    offered AS (
        SELECT item_id, sale_date IN ({_HOLIDAY_DATES}) AS is_holiday, coalesce(sales, 0) AS sales
        FROM (SELECT DISTINCT shop_id, item_id FROM sold)
        JOIN (SELECT DISTINCT shop_id, sale_date FROM sold) USING (shop_id)
        LEFT JOIN sold USING (shop_id, item_id, sale_date))
    SELECT item_id, count(*) FILTER (is_holiday) AS holiday_days, count(*) FILTER (NOT is_holiday) AS other_days,
           sum(if(is_holiday, sales, 0))::BIGINT AS holiday_sales, sum(if(is_holiday, 0, sales))::BIGINT AS other_sales,
           holiday_sales / nullif(holiday_days, 0) / (nullif(other_sales, 0) / other_days) AS uplift
    FROM offered GROUP BY item_id"""
