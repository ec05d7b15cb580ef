"""DuckDB reference queries for the exact reports, run against views of the input tables."""

from tillcast.plans.features_sql import (
    DAILY_TRAINING_TABLE,
    HAS_CONTEXT,
    ITEM_DAYS,
    ITEM_SALES,
)
from tillcast.plans.samples_sql import SHOP_BINS, SHOP_DAYS
from tillcast.schemas import FACT_MEASURES

SALES_BY_GRAIN = f"""
    SELECT 'item_time' AS grain, shop_id, item_id, date_time AS period_start, count(*) AS sales
    FROM ({ITEM_SALES}) GROUP BY ALL
    UNION ALL SELECT 'item_day', shop_id, item_id, sale_date, sales FROM ({ITEM_DAYS})
    UNION ALL SELECT 'shop_10min', shop_id, NULL, bin_start, sales FROM ({SHOP_BINS})
    UNION ALL SELECT 'shop_day', shop_id, NULL, sale_date, sales FROM ({SHOP_DAYS})"""

WEATHER_CORRELATIONS = f"""
    WITH hours AS (
        SELECT shop_id, count(*) AS sales, unnest({list(FACT_MEASURES)}) AS measure,
               unnest([{", ".join(f"max({name}) FILTER (NOT isnan({name}))" for name in FACT_MEASURES)}]) AS value
        FROM sales_history WHERE date_time IS NOT NULL GROUP BY shop_id, date_trunc('hour', date_time))
    SELECT shop_id, measure, count(value) AS hours,
           CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT sales) FILTER (value IS NOT NULL) > 1
                THEN corr(value, sales) END AS correlation
    FROM hours GROUP BY shop_id, measure"""

WEEKLY_PROFILE = """
    WITH hours AS (
        SELECT shop_id, date_time::DATE AS sale_date, (isodow(date_time) - 1)::INT AS weekday,
               hour(date_time)::INT AS hour, count(*) AS n
        FROM sales_history WHERE date_time IS NOT NULL GROUP BY ALL),
    open_days AS (SELECT shop_id, weekday, count(DISTINCT sale_date) AS trading_days FROM hours GROUP BY ALL)
    SELECT shop_id, weekday, hour, sum(n)::BIGINT AS sales, trading_days, sum(n) / trading_days AS mean_sales,
           max(n) AS peak_sales, first(sale_date ORDER BY n DESC, sale_date) AS peak_date
    FROM hours JOIN open_days USING (shop_id, weekday) GROUP BY shop_id, weekday, hour, trading_days"""

MONTHLY_BEST_SELLERS = f"""
    SELECT shop_id, month_start, row_number() OVER (shop_month ORDER BY sales DESC, item_id)::INT AS place,
           item_id, item, sales, sales / sum(sales) OVER shop_month AS share
    FROM (SELECT shop_id, date_trunc('month', date_time)::DATE AS month_start, item_id, count(*) AS sales
          FROM ({ITEM_SALES}) GROUP BY ALL)
    LEFT JOIN item_dictionary USING (item_id)
    WINDOW shop_month AS (PARTITION BY shop_id, month_start) QUALIFY place <= 10"""

BASELINE_ERRORS = f"""
    WITH misses AS (
        SELECT shop_id, unnest(['lag_1', 'lag_7', 'roll_mean_3', 'roll_mean_7']) AS baseline,
               unnest([lag_1, lag_7, roll_mean_3, roll_mean_7]) - sales AS miss
        FROM ({DAILY_TRAINING_TABLE}) WHERE split = 'test')
    SELECT baseline, shop_id, count(*) AS test_rows, avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(mse) AS rmse
    FROM misses GROUP BY GROUPING SETS ((baseline, shop_id), (baseline))"""

BASKETS_WITH_CONTEXT = f"""
    SELECT min(line_no) AS first_line_no, shop_id, transaction_id, date_time, weekday_weekend,
           {", ".join(FACT_MEASURES)}, is_holiday, list(item_id ORDER BY line_no) AS item_ids
    FROM sales_history
    WHERE date_time IS NOT NULL AND {HAS_CONTEXT}
    GROUP BY ALL"""

_BASKET_CTES = """
    members AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY shop_id, transaction_id) AS basket, item_id
        FROM sales_history WHERE transaction_id IS NOT NULL AND item_id IS NOT NULL),
    total AS (SELECT max(basket) FROM members)"""

ITEM_PAIRS = f"""
    WITH {_BASKET_CTES}, counted AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets FROM members)
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS together, a.baskets AS baskets_a,
           b.baskets AS baskets_b, together / a.baskets AS confidence, confidence * (FROM total) / b.baskets AS lift
    FROM counted a JOIN counted b ON a.basket = b.basket AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.baskets, b.baskets"""

# Apriori pruning: an itemset is frequent only if its prefix is, so each step extends the previous frequent itemsets.
FREQUENT_ITEMSETS = f"""
    WITH RECURSIVE {_BASKET_CTES},
    occurrences AS (
        SELECT DISTINCT basket, []::BIGINT[] AS item_ids FROM members
        UNION ALL
        SELECT basket, list_append(item_ids, item_id) FROM occurrences JOIN members USING (basket)
        WHERE coalesce(item_id > item_ids[-1], true)
        QUALIFY 1000 * count(*) OVER (PARTITION BY item_ids, item_id) >= (FROM total))
    SELECT item_ids, len(item_ids)::INT AS set_size, count(*) AS baskets, count(*) / (FROM total) AS support
    FROM occurrences WHERE len(item_ids) > 0 GROUP BY item_ids"""

DAYS_WITHOUT_SALES = """
    WITH traded AS (
        SELECT DISTINCT shop_id, date_time::DATE AS day, 1 AS sold FROM sales_history WHERE date_time IS NOT NULL),
    calendar AS (
        SELECT shop_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM traded GROUP BY shop_id)
    SELECT shop_id, day AS silent_date, (isodow(day) - 1)::INT AS weekday,
           avg(coalesce(sold, 0)) OVER (PARTITION BY shop_id, isodow(day)) AS open_share,
           CASE WHEN open_share < 0.5 THEN 'usually_closed'
                WHEN day IN (SELECT holiday_date FROM holidays) THEN 'holiday' ELSE 'unexplained' END AS reason
    FROM calendar LEFT JOIN traded USING (shop_id, day)
    QUALIFY sold IS NULL"""
