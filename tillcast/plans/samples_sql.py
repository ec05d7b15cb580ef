"""DuckDB reference queries for the sample and split jobs, run against views of the input tables."""

SHOP_BINS = """
    SELECT shop_id, time_bucket(INTERVAL 10 MINUTE, date_time) AS bin_start, count(*) AS sales
    FROM sales_history WHERE date_time IS NOT NULL GROUP BY ALL"""

SHOP_DAYS = """
    SELECT shop_id, date_time::DATE AS sale_date, count(*) AS sales
    FROM sales_history WHERE date_time IS NOT NULL GROUP BY ALL"""

_INTRADAY_WINDOWS = f"""
    SELECT shop_id, bin_start AS first_bin, row_number() OVER ahead - 1 AS sample_no,
           list(sales::FLOAT) OVER ahead AS counts, list(bin_start) OVER ahead AS bins
    FROM ({SHOP_BINS})
    WINDOW ahead AS (PARTITION BY shop_id ORDER BY bin_start ROWS BETWEEN CURRENT ROW AND 15 FOLLOWING)
    QUALIFY len(counts) = 16"""

INTRADAY_SAMPLES = f"SELECT shop_id, first_bin, sample_no, counts[1:12] AS x, counts[13:15] AS y FROM ({_INTRADAY_WINDOWS})"

DAILY_SAMPLES = f"""
    WITH spans AS (
        SELECT shop_id, sale_date AS first_date, max(sale_date) OVER ahead AS target_date,
               row_number() OVER ahead - 1 AS sample_no, list(sales::FLOAT) OVER ahead AS counts
        FROM ({SHOP_DAYS})
        WINDOW ahead AS (PARTITION BY shop_id ORDER BY sale_date ROWS BETWEEN CURRENT ROW AND 30 FOLLOWING))
    SELECT * EXCLUDE (counts), counts[1:30] AS x, counts[31:31] AS y FROM spans WHERE len(counts) = 31"""

SAMPLES_SPLIT_BY_TIME = f"""
    WITH samples AS (
        SELECT shop_id, first_bin, bins[13] AS target_start, bins[15] AS target_end FROM ({_INTRADAY_WINDOWS})),
    cutoff AS (
        SELECT target_start FROM samples
        QUALIFY row_number() OVER (ORDER BY target_start) - 1 = count(*) OVER () * 4 // 5)
    SELECT *, CASE WHEN target_start >= (FROM cutoff) THEN 'valid' WHEN target_end < (FROM cutoff) THEN 'train'
                   ELSE 'gap' END AS split
    FROM samples"""

LINES_IN_TIME_ORDER = """
    SELECT line_no, date_time,
           row_number() OVER (ORDER BY date_time NULLS LAST, item_id NULLS LAST, line_no) - 1 AS row_position,
           if(row_position < count(*) OVER () * 4 // 5, 'train', 'valid') AS split
    FROM sales_history"""
