"""Expected results of the till jobs, expressed as DuckDB SQL over views of the input tables."""

_SALE_TIME = r"""
    CASE WHEN regexp_full_match(date_time, '\d\d?-\d\d?-\d{4} \d\d?:\d\d?') AND date_time NOT LIKE '%-0000 %'
         THEN try_strptime(date_time, '%d-%m-%Y %H:%M') END"""

PARSED_LINES = f"SELECT *, {_SALE_TIME} AS sale_time FROM till_lines"

TIMESTAMPED_LINES = f"""
    SELECT * EXCLUDE (sale_time) REPLACE (sale_time AS date_time) FROM ({PARSED_LINES}) WHERE sale_time IS NOT NULL"""

_UPLOADS = """
    SELECT *,
           row_number() OVER (PARTITION BY shop_id, file_name ORDER BY landed_at DESC, file_id DESC) = 1 AS is_current
    FROM till_files"""

_FIELD_NAMES = ("transaction_no", "item", "date_time", "period_day", "weekday_weekend")
_CSV_LINE_PATTERN = (
    "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * len(_FIELD_NAMES)) + "$"
)
_UNQUOTED_FIELDS = ", ".join(
    rf"""nullif(replace(regexp_replace(regexp_extract(text, '{_CSV_LINE_PATTERN}', {group}), '^"(.*)"$', '\1'),
                        '""', '"'), '') AS {name}"""
    for group, name in enumerate(_FIELD_NAMES, 1)
)

_UPLOADED_LINES = rf"""
    WITH bodies AS (SELECT *, string_split_regex(body, '\r?\n') AS texts FROM ({_UPLOADS})),
    lines AS (
        SELECT file_id, shop_id, is_current, unnest(texts) AS text, generate_subscripts(texts, 1) AS n FROM bodies),
    fields AS (SELECT *, {_UNQUOTED_FIELDS} FROM lines WHERE n > 1 AND text <> '')
    SELECT *, {_SALE_TIME} AS sale_time,
           sale_time IS NOT NULL AND coalesce(regexp_full_match(transaction_no, '\d{{1,18}}'), true) AS is_good
    FROM fields"""

INGESTED_LINES = f"""
    SELECT file_id, n::INT AS file_line, shop_id, try_cast(transaction_no AS BIGINT) AS transaction_no, item,
           sale_time AS date_time, period_day, weekday_weekend
    FROM ({_UPLOADED_LINES}) WHERE is_current AND is_good"""

UPLOAD_AUDIT = f"""
    SELECT u.file_id, u.shop_id, u.file_name, u.is_current,
           count(*) FILTER (is_good) AS good_lines, count(*) FILTER (NOT is_good) AS bad_lines,
           min(sale_time) FILTER (is_good) AS first_sale, max(sale_time) FILTER (is_good) AS last_sale
    FROM ({_UPLOADS}) u LEFT JOIN ({_UPLOADED_LINES}) USING (file_id)
    GROUP BY ALL"""

UPLOADED_ITEM_DAYS = f"""
    SELECT shop_id, item, date_time::DATE AS sale_date, count(*) AS sales, max(date_time) AS last_sale
    FROM ({INGESTED_LINES}) WHERE item IS NOT NULL GROUP BY ALL"""

UPLOADED_DAILY_SALES = f"SELECT * EXCLUDE (last_sale) FROM ({UPLOADED_ITEM_DAYS})"

FAILED_CHECKS = f"""
    WITH lines AS ({PARSED_LINES})
    SELECT line_no, 'bad_time' AS reason, shop_id, date_time AS bad_value
    FROM lines WHERE date_time IS NOT NULL AND sale_time IS NULL
    UNION ALL SELECT line_no, 'no_time', shop_id, NULL FROM lines WHERE date_time IS NULL
    UNION ALL SELECT line_no, 'no_item', shop_id, NULL FROM lines WHERE item IS NULL
    UNION ALL SELECT line_no, 'no_transaction', shop_id, NULL FROM lines WHERE transaction_no IS NULL
    UNION ALL SELECT line_no, 'bad_day_kind', shop_id, weekday_weekend
              FROM lines WHERE coalesce(weekday_weekend, '') NOT IN ('weekday', 'weekend')
    UNION ALL SELECT line_no, 'unknown_shop', shop_id, NULL FROM lines ANTI JOIN shops USING (shop_id)"""

ARRIVAL_DELAYS = f"""
    WITH delays AS (
        SELECT shop_id, greatest(0, coalesce(date_diff('minute', date_time, max(date_time) OVER earlier), 0)) AS delay
        FROM ({TIMESTAMPED_LINES})
        WINDOW earlier AS (PARTITION BY shop_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT shop_id, count(*) AS lines, count(*) FILTER (delay > 0) AS late_lines,
           count(*) FILTER (delay > 1440) AS over_a_day, max(delay) AS max_delay_minutes
    FROM delays GROUP BY ALL"""

SHOP_PROFILES = f"""
    SELECT shop_id, count(*) AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
           count(DISTINCT item) AS distinct_items, min(sale_time) AS first_sale, max(sale_time) AS last_sale,
           count(DISTINCT sale_time::DATE) AS selling_days
    FROM ({PARSED_LINES}) GROUP BY ALL"""

FIRST_AND_LAST_LINES = """
    SELECT shop_id, side, row_number() OVER (PARTITION BY shop_id, side ORDER BY direction * line_no)::INT AS place,
           line_no, transaction_no, item, date_time, period_day, weekday_weekend
    FROM (SELECT *, unnest(['first', 'last']) AS side, unnest([1, -1]) AS direction FROM till_lines)
    QUALIFY place <= 5"""
