"""Expected streaming output once all input is processed, as DuckDB SQL over views of the input tables.

The fact, upload and next-day feature streams converge to the results of their batch jobs, so they reuse that SQL.
"""

from tillcast.plans.samples_sql import SHOP_BINS
from tillcast.plans.tills_sql import TIMESTAMPED_LINES
from tillcast.plans.weather_sql import RESPONSE_RECORDS
from tillcast.schemas import FACT_MEASURES

TEN_MINUTE_SALES = f"WITH sales_history AS ({TIMESTAMPED_LINES}) {SHOP_BINS}"

RECEIPTS = f"""
    SELECT shop_id, transaction_no, min(date_time) AS opened_at, max(date_time) AS closed_at,
           list(item ORDER BY line_no) AS item_names
    FROM ({TIMESTAMPED_LINES}) WHERE transaction_no IS NOT NULL AND item IS NOT NULL GROUP BY ALL"""

LATEST_WEATHER = f"""
    SELECT station_id, response_id, obs_time, {", ".join(FACT_MEASURES)}
    FROM ({RESPONSE_RECORDS}) WHERE station_id IS NOT NULL AND obs_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY obs_time DESC, fetched_at DESC, response_id DESC, record_no DESC) = 1"""
