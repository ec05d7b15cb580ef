"""Expected results of the weather jobs, expressed as DuckDB SQL over views of the input tables."""

from tillcast.schemas import WEATHER_MEASURES

MEASURE_COLUMNS = ", ".join(WEATHER_MEASURES)
NEWEST_FIRST = "ORDER BY fetched_at DESC, response_id DESC"

PARSED_RESPONSES = r"""
    SELECT *, CASE WHEN status_code = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
                   THEN body END AS document
    FROM responses"""

_NAN_TO_NULL_COLUMNS = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in WEATHER_MEASURES
)
READINGS = f"SELECT station_id, obs_time, {_NAN_TO_NULL_COLUMNS} FROM weather_hourly"

STATION_CHOICES = f"""
    WITH newest AS (
        SELECT shop_id, response_id, coalesce(json_array_length(document, '$.data'), 0)::INT AS candidates,
               document ->> '$.data[1].id' AS station_id
        FROM ({PARSED_RESPONSES}) WHERE endpoint = 'nearby' AND document IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY shop_id {NEWEST_FIRST}) = 1)
    SELECT shop_id, response_id, candidates, newest.station_id,
           CASE WHEN candidates >= 2 THEN 'chosen' WHEN candidates < 2 THEN 'too_few' ELSE 'no_reply' END AS outcome
    FROM shops LEFT JOIN newest USING (shop_id)"""

NEAREST_STATIONS = """
    WITH distances AS (
        SELECT a.shop_id, b.station_id,
               2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
                   + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
               AS distance_km
        FROM shops a JOIN stations b
          ON greatest(abs(a.lat), abs(b.lat)) <= 90 AND greatest(abs(a.lon), abs(b.lon)) <= 180
        WHERE a.lat + a.lon + b.lat + b.lon IS NOT NULL)
    SELECT shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY distance_km, station_id)::INT AS place,
           station_id, distance_km, place = 2 AS is_chosen
    FROM distances QUALIFY place <= 5"""

_CHUNKS = """
    SELECT station_id, (skipped // 30 + 1)::INT AS chunk_no, fetch_from + skipped::INT AS start_date,
           least(start_date + 29, fetch_to) AS end_date
    FROM (SELECT *, unnest(generate_series(0, fetch_to - fetch_from, 30)) AS skipped
          FROM stations WHERE fetch_from <= fetch_to)"""

PLANNED_CHUNKS = f"""
    SELECT station_id, chunk_no, c.start_date::VARCHAR AS start_date, c.end_date::VARCHAR AS end_date,
           (c.end_date - c.start_date + 1)::INT AS days
    FROM ({_CHUNKS}) c"""

HOURLY_RESPONSES = f"SELECT * FROM ({PARSED_RESPONSES}) WHERE endpoint = 'hourly'"

PENDING_CHUNKS = f"""
    SELECT station_id, chunk_no, start_date, end_date, count(response_id) AS attempts,
           first(status_code {NEWEST_FIRST}) AS last_status
    FROM ({_CHUNKS}) LEFT JOIN ({HOURLY_RESPONSES}) USING (station_id, chunk_no)
    GROUP BY ALL HAVING count(document) = 0"""

RESPONSE_AUDIT = f"""
    SELECT response_id, station_id, chunk_no,
           row_number() OVER (PARTITION BY station_id, chunk_no ORDER BY fetched_at, response_id)::INT AS attempt,
           status_code,
           CASE WHEN status_code <> 200 THEN 'failed' WHEN document IS NULL THEN 'malformed'
                WHEN records = 0 THEN 'empty' ELSE 'ok' END AS outcome,
           records
    FROM (SELECT *, coalesce(json_array_length(document, '$.data'), 0)::INT AS records FROM ({HOURLY_RESPONSES}))"""

RESPONSE_RECORDS = f"""
    WITH arrays AS (SELECT *, json_extract(document, '$.data[*]') AS entries FROM ({HOURLY_RESPONSES})),
    records AS (
        SELECT response_id, fetched_at, station_id, chunk_no, generate_subscripts(entries, 1)::INT AS record_no,
               unnest(entries) AS entry
        FROM arrays)
    SELECT * EXCLUDE (entry), (entry ->> 'time')::TIMESTAMP AS obs_time,
           {", ".join(f"(entry ->> '{name.removesuffix('_c')}')::DOUBLE AS {name}" for name in WEATHER_MEASURES)}
    FROM records"""

FETCHED_WEATHER = f"""
    SELECT station_id, chunk_no, record_no, obs_time, {MEASURE_COLUMNS}
    FROM ({RESPONSE_RECORDS})
    WHERE response_id IN (
        SELECT first(response_id {NEWEST_FIRST}) FROM ({HOURLY_RESPONSES})
        WHERE document IS NOT NULL AND station_id IS NOT NULL AND chunk_no IS NOT NULL
        GROUP BY station_id, chunk_no)"""

MERGED_WEATHER = f"""
    WITH stored AS ({READINGS}),
    fetched AS (SELECT station_id, obs_time, {MEASURE_COLUMNS} FROM ({FETCHED_WEATHER}) WHERE obs_time IS NOT NULL)
    SELECT *, 'kept' AS origin FROM stored ANTI JOIN fetched USING (station_id, obs_time)
    UNION SELECT *, 'updated' FROM fetched SEMI JOIN stored USING (station_id, obs_time)
    UNION SELECT *, 'inserted' FROM fetched ANTI JOIN stored USING (station_id, obs_time)"""

HOURLY_GAPS = """
    WITH covered AS (SELECT DISTINCT station_id, date_trunc('hour', obs_time) AS hour FROM weather_hourly),
    spanned AS (
        SELECT station_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
        FROM covered GROUP BY station_id),
    missing AS (
        SELECT *, hour - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY hour)) AS run
        FROM spanned ANTI JOIN covered USING (station_id, hour))
    SELECT station_id, min(hour) AS gap_start, max(hour) AS gap_end, count(*) AS hours
    FROM missing GROUP BY station_id, run"""
