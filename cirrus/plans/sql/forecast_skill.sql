-- starts with shared/decoded_responses.sql
,
stored AS (SELECT payload_id, city, fetched_at, temp_c FROM judged WHERE reject IS NULL),
slots_typed AS (
    SELECT payload_id, city, forecast_date, (CASE WHEN regexp_full_match(json_extract_string(h, '$.time'), '[ \t\n\x0B\f\r]*[+-]?\d+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(h, '$.time'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END)::INTEGER AS hhmm,
           (CASE WHEN regexp_full_match(json_extract_string(h, '$.tempC'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(h, '$.tempC'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS forecast
    FROM (SELECT payload_id, city, forecast_date, unnest(slots) AS h FROM days WHERE reject IS NULL AND len(slots) > 0)
),
forecasts AS (
    SELECT f.city, f.forecast, s.temp_c AS now_c, s.fetched_at,
           f.forecast_date::TIMESTAMP + to_minutes((hhmm // 100 * 60 + hhmm % 100 - c.utc_offset_min)::BIGINT) AS instant
    FROM slots_typed f JOIN stored s USING (payload_id) JOIN cities c ON c.city = f.city
    WHERE f.forecast IS NOT NULL AND hhmm BETWEEN 0 AND 2359 AND hhmm % 100 < 60
),
observed AS (
    SELECT i.city, i.instant, s.temp_c AS observed
    FROM (SELECT DISTINCT city, instant FROM forecasts) i
    JOIN stored s ON s.city = i.city AND s.fetched_at BETWEEN i.instant - INTERVAL 90 MINUTE AND i.instant + INTERVAL 90 MINUTE
    QUALIFY row_number() OVER (PARTITION BY i.city, i.instant
        ORDER BY abs(epoch_us(i.instant) - epoch_us(s.fetched_at)), s.fetched_at, s.payload_id) = 1
)
SELECT ((epoch_us(instant) - epoch_us(fetched_at)) // 3600000000)::INTEGER AS lead_hours, count(*) AS n_pairs,
       avg(abs(forecast - observed)) AS forecast_mae, avg(abs(now_c - observed)) AS no_change_mae,
       1 - avg(abs(forecast - observed)) / nullif(avg(abs(now_c - observed)), 0) AS skill
FROM forecasts JOIN observed USING (city, instant)
WHERE instant > fetched_at + INTERVAL 90 MINUTE
GROUP BY ALL
