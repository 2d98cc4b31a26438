WITH forecasts AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(forecast_date, '\d{4}-\d{2}-\d{2}')
             THEN try_strptime(forecast_date, '%Y-%m-%d')::DATE END AS forecast_date,
        (CASE WHEN fetched_at LIKE '%T%'
            THEN try_strptime(fetched_at, ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])
            ELSE try_strptime(fetched_at || '+00:00', '%Y-%m-%d %H:%M:%S%z') END AT TIME ZONE 'UTC') AS fetched_at)
    FROM forecast_history
),
typed_fc AS (
    SELECT * FROM forecasts WHERE forecast_date IS NOT NULL AND fetched_at IS NOT NULL
),
deduped AS (
    SELECT city, forecast_date, max_temp_c, min_temp_c, avg_temp_c, avg_humidity,
           total_rain_mm, sunrise, sunset, fetched_at, id
    FROM typed_fc
    QUALIFY row_number() OVER (PARTITION BY city, forecast_date ORDER BY fetched_at, id) = 1
)
,
hot AS (
    SELECT city, forecast_date, max_temp_c,
           forecast_date - CAST(row_number() OVER (PARTITION BY city ORDER BY forecast_date) AS INTEGER) AS run_key
    FROM deduped WHERE max_temp_c >= 35
)
SELECT city, min(forecast_date) AS start_date, max(forecast_date) AS end_date, count(*)::BIGINT AS n_days,
       max(max_temp_c) AS peak_max_temp_c
FROM hot GROUP BY city, run_key HAVING count(*) >= 2
