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
distinct_fc AS (
    SELECT min(id) AS id, city, forecast_date, max_temp_c, min_temp_c, avg_temp_c, avg_humidity,
           total_rain_mm, sunrise, sunset, fetched_at
    FROM typed_fc GROUP BY ALL
),
first_v AS (
    SELECT city, forecast_date, avg_temp_c FROM distinct_fc
    QUALIFY row_number() OVER (PARTITION BY city, forecast_date ORDER BY fetched_at, id) = 1
),
last_v AS (
    SELECT city, forecast_date, avg_temp_c FROM distinct_fc
    QUALIFY row_number() OVER (PARTITION BY city, forecast_date ORDER BY fetched_at DESC, id) = 1
),
spans AS (
    SELECT city, forecast_date, count(DISTINCT fetched_at)::BIGINT AS n_vintages,
           min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM distinct_fc GROUP BY city, forecast_date
)
SELECT s.city, s.forecast_date, s.n_vintages, s.first_fetched_at, s.last_fetched_at,
       f.avg_temp_c AS first_avg_temp_c, l.avg_temp_c AS last_avg_temp_c,
       l.avg_temp_c - f.avg_temp_c AS revision_c
FROM spans s
JOIN first_v f USING (city, forecast_date)
JOIN last_v l USING (city, forecast_date)
