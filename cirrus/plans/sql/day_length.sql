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
SELECT city, forecast_date, sunrise_min::INTEGER AS sunrise_min, sunset_min::INTEGER AS sunset_min,
       (sunset_min - sunrise_min)::INTEGER AS day_length_min
FROM (SELECT city, forecast_date, CASE WHEN regexp_full_match(sunrise, '(0[1-9]|1[0-2]):([0-5][0-9]) (AM|PM)')
            THEN ((CAST(substr(sunrise, 1, 2) AS INTEGER) % 12) + CASE WHEN substr(sunrise, 7, 2) = 'PM' THEN 12 ELSE 0 END) * 60
                 + CAST(substr(sunrise, 4, 2) AS INTEGER) END AS sunrise_min, CASE WHEN regexp_full_match(sunset, '(0[1-9]|1[0-2]):([0-5][0-9]) (AM|PM)')
            THEN ((CAST(substr(sunset, 1, 2) AS INTEGER) % 12) + CASE WHEN substr(sunset, 7, 2) = 'PM' THEN 12 ELSE 0 END) * 60
                 + CAST(substr(sunset, 4, 2) AS INTEGER) END AS sunset_min FROM deduped)
