WITH readings AS (
    SELECT * REPLACE ((CASE WHEN fetched_at LIKE '%T%'
            THEN try_strptime(fetched_at, ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z'])
            ELSE try_strptime(fetched_at || '+00:00', '%Y-%m-%d %H:%M:%S%z') END AT TIME ZONE 'UTC') AS fetched_at)
    FROM reading_history
),
valid AS (
    SELECT * FROM readings
    WHERE temp_c BETWEEN -60 AND 65
      AND (humidity IS NULL OR humidity BETWEEN 0 AND 100)
      AND fetched_at IS NOT NULL
),
snapshot AS (
    SELECT id, city, country, latitude, longitude, temp_c, feels_like_c, humidity,
           wind_speed_kmh, weather_desc, fetched_at
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, id) = 1
),
clean AS (
    SELECT min(id) AS id, city, country, latitude, longitude, temp_c, feels_like_c, humidity,
           wind_speed_kmh, wind_direction, weather_desc, visibility_km, pressure_mb, uv_index,
           fetched_at
    FROM valid
    GROUP BY ALL
),
forecasts AS (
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
),
top AS (
    SELECT * FROM (
        SELECT (row_number() OVER (ORDER BY temp_c DESC, fetched_at DESC, id) - 1)::BIGINT AS pos, city
        FROM snapshot) WHERE pos < 5
),
first5 AS (
    SELECT * FROM (
        SELECT (row_number() OVER (ORDER BY fetched_at DESC, id) - 1)::BIGINT AS pos, city
        FROM snapshot) WHERE pos < 5
)
SELECT t.pos, d.city, d.forecast_date,
       (row_number() OVER (PARTITION BY d.city ORDER BY d.forecast_date) - 1)::BIGINT AS day_pos,
       d.avg_temp_c
FROM deduped d JOIN first5 t ON t.city = d.city
