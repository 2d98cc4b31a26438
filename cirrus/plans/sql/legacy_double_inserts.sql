WITH r AS (
    SELECT 'reading_history' AS source, min(id) AS kept_id, count(*)::BIGINT AS n_copies,
           list_sort(list(id))[2:] AS dropped_ids, city, fetched_at
    FROM reading_history
    GROUP BY city, country, latitude, longitude, temp_c, feels_like_c, humidity, wind_speed_kmh,
             wind_direction, weather_desc, visibility_km, pressure_mb, uv_index, fetched_at
    HAVING count(*) > 1
),
f AS (
    SELECT 'forecast_history' AS source, min(id) AS kept_id, count(*)::BIGINT AS n_copies,
           list_sort(list(id))[2:] AS dropped_ids, city, fetched_at
    FROM forecast_history
    GROUP BY city, forecast_date, max_temp_c, min_temp_c, avg_temp_c, avg_humidity, total_rain_mm,
             sunrise, sunset, fetched_at
    HAVING count(*) > 1
)
SELECT * FROM r UNION ALL SELECT * FROM f
