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
clean AS (
    SELECT min(id) AS id, city, country, latitude, longitude, temp_c, feels_like_c, humidity,
           wind_speed_kmh, wind_direction, weather_desc, visibility_km, pressure_mb, uv_index,
           fetched_at
    FROM valid
    GROUP BY ALL
),
stats AS (
    SELECT city, avg(humidity) AS city_mean, stddev_pop(humidity) AS city_std FROM clean GROUP BY city
)
SELECT c.id, c.city, c.fetched_at, c.humidity, s.city_mean, s.city_std,
       (c.humidity - s.city_mean) / s.city_std AS z
FROM clean c JOIN stats s USING (city)
WHERE s.city_std > 0 AND abs(c.humidity - s.city_mean) > 2 * s.city_std
