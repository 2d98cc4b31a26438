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
daily AS (
    SELECT city, fetched_at::DATE AS date, count(*)::BIGINT AS n_readings, min(temp_c) AS min_temp_c,
           max(temp_c) AS max_temp_c, avg(temp_c) AS mean_temp_c, avg(humidity) AS mean_humidity,
           max(wind_speed_kmh) AS max_wind_kmh
    FROM clean GROUP BY city, fetched_at::DATE
),
days AS (
    SELECT d.*, c.country, c.province, date_trunc('month', d.date)::DATE AS month
    FROM daily d LEFT JOIN cities c USING (city)
)
SELECT month, CASE grouping_id(country, province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province'
       WHEN 3 THEN 'country' ELSE 'all' END AS level, country, province, city,
       count(DISTINCT city) AS n_cities, count(*) AS n_city_days, avg(mean_temp_c) AS mean_temp_c,
       min(min_temp_c) AS min_temp_c, max(max_temp_c) AS max_temp_c, avg(mean_humidity) AS mean_humidity
FROM days
GROUP BY GROUPING SETS ((month, country, province, city), (month, country, province), (month, country), (month))
