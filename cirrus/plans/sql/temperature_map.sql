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
)
,
grid AS (
    SELECT (i + 0.5) * 0.5 - 90 AS lat, (j + 0.5) * 0.5 - 180 AS lon
    FROM range(360) a(i), range(720) b(j)
),
near AS (
    SELECT g.lat, g.lon, s.temp_c,
           2 * 6371.0 * asin(sqrt(least(1, pow(sin(radians(c.latitude - g.lat) / 2), 2)
               + cos(radians(g.lat)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - g.lon) / 2), 2)))) AS km
    FROM snapshot s JOIN cities c USING (city) JOIN grid g ON g.lat BETWEEN c.latitude - 2 AND c.latitude + 2
    WHERE c.latitude BETWEEN -90 AND 90 AND c.longitude BETWEEN -180 AND 180
)
SELECT lat::DOUBLE AS lat, lon::DOUBLE AS lon, count(*) AS n_cities, min(km) AS nearest_km,
       coalesce(avg(temp_c) FILTER (km < 0.001), sum(temp_c / (km * km)) / sum(1 / (km * km))) AS temp_c
FROM near WHERE km <= 200 GROUP BY lat, lon
