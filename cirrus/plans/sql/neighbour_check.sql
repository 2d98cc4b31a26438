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
departures AS (
    SELECT r.id, r.city, r.fetched_at, r.temp_c, c.latitude, c.longitude,
           r.temp_c - avg(r.temp_c) OVER (PARTITION BY r.city) AS departure
    FROM (SELECT id, city, fetched_at, temp_c FROM clean) r JOIN cities c USING (city)
)
SELECT a.id, a.city, a.fetched_at, a.temp_c, a.departure, count(*) AS n_neighbours,
       median(b.departure) AS neighbour_departure, a.departure - median(b.departure) AS difference
FROM departures a JOIN departures b ON a.fetched_at = b.fetched_at AND a.city <> b.city
WHERE 2 * 6371.0 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 200
GROUP BY a.id, a.city, a.fetched_at, a.temp_c, a.departure
