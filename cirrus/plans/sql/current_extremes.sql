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
picks AS (
    SELECT 'hottest' AS kpi, city, temp_c::DOUBLE AS value,
           row_number() OVER (ORDER BY temp_c DESC, fetched_at DESC, id) AS rn
    FROM snapshot WHERE temp_c IS NOT NULL
    UNION ALL
    SELECT 'coolest', city, temp_c::DOUBLE, row_number() OVER (ORDER BY temp_c ASC, fetched_at DESC, id)
    FROM snapshot WHERE temp_c IS NOT NULL
    UNION ALL
    SELECT 'moistest', city, humidity::DOUBLE, row_number() OVER (ORDER BY humidity DESC, fetched_at DESC, id)
    FROM snapshot WHERE humidity IS NOT NULL
    UNION ALL
    SELECT 'windiest', city, wind_speed_kmh::DOUBLE,
           row_number() OVER (ORDER BY wind_speed_kmh DESC, fetched_at DESC, id)
    FROM snapshot WHERE wind_speed_kmh IS NOT NULL
),
extremes AS (
    SELECT k.kpi, p.city, p.value
    FROM (VALUES ('hottest'), ('coolest'), ('moistest'), ('windiest')) AS k(kpi)
    LEFT JOIN picks p ON p.kpi = k.kpi AND p.rn = 1
)
SELECT kpi, city, value FROM extremes
