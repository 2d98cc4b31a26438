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
vintages AS (
    SELECT city, forecast_date, fetched_at, avg_temp_c FROM typed_fc
    QUALIFY row_number() OVER (PARTITION BY city, forecast_date, fetched_at ORDER BY id) = 1
)
SELECT city, forecast_date, count(*) AS n_vintages, list(fetched_at ORDER BY fetched_at) AS fetched_at,
       list(forecast_date - fetched_at::DATE ORDER BY fetched_at) AS lead_days,
       list(avg_temp_c ORDER BY fetched_at) AS avg_temp_c
FROM vintages GROUP BY city, forecast_date
