-- starts with shared/decoded_responses.sql
,
stored AS (
    SELECT 'current' AS stored_table, fetched_at::DATE AS fetch_date,
           row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, payload_id) = 1 AS shown
    FROM judged WHERE reject IS NULL
    UNION ALL
    SELECT 'forecast', fetched_at::DATE,
           row_number() OVER (PARTITION BY city, forecast_date ORDER BY fetched_at, payload_id, day_pos) = 1
    FROM days WHERE reject IS NULL
)
SELECT stored_table, fetch_date, count(*) FILTER (shown) AS n_kept, count(*) FILTER (NOT shown) AS n_archived
FROM stored WHERE fetch_date < (SELECT max(fetch_date) FROM stored) - INTERVAL 30 DAY
GROUP BY stored_table, fetch_date
