-- starts with shared/decoded_responses.sql
,
per_run AS (
    SELECT run_id, count(*)::BIGINT AS n_payloads,
           count(*) FILTER (WHERE status BETWEEN 200 AND 299)::BIGINT AS n_2xx
    FROM classified GROUP BY run_id
),
stored AS (SELECT c.run_id, count(*) AS n FROM judged j JOIN classified c USING (payload_id) WHERE j.reject IS NULL GROUP BY c.run_id),
stored_days AS (SELECT run_id, count(*) AS n FROM days WHERE reject IS NULL GROUP BY run_id),
rejected AS (SELECT run_id, count(*) AS n FROM rejects GROUP BY run_id)
SELECT p.run_id, p.n_payloads, p.n_2xx, coalesce(s.n, 0)::BIGINT AS n_readings,
       coalesce(d.n, 0)::BIGINT AS n_forecast_days, coalesce(r.n, 0)::BIGINT AS n_rejects
FROM per_run p LEFT JOIN stored s USING (run_id) LEFT JOIN stored_days d USING (run_id)
LEFT JOIN rejected r USING (run_id)
