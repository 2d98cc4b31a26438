-- starts with shared/decoded_responses.sql
SELECT run_id, count(*)::BIGINT AS n_payloads,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299)::BIGINT AS n_2xx,
       count(DISTINCT city) FILTER (WHERE status BETWEEN 200 AND 299)::BIGINT AS n_cities_ok,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM payloads GROUP BY run_id
