-- starts with shared/decoded_responses.sql
SELECT fetched_at::DATE AS date, reason, count(*)::BIGINT AS n_rows,
       count(DISTINCT payload_id)::BIGINT AS n_payloads, count(DISTINCT city)::BIGINT AS n_cities
FROM rejects GROUP BY fetched_at::DATE, reason
