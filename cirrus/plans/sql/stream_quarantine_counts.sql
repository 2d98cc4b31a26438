-- starts with shared/decoded_responses.sql
SELECT date_trunc('hour', fetched_at) AS window_start, reason, count(*)::BIGINT AS n_rows,
       count(DISTINCT payload_id)::BIGINT AS n_payloads
FROM rejects WHERE fetched_at IS NOT NULL GROUP BY ALL
