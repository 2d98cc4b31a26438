SELECT payload_id, count(*)::BIGINT AS n_copies, any_value(run_id) AS run_id, any_value(city) AS city,
       any_value(status) AS status, any_value(landed_at AT TIME ZONE 'UTC') AS landed_at
FROM responses GROUP BY payload_id HAVING count(*) > 1
