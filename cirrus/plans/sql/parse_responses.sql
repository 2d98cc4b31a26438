-- starts with shared/decoded_responses.sql
SELECT payload_id, run_id, city, fetched_at, status, outcome FROM classified
