-- starts with shared/decoded_responses.sql
SELECT payload_id, day_pos, city, fetched_at, reason FROM rejects
