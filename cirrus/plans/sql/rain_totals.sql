-- starts with shared/decoded_responses.sql
SELECT payload_id, day_pos, city, forecast_date, total_rain_mm AS rain_first_mm, rain_sum_mm
FROM days WHERE reject IS NULL
