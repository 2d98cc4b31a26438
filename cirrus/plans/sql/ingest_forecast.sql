-- starts with shared/decoded_responses.sql
SELECT payload_id, day_pos, city, fetched_at, forecast_date, max_temp_c, min_temp_c, avg_temp_c,
       avg_humidity, total_rain_mm, sunrise, sunset
FROM days WHERE reject IS NULL
