-- starts with shared/decoded_responses.sql
SELECT payload_id, city, country, latitude, longitude, temp_c, feels_like_c, humidity, wind_speed_kmh, wind_direction, weather_desc, visibility_km, pressure_mb, uv_index, fetched_at FROM readings
