-- starts with shared/decoded_responses.sql
,
slot_rows AS (
    SELECT payload_id, day_pos, city, forecast_date, unnest(slots) AS h,
           unnest(generate_series(0, len(slots) - 1)) AS slot
    FROM days WHERE reject IS NULL AND len(slots) > 0
),
hourly AS (
    SELECT payload_id, day_pos, slot::INTEGER AS slot, city, forecast_date,
           (CASE WHEN regexp_full_match(json_extract_string(h, '$.time'), '[ \t\n\x0B\f\r]*[+-]?\d+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(h, '$.time'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END)::INTEGER AS time_hhmm, (CASE WHEN regexp_full_match(json_extract_string(h, '$.tempC'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(h, '$.tempC'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS temp_c,
           (CASE WHEN regexp_full_match(json_extract_string(h, '$.humidity'), '[ \t\n\x0B\f\r]*[+-]?\d+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(h, '$.humidity'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END) AS humidity, (CASE WHEN regexp_full_match(json_extract_string(h, '$.precipMM'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(h, '$.precipMM'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS precip_mm,
           (CASE WHEN regexp_full_match(json_extract_string(h, '$.chanceofrain'), '[ \t\n\x0B\f\r]*[+-]?\d+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(h, '$.chanceofrain'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END) AS chance_of_rain
    FROM slot_rows
)
SELECT * FROM hourly
