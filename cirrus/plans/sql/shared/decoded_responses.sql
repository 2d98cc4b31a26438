WITH payloads AS (
    SELECT DISTINCT payload_id, run_id, city, fetched_at AT TIME ZONE 'UTC' AS fetched_at, attempt, status,
           landed_at AT TIME ZONE 'UTC' AS landed_at, body
    FROM responses
),
docs AS (
    SELECT *, CASE WHEN status BETWEEN 200 AND 299 AND city IS NOT NULL AND fetched_at IS NOT NULL
                    AND json_valid(body) AND NOT regexp_matches(body, '\bNaN\b|\bInfinity\b')
                   THEN body::JSON END AS doc
    FROM payloads
),
parts AS (
    SELECT *,
           json_type(doc, '$.current_condition') AS cc_t, json_type(doc, '$.nearest_area') AS na_t,
           json_type(doc, '$.weather') AS w_t,
           json_extract(doc, '$.current_condition[0]') AS cc, json_extract(doc, '$.nearest_area[0]') AS na,
           CASE WHEN json_type(doc, '$.weather') = 'ARRAY' THEN json_extract(doc, '$.weather[*]') END AS days
    FROM docs
),
classified AS (
    SELECT *,
        CASE
            WHEN status IS NULL OR status NOT BETWEEN 200 AND 299 THEN 'not_2xx'
            WHEN city IS NULL OR fetched_at IS NULL THEN 'missing_key'
            WHEN doc IS NULL OR json_type(doc) <> 'OBJECT'
                 OR ((json_type(doc, '$.current_condition') IS NOT NULL AND json_type(doc, '$.current_condition') NOT IN ('NULL', 'ARRAY')) OR (json_type(doc, '$.current_condition') = 'ARRAY' AND coalesce(list_bool_or(list_transform(json_extract(doc, '$.current_condition[*]'), lambda x: coalesce(json_type(x), 'NULL') <> 'OBJECT')), false))) OR ((json_type(doc, '$.nearest_area') IS NOT NULL AND json_type(doc, '$.nearest_area') NOT IN ('NULL', 'ARRAY')) OR (json_type(doc, '$.nearest_area') = 'ARRAY' AND coalesce(list_bool_or(list_transform(json_extract(doc, '$.nearest_area[*]'), lambda x: coalesce(json_type(x), 'NULL') <> 'OBJECT')), false)))
                 OR ((json_type(doc, '$.weather') IS NOT NULL AND json_type(doc, '$.weather') NOT IN ('NULL', 'ARRAY')) OR (json_type(doc, '$.weather') = 'ARRAY' AND coalesce(list_bool_or(list_transform(json_extract(doc, '$.weather[*]'), lambda x: coalesce(json_type(x), 'NULL') <> 'OBJECT')), false)))
                 OR coalesce(list_bool_or(list_transform(days, lambda d: ((json_type(d, '$.hourly') IS NOT NULL AND json_type(d, '$.hourly') NOT IN ('NULL', 'ARRAY')) OR (json_type(d, '$.hourly') = 'ARRAY' AND coalesce(list_bool_or(list_transform(json_extract(d, '$.hourly[*]'), lambda x: coalesce(json_type(x), 'NULL') <> 'OBJECT')), false)))
                                                             OR ((json_type(d, '$.astronomy') IS NOT NULL AND json_type(d, '$.astronomy') NOT IN ('NULL', 'ARRAY')) OR (json_type(d, '$.astronomy') = 'ARRAY' AND coalesce(list_bool_or(list_transform(json_extract(d, '$.astronomy[*]'), lambda x: coalesce(json_type(x), 'NULL') <> 'OBJECT')), false))))), false)
                 THEN 'bad_json'
            WHEN cc_t = 'NULL' OR (cc_t = 'ARRAY' AND json_array_length(doc, '$.current_condition') = 0)
                 OR na_t = 'NULL' OR (na_t = 'ARRAY' AND json_array_length(doc, '$.nearest_area') = 0)
                 OR coalesce((json_type(na, '$.country') IS NOT NULL AND (json_type(na, '$.country') <> 'ARRAY' OR json_array_length(na, '$.country') = 0 OR coalesce(list_bool_or(list_transform(json_extract(na, '$.country[*]'), lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))), false))), false)
                 OR coalesce((json_type(cc, '$.weatherDesc') IS NOT NULL AND (json_type(cc, '$.weatherDesc') <> 'ARRAY' OR json_array_length(cc, '$.weatherDesc') = 0 OR coalesce(list_bool_or(list_transform(json_extract(cc, '$.weatherDesc[*]'), lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))), false))), false)
                 THEN 'bad_shape'
            WHEN coalesce(json_exists(cc, '$.winddirDegree'), false)
                 AND NOT coalesce(regexp_full_match(json_extract_string(cc, '$.winddirDegree'), '[ \t\n\x0B\f\r]*[+-]?\d+[ \t\n\x0B\f\r]*'), false)
                 THEN 'bad_wind'
            ELSE 'ok'
        END AS outcome
    FROM parts
),
readings AS (
    SELECT payload_id, city,
        CASE WHEN coalesce(json_exists(na, '$.country'), false)
             THEN CASE WHEN coalesce(json_exists(json_extract(na, '$.country[0]'), '$.value'), false)
                       THEN json_extract_string(na, '$.country[0].value') ELSE 'IR' END
             ELSE 'IR' END AS country,
        CASE WHEN coalesce(json_exists(na, '$.latitude'), false) THEN (CASE WHEN regexp_full_match(json_extract_string(na, '$.latitude'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(na, '$.latitude'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) ELSE 0.0 END AS latitude,
        CASE WHEN coalesce(json_exists(na, '$.longitude'), false) THEN (CASE WHEN regexp_full_match(json_extract_string(na, '$.longitude'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(na, '$.longitude'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) ELSE 0.0 END AS longitude,
        (CASE WHEN regexp_full_match(json_extract_string(cc, '$.temp_C'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(cc, '$.temp_C'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS temp_c,
        (CASE WHEN regexp_full_match(json_extract_string(cc, '$.FeelsLikeC'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(cc, '$.FeelsLikeC'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS feels_like_c,
        (CASE WHEN regexp_full_match(json_extract_string(cc, '$.humidity'), '[ \t\n\x0B\f\r]*[+-]?\d+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(cc, '$.humidity'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END) AS humidity,
        (CASE WHEN regexp_full_match(json_extract_string(cc, '$.windspeedKmph'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(cc, '$.windspeedKmph'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS wind_speed_kmh,
        CASE WHEN coalesce(json_exists(cc, '$.winddirDegree'), false)
             THEN ['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'][((CAST(round((CASE WHEN regexp_full_match(json_extract_string(cc, '$.winddirDegree'), '[ \t\n\x0B\f\r]*[+-]?\d+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(cc, '$.winddirDegree'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END) / 22.5) AS BIGINT) % 16 + 16) % 16) + 1]
             ELSE 'N' END AS wind_direction,
        CASE WHEN coalesce(json_exists(cc, '$.weatherDesc'), false)
             THEN CASE WHEN coalesce(json_exists(json_extract(cc, '$.weatherDesc[0]'), '$.value'), false)
                       THEN json_extract_string(cc, '$.weatherDesc[0].value') ELSE '' END
             ELSE '' END AS weather_desc,
        (CASE WHEN regexp_full_match(json_extract_string(cc, '$.visibility'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(cc, '$.visibility'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS visibility_km,
        (CASE WHEN regexp_full_match(json_extract_string(cc, '$.pressure'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(cc, '$.pressure'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS pressure_mb,
        (CASE WHEN regexp_full_match(json_extract_string(cc, '$.uvIndex'), '[ \t\n\x0B\f\r]*[+-]?\d+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(cc, '$.uvIndex'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END) AS uv_index,
        fetched_at
    FROM classified WHERE outcome = 'ok'
),
judged AS (
    SELECT *, CASE WHEN temp_c IS NULL OR temp_c NOT BETWEEN -60 AND 65 THEN 'bad_temp'
                   WHEN humidity IS NOT NULL AND humidity NOT BETWEEN 0 AND 100 THEN 'bad_humidity' END AS reject
    FROM readings
),
day_rows AS (
    SELECT payload_id, run_id, city, fetched_at, unnest(days) AS d,
           unnest(generate_series(0, len(days) - 1)) AS day_pos
    FROM classified WHERE outcome = 'ok' AND days IS NOT NULL
),
day_slots AS (
    SELECT *, json_type(d, '$.hourly') AS hourly_t,
           CASE WHEN json_type(d, '$.hourly') = 'ARRAY' THEN json_extract(d, '$.hourly[*]') ELSE [] END AS slots,
           CASE WHEN regexp_full_match(json_extract_string(d, '$.date'), '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(json_extract_string(d, '$.date'), '%Y-%m-%d')::DATE END AS forecast_date
    FROM day_rows
),
days_typed AS (
    SELECT *,
        list_filter(list_transform(slots, lambda h: (CASE WHEN regexp_full_match(json_extract_string(h, '$.tempC'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(h, '$.tempC'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END)), lambda x: x IS NOT NULL) AS temps,
        list_filter(list_transform(slots, lambda h: (CASE WHEN regexp_full_match(json_extract_string(h, '$.humidity'), '[ \t\n\x0B\f\r]*[+-]?\d+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(h, '$.humidity'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END)), lambda x: x IS NOT NULL) AS hums,
        (hourly_t = 'ARRAY' AND len(slots) = 0)
        OR coalesce(list_bool_or(list_transform(slots, lambda h: (json_extract_string(h, '$.tempC') IS NOT NULL AND (CASE WHEN regexp_full_match(json_extract_string(h, '$.tempC'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(h, '$.tempC'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) IS NULL)
               OR (json_extract_string(h, '$.humidity') IS NOT NULL AND (CASE WHEN regexp_full_match(json_extract_string(h, '$.humidity'), '[ \t\n\x0B\f\r]*[+-]?\d+[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(h, '$.humidity'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END) IS NULL))), false) AS bad_hourly
    FROM day_slots
),
days AS (
    SELECT payload_id, run_id, day_pos::INTEGER AS day_pos, city, fetched_at, forecast_date,
        CASE WHEN bad_hourly THEN 'bad_hourly' WHEN forecast_date IS NULL THEN 'bad_date' END AS reject,
        (CASE WHEN regexp_full_match(json_extract_string(d, '$.maxtempC'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(d, '$.maxtempC'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS max_temp_c,
        (CASE WHEN regexp_full_match(json_extract_string(d, '$.mintempC'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(d, '$.mintempC'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS min_temp_c,
        CASE WHEN len(temps) > 0 THEN printf('%.1f', list_sum(temps) / len(temps))::DOUBLE END AS avg_temp_c,
        CASE WHEN len(hums) > 0 THEN round_even(list_sum(hums) / len(hums), 0)::BIGINT END AS avg_humidity,
        CASE WHEN coalesce(json_exists(slots[1], '$.precipMM'), false) THEN (CASE WHEN regexp_full_match(json_extract_string(slots[1], '$.precipMM'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(slots[1], '$.precipMM'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END)
             ELSE 0.0 END AS total_rain_mm,
        coalesce(list_sum(list_transform(slots, lambda h: coalesce((CASE WHEN regexp_full_match(json_extract_string(h, '$.precipMM'), '[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_replace(json_extract_string(h, '$.precipMM'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END), 0.0))), 0.0) AS rain_sum_mm,
        CASE WHEN coalesce(json_exists(json_extract(d, '$.astronomy[0]'), '$.sunrise'), false)
             THEN json_extract_string(d, '$.astronomy[0].sunrise') ELSE '' END AS sunrise,
        CASE WHEN coalesce(json_exists(json_extract(d, '$.astronomy[0]'), '$.sunset'), false)
             THEN json_extract_string(d, '$.astronomy[0].sunset') ELSE '' END AS sunset,
        slots
    FROM days_typed
),
rejects AS (
    SELECT payload_id, NULL::INTEGER AS day_pos, city, fetched_at, outcome AS reason, run_id
    FROM classified WHERE outcome IN ('missing_key', 'bad_json', 'bad_shape', 'bad_wind')
    UNION ALL
    SELECT j.payload_id, NULL::INTEGER, j.city, j.fetched_at, j.reject, c.run_id
    FROM judged j JOIN classified c USING (payload_id) WHERE j.reject IS NOT NULL
    UNION ALL
    SELECT payload_id, day_pos, city, fetched_at, reject, run_id FROM days WHERE reject IS NOT NULL
)
