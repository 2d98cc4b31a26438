-- starts with shared/decoded_responses.sql
,
names AS (
    SELECT city AS variant, sum(r)::BIGINT AS n_readings, sum(f)::BIGINT AS n_forecast_days
    FROM (SELECT city, 1 AS r, 0 AS f FROM judged WHERE reject IS NULL
          UNION ALL SELECT city, 0, 1 FROM days WHERE reject IS NULL)
    WHERE city NOT IN (SELECT city FROM cities WHERE city IS NOT NULL)
    GROUP BY city
)
SELECT variant, min(l.city) AS city, n_readings, n_forecast_days
FROM names JOIN (SELECT DISTINCT city FROM cities) l
  ON lower(regexp_replace(names.variant, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
   = lower(regexp_replace(l.city, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
GROUP BY variant, n_readings, n_forecast_days HAVING count(*) = 1
