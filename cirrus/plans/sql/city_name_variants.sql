WITH runs AS (
    SELECT run_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, kind, target_city,
           finished_at AT TIME ZONE 'UTC' AS finished_at
    FROM crawl_runs
),
listed AS (
    SELECT city, active_from AT TIME ZONE 'UTC' AS active_from,
           active_to AT TIME ZONE 'UTC' AS active_to
    FROM cities
),
manifest AS (
    SELECT r.run_id, c.city, r.fetched_at, r.kind, r.finished_at
    FROM runs r JOIN listed c
      ON r.kind = 'sweep' AND c.active_from <= r.fetched_at
     AND (c.active_to IS NULL OR r.fetched_at < c.active_to)
    UNION ALL
    SELECT run_id, target_city, fetched_at, kind, finished_at
    FROM runs WHERE kind = 'refresh' AND target_city IS NOT NULL
),
payloads AS (
    SELECT DISTINCT payload_id, run_id, city, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           attempt, status, landed_at AT TIME ZONE 'UTC' AS landed_at
    FROM responses
),
outcomes AS (
    SELECT run_id, city, count(*) AS attempts,
           max(CASE WHEN status BETWEEN 200 AND 299 THEN 1 ELSE 0 END) AS any_2xx
    FROM payloads GROUP BY run_id, city
),
last_status AS (
    SELECT p.run_id, p.city, p.status AS last_status
    FROM payloads p
    QUALIFY row_number() OVER (PARTITION BY p.run_id, p.city ORDER BY p.attempt DESC, p.payload_id DESC) = 1
),
requests AS (
    SELECT m.*, coalesce(o.attempts, 0) AS attempts, coalesce(o.any_2xx, 0) AS any_2xx,
           l.last_status
    FROM manifest m
    LEFT JOIN outcomes o ON o.run_id = m.run_id AND o.city = m.city
    LEFT JOIN last_status l ON l.run_id = m.run_id AND l.city = m.city
)
,
resp AS (SELECT city AS variant, count(*)::BIGINT AS n_responses FROM payloads WHERE city IS NOT NULL GROUP BY city),
targets AS (SELECT target_city AS variant, count(*)::BIGINT AS n_runs FROM runs WHERE target_city IS NOT NULL GROUP BY target_city),
candidates AS (
    SELECT coalesce(r.variant, t.variant) AS variant, coalesce(r.n_responses, 0) AS n_responses,
           coalesce(t.n_runs, 0) AS n_runs
    FROM resp r FULL OUTER JOIN targets t ON r.variant = t.variant
)
SELECT c.variant, l.city, c.n_responses::BIGINT AS n_responses, c.n_runs::BIGINT AS n_runs
FROM candidates c
JOIN cities l ON lower(regexp_replace(c.variant, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
               = lower(regexp_replace(l.city, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
WHERE c.variant NOT IN (SELECT city FROM cities WHERE city IS NOT NULL)
