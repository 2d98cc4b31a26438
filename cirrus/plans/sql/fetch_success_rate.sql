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
per_run AS (SELECT run_id, count(*) AS requested, sum(any_2xx) AS succeeded FROM requests GROUP BY run_id),
per_payload AS (
    SELECT run_id, count(*) AS n_payloads, count(*) FILTER (WHERE attempt > 1) AS n_retries
    FROM payloads GROUP BY run_id
)
SELECT r.run_id, r.kind, r.fetched_at, coalesce(p.requested, 0)::BIGINT AS requested,
       coalesce(p.succeeded, 0)::BIGINT AS succeeded,
       (coalesce(p.requested, 0) - coalesce(p.succeeded, 0))::BIGINT AS failed,
       coalesce(q.n_payloads, 0)::BIGINT AS n_payloads, coalesce(q.n_retries, 0)::BIGINT AS n_retries,
       CASE WHEN coalesce(p.requested, 0) > 0 THEN p.succeeded / p.requested END AS success_rate
FROM runs r LEFT JOIN per_run p USING (run_id) LEFT JOIN per_payload q USING (run_id)
