WITH landed AS (
    SELECT DISTINCT r.payload_id, r.run_id, r.city, r.landed_at, s.fetched_at AS started_at
    FROM responses r JOIN crawl_runs s USING (run_id) WHERE s.kind = 'sweep'
),
times AS (
    SELECT run_id, count(*) AS n_payloads, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
           median(epoch_us(landed_at) - epoch_us(started_at)) / 1e6 AS median_delay_s
    FROM landed GROUP BY run_id
),
slowest AS (
    SELECT run_id, list(city ORDER BY last_at DESC, city)[:3] AS slowest_cities
    FROM (SELECT run_id, city, max(landed_at) AS last_at FROM landed WHERE city IS NOT NULL GROUP BY run_id, city)
    GROUP BY run_id
)
SELECT s.run_id, s.node, s.fetched_at, coalesce(t.n_payloads, 0) AS n_payloads, t.first_landed_at, t.last_landed_at,
       (epoch_us(t.last_landed_at) - epoch_us(t.first_landed_at)) / 1e6 AS spread_s, t.median_delay_s,
       coalesce(l.slowest_cities, []::VARCHAR[]) AS slowest_cities
FROM crawl_runs s LEFT JOIN times t USING (run_id) LEFT JOIN slowest l USING (run_id)
WHERE s.kind = 'sweep'
