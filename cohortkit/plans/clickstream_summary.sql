-- Per canonical state: occurrences, sessions containing it, start and end shares, with session totals.
WITH sessions AS (
-- @include clickstream_sessions
), tot AS (
    SELECT count(*) AS n, avg(n_events) AS mean_length FROM sessions
), ex AS (
    SELECT session_key, len(pages) AS len, unnest(pages) AS state, unnest(range(1, len(pages) + 1)) AS i FROM sessions
), per AS (
    SELECT state, count(*) AS n_occurrences, count(DISTINCT session_key) AS n_sessions,
           count(*) FILTER (WHERE i = 1) AS n_start, count(*) FILTER (WHERE i = len) AS n_end
    FROM ex GROUP BY state
), states AS (
    SELECT 'P' || range AS state FROM range(1, 21) UNION ALL SELECT 'Buy' UNION ALL SELECT 'Defer'
)
SELECT s.state AS state,
       coalesce(per.n_occurrences, 0)::BIGINT AS n_occurrences,
       coalesce(per.n_sessions, 0)::BIGINT AS n_sessions,
       coalesce(per.n_start, 0) / tot.n AS start_share,
       coalesce(per.n_end, 0) / tot.n AS end_share,
       tot.n::BIGINT AS n_session_total,
       tot.mean_length AS mean_length
FROM states s LEFT JOIN per ON s.state = per.state CROSS JOIN tot
