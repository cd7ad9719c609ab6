-- The session table the streaming ingest keeps: one row per event_id, canonical pages, one row per session.
WITH ev AS (
    SELECT DISTINCT ON (event_id) event_id, session_key, visitor_id, pos, event_ts,
        CASE WHEN regexp_matches(lower(trim(page)), '^p([1-9]|1[0-9]|20)$') THEN upper(trim(page))
             WHEN lower(trim(page)) = 'buy' THEN 'Buy'
             WHEN lower(trim(page)) = 'defer' THEN 'Defer' END AS page
    FROM page_events
), kept AS (
    SELECT * FROM ev WHERE page IS NOT NULL
), s AS (
    SELECT session_key, min(visitor_id) AS visitor_id, count(*) AS n_events,
           list(page ORDER BY pos, event_ts, event_id) AS pages,
           min(event_ts) AS first_ts, max(event_ts) AS last_ts
    FROM kept GROUP BY session_key
)
SELECT session_key, visitor_id, n_events, pages,
       CASE WHEN pages[-1] IN ('Buy', 'Defer') THEN pages[-1] END AS outcome,
       first_ts, last_ts
FROM s
